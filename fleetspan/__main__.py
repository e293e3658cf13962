"""CLI entry point for ``python -m fleetspan`` and ``spark-submit``."""

from fleetspan.cli import main

if __name__ == "__main__":
    main()
