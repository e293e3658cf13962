"""Discover the available analyses by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetspan.plans import (
    charts,
    estimates,
    fleet,
    lines,
    machines,
    multivariate,
    storage,
    uptime,
)

Analysis = Callable[[SparkSession, str], DataFrame]

_ANALYSIS_MODULES = (
    lines,
    machines,
    charts,
    multivariate,
    uptime,
    fleet,
    estimates,
    storage,
)


def discover_analyses() -> dict[str, Analysis]:
    """Return the public functions of the analysis modules, keyed by name in definition order."""
    return {
        name: member
        for module in _ANALYSIS_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
