"""Jobs that build the source tables for the fleet report's charts from profile CSV files."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetspan.jobs.trace_jobs import run_export
from fleetspan.operators import clusters, distributions, features, trend
from fleetspan.operators.ranking import get_top_by_utilization
from fleetspan.runtime import materialize, scratch_scope, create_local_df
from fleetspan.sources import files
from fleetspan.sources.profile_csv import read_profile_csv

Tables = Iterator[tuple[str, DataFrame]]

REPORT_TABLES = (
    "summary",
    "top_machines",
    "histogram",
    "density",
    "cumulative_distribution",
    "box_statistics",
    "box_points",
    "trend",
    "trend_band",
    "marginals",
    "components",
    "biplot_vectors",
    "biplot_points",
)

_STATUS_FILE = "_STATUS"
_COMPLETE = "complete"


class _SharedStatistics:
    """Statistics used by several report sections. Each is computed once, asynchronously."""

    def __init__(self, profiles: DataFrame, pool: ThreadPoolExecutor) -> None:
        spark = profiles.sparkSession

        def submit(compute_fn: Callable[[DataFrame], object]) -> Future:
            return pool.submit(inheritable_thread_target(spark)(compute_fn), profiles)

        def compute_density(df: DataFrame) -> DataFrame:
            extent = self.extents.result()["utilization_pct"]
            density_df = distributions.compute_utilization_density(df, extent=extent)
            return create_local_df(
                spark, density_df.collect(), density_df.schema.toDDL()
            )

        self.quartiles = submit(distributions.axis_quartiles)
        self.extents = submit(distributions.axis_extents)
        self.moments = submit(trend.lifespan_moments)
        self.density = submit(compute_density)


def _build_summary_tables(profiles: DataFrame, shared: _SharedStatistics) -> Tables:
    profile_count = lit(profiles.count()).cast("bigint")
    quartiles = shared.quartiles.result()["utilization_pct"]
    median = (
        lit(quartiles[2] if quartiles else None)
        .cast("double")
        .alias("median_utilization")
    )
    trend_line = trend.fit_lifespan_trend(profiles, shared.moments.result())
    yield "summary", trend_line.select(
        profile_count.alias("machines"), median, "slope", "intercept"
    )
    top_machines = get_top_by_utilization(profiles)
    yield "top_machines", top_machines.select(
        "*", profile_count.alias("profile_rows"), median
    )


def _build_distribution_tables(
    profiles: DataFrame, shared: _SharedStatistics
) -> Tables:
    yield "cumulative_distribution", distributions.compute_utilization_ecdf(profiles)
    extent = shared.extents.result()["utilization_pct"]
    yield "histogram", distributions.compute_utilization_histogram(
        profiles, extent=extent
    )
    yield "density", shared.density.result()


def _build_box_plot_tables(profiles: DataFrame, shared: _SharedStatistics) -> Tables:
    boxplot_tables = distributions.compute_lifespan_boxplots(
        profiles, shared.quartiles.result()["active_span_days"]
    )
    yield from zip(("box_statistics", "box_points"), boxplot_tables)


def _build_trend_tables(profiles: DataFrame, shared: _SharedStatistics) -> Tables:
    yield "trend", trend.fit_lifespan_trend(profiles, shared.moments.result())
    yield "trend_band", trend.bootstrap_lifespan_trend_band(
        profiles, moments=shared.moments.result()
    )


def _build_marginal_tables(profiles: DataFrame, shared: _SharedStatistics) -> Tables:
    precomputed_stats = (
        shared.extents.result(),
        shared.quartiles.result(),
        shared.density.result(),
    )
    yield "marginals", distributions.compute_marginal_distributions(
        profiles, *precomputed_stats
    )


def _build_multivariate_tables(
    profiles: DataFrame, shared: _SharedStatistics
) -> Tables:
    """Yield the PCA and biplot tables, which are empty with fewer than five complete profiles."""
    feature_space = features.build_feature_space(profiles)
    yield "components", features.build_component_table(feature_space)
    yield "biplot_vectors", features.biplot_vectors(feature_space)
    yield "biplot_points", clusters.biplot_points(feature_space)


_SECTIONS = (
    _build_summary_tables,
    _build_distribution_tables,
    _build_box_plot_tables,
    _build_trend_tables,
    _build_marginal_tables,
    _build_multivariate_tables,
)


class Report:
    """A report directory with one Parquet table for each applicable entry in ``REPORT_TABLES``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = path

    def is_complete(self) -> bool:
        """Return whether the last run finished; false if it is running, failed or was interrupted."""
        status_path = f"{self._folder}/{_STATUS_FILE}"
        exists = files.exists(self._spark, status_path)
        return exists and files.read_first_lines(self._spark, status_path, 1) == [
            _COMPLETE
        ]

    def table(self, name: str) -> DataFrame:
        """Read one table of a complete report."""
        if not self.is_complete():
            raise FileNotFoundError(f"{self._folder} holds no complete report")
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def write(self, profiles: DataFrame) -> None:
        """Overwrite the report.

        ``profiles`` is scanned many times. If it is empty, only the summary section is built.
        """
        sections = (_build_summary_tables,) if profiles.isEmpty() else _SECTIONS

        @inheritable_thread_target(self._spark)
        def write_section(
            section: Callable[[DataFrame, _SharedStatistics], Tables],
        ) -> list[str]:
            return [
                self._replace(name, table) for name, table in section(profiles, shared)
            ]

        self._set_status("incomplete")
        # Each section is a sequence of short jobs, so run them concurrently to keep the cluster busy.
        with ThreadPoolExecutor(2 * len(_SECTIONS)) as pool:
            shared = _SharedStatistics(profiles, pool)
            written_tables = {
                name for names in pool.map(write_section, sections) for name in names
            }
        for name in set(REPORT_TABLES) - written_tables:
            self._empty(name)
        self._set_status(_COMPLETE)

    def _replace(self, name: str, df: DataFrame) -> str:
        files.replace_table(df, f"{self._folder}/{name}")
        return name

    def _empty(self, name: str) -> None:
        """Truncate a table that this run skips, so no stale rows remain from an earlier report."""
        path = f"{self._folder}/{name}"
        if files.list_visible_names(self._spark, path):
            schema = self._spark.read.parquet(path).schema
            self._replace(name, self._spark.createDataFrame([], schema))

    def _set_status(self, status: str) -> None:
        files.write_text(self._spark, f"{self._folder}/{_STATUS_FILE}", status + "\n")


def run_report(spark: SparkSession, profile_csv: str, output: str) -> Report:
    """Build the report from profile CSVs. Fails on missing input, unparseable lines or equal quartiles."""
    files.validate_outputs_exclude_input(
        spark, profile_csv, *(f"{output}/{name}" for name in REPORT_TABLES)
    )
    report = Report(spark, output)
    with scratch_scope(spark):
        profiles = read_profile_csv(spark, profile_csv).drop("file_name", "end_epoch")
        report.write(materialize(profiles))
    return report


def run_trace_report(spark: SparkSession, trace_path: str, output: str) -> Report:
    """Export the trace's profiles to ``output``, then build a report on them in ``output/report``."""
    return run_report(
        spark, run_export(spark, trace_path, output).file, f"{output}/report"
    )


def write_component_statistics(profiles: DataFrame, path: str) -> None:
    """Create or overwrite one CSV file with the eigenvalues, variance ratios and named loadings."""
    components_df = features.build_component_table(
        features.build_feature_space(profiles)
    )
    with files.joined_file(
        profiles.sparkSession, path, ",".join(components_df.columns) + "\n"
    ) as parts_dir:
        components_df.write.csv(parts_dir, compression="none")


def read_component_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV file written by ``write_component_statistics``."""
    return spark.read.csv(
        path, schema=features.COMPONENT_SCHEMA, header=True, mode="FAILFAST"
    )
