"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fleetspan.jobs import checking, curating, loading, merging, report, trace_jobs
from fleetspan.operators.qualification import DEFAULT_RULE
from fleetspan.plans.catalog import discover_analyses
from fleetspan.runtime import build_session, scratch_scope
from fleetspan.sources import files
from fleetspan.sources.profile_csv import read_profile_csv
from fleetspan.sources.tables import FEED_SCHEMA, INTERVAL_SCHEMA
from fleetspan.sources.text import read_lines
from fleetspan.streaming import feed_views, inputs, trace_views

Command = Callable[[SparkSession, Namespace], None]

_VIEWS = {
    "profiles": (trace_views.LiveProfiles, inputs.stream_lines),
    "daily-activity": (trace_views.DailyFleetActivity, inputs.stream_intervals),
    "usable-periods": (trace_views.UsablePeriods, inputs.stream_intervals),
    "ingest": (feed_views.FeedIngest, inputs.stream_feed),
    "totals": (feed_views.CorrectedTotals, inputs.stream_feed),
    "flapping": (feed_views.FlappingAlerts, inputs.stream_feed),
    "status": (feed_views.StatusBoard, inputs.stream_feed),
}


def _read_intervals(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INTERVAL_SCHEMA).parquet(path)


def _read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def _show_report_summary(fleet_report: report.Report) -> None:
    fleet_report.table("summary").show(truncate=False)
    top_machines = fleet_report.table("top_machines").drop(
        "profile_rows", "median_utilization"
    )
    top_machines.orderBy("place").show(truncate=False)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """write each machine's daily hours, span and bounds as CSV"""
    trace_jobs.run_profile(spark, args.trace, args.output, args.shards)


def _totals(spark: SparkSession, args: Namespace) -> None:
    """write each machine's total active seconds; fails on a malformed active line"""
    trace_jobs.run_totals(spark, args.trace, args.output, args.shards)


def _qualified(spark: SparkSession, args: Namespace) -> None:
    """write the profiles of the machines that meet both thresholds"""
    thresholds = args.min_days, args.min_seconds_per_day
    trace_jobs.run_qualified(spark, args.trace, args.output, *thresholds)


def _export(spark: SparkSession, args: Namespace) -> None:
    """overwrite the profile shards and their single-file export, and print a preview"""
    print(
        *trace_jobs.run_export(spark, args.trace, args.output, args.shards).preview,
        sep="\n",
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """write the source tables for the fleet report's charts"""
    _show_report_summary(report.run_report(spark, args.profile_csv, args.output))


def _trace_report(spark: SparkSession, args: Namespace) -> None:
    """run the export, then build the report from it"""
    _show_report_summary(report.run_trace_report(spark, args.trace, args.output))


def _components(spark: SparkSession, args: Namespace) -> None:
    """write principal component statistics to a single CSV file"""
    report.write_component_statistics(
        read_profile_csv(spark, args.profile_csv), args.output
    )


def _check_trace(spark: SparkSession, args: Namespace) -> None:
    """count the lines of each trace file by class, and locate malformed active lines"""
    checking.check_trace(spark, args.trace, args.output)


def _check_profiles(spark: SparkSession, args: Namespace) -> None:
    """list the profile lines that are unparseable, incomplete, duplicated or invalid"""
    checking.check_profiles(spark, args.profile_csv, args.output)


def _load(spark: SparkSession, args: Namespace) -> None:
    """convert trace text to a Parquet table, quarantining unparseable lines"""
    loading.load_trace(read_lines(spark, args.trace), args.output)


def _shard(spark: SparkSession, args: Namespace) -> None:
    """write an interval table as balanced, sorted shards partitioned by machine"""
    files.validate_outputs_exclude_input(spark, args.intervals, args.output)
    intervals = _read_intervals(spark, args.intervals)
    loading.write_trace_shards(intervals, args.output, args.shards, args.replace)


def _daily(spark: SparkSession, args: Namespace) -> None:
    """overwrite the table of active time per machine and date"""
    files.validate_outputs_exclude_input(spark, args.intervals, args.output)
    loading.write_daily_activity(_read_intervals(spark, args.intervals), args.output)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """incrementally update a stored trace's profile table from the feed"""
    profiles = merging.IncrementalProfiles(
        _read_intervals(spark, args.intervals), args.output
    )
    profiles.refresh(_read_feed(spark, args.feed))


def _repair(spark: SparkSession, args: Namespace) -> None:
    """overwrite the cleaned timeline, its trace text and the rejected rows"""
    files.validate_outputs_exclude_input(spark, args.intervals, args.output)
    curating.repair_trace(_read_intervals(spark, args.intervals), args.output)


def _history(spark: SparkSession, args: Namespace) -> None:
    """overwrite the version history table of the trace's rows"""
    for source in (args.intervals, args.feed):
        files.validate_outputs_exclude_input(spark, source, args.output)
    curating.write_history(
        _read_intervals(spark, args.intervals),
        _read_feed(spark, args.feed),
        args.output,
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """start or resume a streaming view over a directory of incoming files"""
    view_cls, read_stream = _VIEWS[args.view]
    stream = read_stream(spark, args.arrivals, args.files_per_batch)
    view_cls(spark, args.output).start(
        stream, args.every, args.partitions
    ).awaitTermination()


def _follow_qualification(spark: SparkSession, args: Namespace) -> None:
    """track the machines that the incoming feed qualifies or disqualifies"""
    view = feed_views.QualificationChanges(
        _read_intervals(spark, args.intervals), args.output
    )
    stream = inputs.stream_feed(spark, args.arrivals, args.files_per_batch)
    view.start(stream, args.every, args.partitions).awaitTermination()


def _analyze(spark: SparkSession, args: Namespace) -> None:
    """run one analysis on a data directory; use 'list' to see the available analyses"""
    result = discover_analyses()[args.analysis](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fleetspan", description="Machine availability analytics"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *path_args: str, **choice_args: Sequence[str]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, choices in choice_args.items():
            subparser.add_argument(
                arg_name, choices=choices, metavar=arg_name, help="%(choices)s"
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("profile", _profile, "trace", "output").add_argument(
        "--shards", type=int
    )
    add_command("totals", _totals, "trace", "output").add_argument(
        "--shards", type=int, default=1
    )
    qualified_parser = add_command("qualified", _qualified, "trace", "output")
    for threshold, default in vars(DEFAULT_RULE).items():
        qualified_parser.add_argument(
            f"--{threshold.replace('_', '-')}", type=int, default=default
        )
    export_parser = add_command("export", _export, "trace", "output")
    export_parser.add_argument("--shards", type=int, default=trace_jobs.EXPORT_SHARDS)
    add_command("report", _report, "profile_csv", "output")
    add_command("trace-report", _trace_report, "trace", "output")
    add_command("components", _components, "profile_csv", "output")
    add_command("check-trace", _check_trace, "trace", "output")
    add_command("check-profiles", _check_profiles, "profile_csv", "output")
    add_command("load", _load, "trace", "output")
    shard_parser = add_command("shard", _shard, "intervals", "output")
    shard_parser.add_argument("--shards", type=int, default=loading.TRACE_SHARDS)
    shard_parser.add_argument("--replace", action="store_true")
    add_command("daily", _daily, "intervals", "output")
    add_command("refresh", _refresh, "intervals", "feed", "output")
    add_command("repair", _repair, "intervals", "output")
    add_command("history", _history, "intervals", "feed", "output")
    for follow_parser in (
        add_command("follow", _follow, "arrivals", "output", view=list(_VIEWS)),
        add_command(
            "follow-qualification",
            _follow_qualification,
            "intervals",
            "arrivals",
            "output",
        ),
    ):
        follow_parser.add_argument(
            "--every", help="keep running, with a batch every e.g. '1 minute'"
        )
        follow_parser.add_argument("--files-per-batch", type=int)
        follow_parser.add_argument(
            "--partitions", type=int, help="fixed once a view has state"
        )
    analyze_parser = add_command(
        "analyze", _analyze, "data_dir", analysis=list(discover_analyses())
    )
    analyze_parser.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )
    subparsers.add_parser("list", help="list the analyses")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, analysis in discover_analyses().items():
            print(f"{name}: {analysis.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fleetspan").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except (FileExistsError, PySparkException, ValueError) as error:
        raise SystemExit(f"fleetspan {args.command}: {error}") from error
