"""Tests for the report job against hand-computed values for a fleet of twelve machines."""

import pytest
from pyspark.errors import AnalysisException
from pytest import approx

from fleetspan.functions.epochs import DAY
from fleetspan.jobs import report
from fleetspan.operators.enrichment import QUARTILE_LABELS, WHOLE_FLEET_LABEL
from fleetspan.operators.features import FEATURE_COLUMNS
from fleetspan.sources import files
from fleetspan.sources.profile_csv import HEADER
from tests.building import (
    THREE_CLUSTER_MACHINES,
    profile_rows,
    make_profiles_df,
    collect_sorted_rows,
)
from tests.stopping import Stopped


def approx_abs(*values):
    return approx(values, abs=1e-6)


def run_report_for_machines(spark, folder, machines):
    lines = [HEADER, *(",".join(map(str, row)) for row in profile_rows(machines))]
    (folder / "profiles.csv").write_text("\n".join(lines))
    return report.run_report(
        spark, str(folder / "profiles.csv"), str(folder / "report")
    )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    result = run_report_for_machines(
        spark, tmp_path_factory.mktemp("report"), THREE_CLUSTER_MACHINES
    )
    return {name: result.table(name) for name in report.REPORT_TABLES}


def test_summary_and_top_machines(tables):
    assert collect_sorted_rows(tables["summary"]) == [
        approx_abs(12, 51.25, 0.408935, -116.432112)
    ]
    assert [row[1] for row in collect_sorted_rows(tables["top_machines"])] == [
        9,
        10,
        11,
        12,
        6,
    ]


def test_distribution(tables):
    bin_counts = {0: 2, 15: 2, 29: 2, 1: 1, 3: 1, 12: 1, 14: 1, 26: 1, 28: 1}
    expected = [(index, bin_counts.get(index, 0)) for index in range(30)]
    assert collect_sorted_rows(tables["histogram"], "bin", "machines") == expected
    density = dict(collect_sorted_rows(tables["density"], "i", "density"))
    assert (density[0], density[100], density[199]) == approx_abs(
        0.006493, 0.007711, 0.006270
    )
    ecdf = dict(
        collect_sorted_rows(
            tables["cumulative_distribution"], "utilization_pct", "proportion"
        )
    )
    assert (len(ecdf), ecdf[50.0], ecdf[100.0]) == (11, 0.5, 1.0)


def test_box_plot_statistics(tables):
    assert collect_sorted_rows(tables["box_statistics"]) == [
        approx_abs(QUARTILE_LABELS[0], 4, 6.875, 8.75, 11.25, 5, 15, 0),
        approx_abs(QUARTILE_LABELS[1], 2, 51.25, 52.5, 53.75, 50, 55, 0),
        approx_abs(QUARTILE_LABELS[2], 3, 48.75, 52.5, 76.25, 45, 100, 0),
        approx_abs(QUARTILE_LABELS[3], 3, 92.5, 95, 97.5, 90, 100, 0),
    ]
    assert collect_sorted_rows(tables["box_points"], "is_outlier") == [(False,)] * 12


def test_trend_and_marginals(tables):
    assert collect_sorted_rows(tables["trend"]) == [
        approx_abs(12, 0.408935, -116.432112, 0.982720)
    ]
    band = tables["trend_band"].collect()
    assert len(band) == 100 and all(row.band_lo < row.fit < row.band_hi for row in band)
    bars = collect_sorted_rows(
        tables["marginals"].where("kind = 'histogram'"), "feature", "i", "y"
    )
    assert [height for _, _, height in bars] == [4, 0, 4, 0, 4] * 2


def test_components_and_clusters(tables):
    components = {
        (row.component, row.feature): row for row in tables["components"].collect()
    }
    loadings = [
        tuple(components[c, feature].loading for feature in FEATURE_COLUMNS)
        for c in (1, 2)
    ]
    assert loadings == [
        approx_abs(0.683722, 0.677383, 0.271434),
        approx_abs(-0.166310, -0.217529, 0.961781),
    ]
    assert components[1, FEATURE_COLUMNS[0]][3:] == approx_abs(
        2.255552, 0.689197, 0.689197
    )
    assert components[2, FEATURE_COLUMNS[0]][3:] == approx_abs(
        0.999657, 0.305451, 0.994647
    )
    assert (
        collect_sorted_rows(tables["biplot_vectors"], "scale_factor")
        == [approx_abs(1.655761)] * 3
    )
    points = collect_sorted_rows(tables["biplot_points"])
    assert points[0][:3] == approx_abs(1, -2.069702, -0.496946)
    assert [cluster for *_, cluster in points] == [0] * 4 + [1] * 4 + [2] * 4


def test_rerun_fully_overwrites_previous_report(spark, tmp_path):
    run_report_for_machines(spark, tmp_path, THREE_CLUSTER_MACHINES)

    small_report = run_report_for_machines(spark, tmp_path, THREE_CLUSTER_MACHINES[:3])
    assert collect_sorted_rows(
        small_report.table("box_statistics"), "lifespan_quartile"
    ) == [(WHOLE_FLEET_LABEL,)]
    assert (
        small_report.table("components").isEmpty()
        and small_report.table("biplot_points").isEmpty()
    )

    empty_report = run_report_for_machines(spark, tmp_path, [])
    assert collect_sorted_rows(empty_report.table("summary")) == [(0, None, None, None)]
    assert all(empty_report.table(name).isEmpty() for name in report.REPORT_TABLES[1:])

    with pytest.raises(ValueError, match="quartile edges"):
        run_report_for_machines(
            spark, tmp_path, [(1, span, 0) for span in (1, 1, 1, 2)]
        )
    with pytest.raises(FileNotFoundError, match="no complete report"):
        empty_report.table("summary")


@pytest.mark.parametrize("hours", ["", "1e300"], ids=["no hours", "absurd hours"])
def test_report_handles_degenerate_profiles(spark, tmp_path, hours):
    lines = [f"{n},{hours if n else hours and 1},{n},{n * n},99" for n in range(8)]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    result = report.run_report(spark, str(tmp_path / "a.csv"), str(tmp_path / "report"))
    assert collect_sorted_rows(result.table("summary"), "machines") == [(8,)]
    for name in ("density", "trend_band", "biplot_points"):
        table = result.table(name).toPandas()
        assert table.empty == (not hours) and not table.isna().any(axis=None)


def test_missing_input_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        report.run_report(spark, str(tmp_path / "absent.csv"), str(tmp_path / "report"))
    assert not (tmp_path / "report").exists()


def test_statistics_file_is_overwritten(spark, tmp_path):
    path = tmp_path / "statistics.csv"
    for machines, expected_count in (
        (THREE_CLUSTER_MACHINES, 6),
        (THREE_CLUSTER_MACHINES[:4], 0),
    ):
        report.write_component_statistics(make_profiles_df(spark, machines), str(path))
        assert len(path.read_text().splitlines()) == 1 + expected_count
        assert (
            report.read_component_statistics(spark, str(path)).count() == expected_count
        )


def test_rerun_completes_interrupted_trace_report(spark, tmp_path, monkeypatch):
    # Three machines, each with one day of uptime, over lifespans of one, two and four days.
    half_day_starts = [
        (n, start) for n in (1, 2, 4) for start in (0, n * DAY - DAY // 2)
    ]
    (tmp_path / "trace.txt").write_text(
        "".join(f"0 {n} 1 {s} {s + DAY // 2}\n" for n, s in half_day_starts)
    )
    paths = (str(tmp_path / "trace.txt"), str(tmp_path / "out"))
    replace_table = files.replace_table

    def fail_on_trend_write(df, folder):
        if folder.endswith("/trend"):
            raise Stopped
        replace_table(df, folder)

    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(files, "replace_table", fail_on_trend_write)
        report.run_trace_report(spark, *paths)
    assert not report.Report(spark, f"{paths[1]}/report").is_complete()
    result = report.run_trace_report(spark, *paths)
    assert collect_sorted_rows(result.table("summary")) == [
        approx_abs(3, 50, -325 / 14, 112.5)
    ]
    assert (result.table("trend").count(), result.table("box_points").count()) == (1, 3)
    assert len((tmp_path / "out" / "profiles.csv").read_text().splitlines()) == 4
