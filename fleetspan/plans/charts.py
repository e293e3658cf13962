"""Univariate and bivariate statistics for the report, computed from the saved profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from fleetspan.operators import distributions, enrichment, group_tests, ranking, trend
from fleetspan.plans.sql_parts import ENRICHED_CTE, FLEET_CTE
from fleetspan.runtime import create_local_df
from fleetspan.sources.tables import read_table

_AXES = f"""{FLEET_CTE},
axis_values AS (
    UNPIVOT (SELECT active_span_days, utilization_pct FROM fleet) ON * INTO NAME feature VALUE v
),
axes AS (
    SELECT feature, count(*) AS n, min(v) AS lo, max(v) AS hi, max(v) - min(v) AS r,
           stddev_samp(v) * pow(count(*), -0.2) AS h,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM axis_values GROUP BY feature
),
curves AS (
    SELECT feature, i::INT AS i, lo + i * r / 199 AS x, n, r,
           avg(exp(-pow((lo + i * r / 199 - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM (SELECT *, unnest(range(200)) AS i FROM axes WHERE r > 0) JOIN axis_values USING (feature)
    GROUP BY ALL
)"""

_BOXED = f"""{ENRICHED_CTE},
boxed AS (
    SELECT *,
        utilization_pct NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_outlier
    FROM enriched JOIN (
        SELECT lifespan_quartile, quantile_cont(utilization_pct, 0.25) AS q1,
               median(utilization_pct) AS median, quantile_cont(utilization_pct, 0.75) AS q3
        FROM enriched GROUP BY lifespan_quartile
    ) USING (lifespan_quartile) WHERE utilization_pct IS NOT NULL
)"""


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_profiles")


def profile_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of machines in the report."""
    return _profiles(spark, data_dir).agg(count("*").alias("machines"))


PROFILE_COUNT_SQL = "SELECT count(*) AS machines FROM saved_profiles"


def utilization_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's average daily active hours as a percentage of the day."""
    enriched_df = enrichment.with_utilization(_profiles(spark, data_dir))
    return enriched_df.select("node_id", "utilization_pct")


UTILIZATION_PCT_SQL = f"WITH {FLEET_CTE} SELECT node_id, utilization_pct FROM fleet"


def start_day_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's start time as an offset in days from the fleet's earliest start."""
    enriched_df = enrichment.with_start_offset(_profiles(spark, data_dir))
    return enriched_df.select("node_id", "start_day_offset")


START_DAY_OFFSET_SQL = f"WITH {FLEET_CTE} SELECT node_id, start_day_offset FROM fleet"


def lifespan_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's lifespan quartile."""
    enriched_df = enrichment.with_lifespan_quartile(_profiles(spark, data_dir))
    return enriched_df.select("node_id", "lifespan_quartile")


LIFESPAN_QUARTILES_SQL = (
    f"WITH {ENRICHED_CTE} SELECT node_id, lifespan_quartile FROM enriched"
)


def enriched_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's lifespan, utilization, start day offset and lifespan quartile."""
    return enrichment.enrich_profiles(_profiles(spark, data_dir)).select(
        "node_id",
        "active_span_days",
        "utilization_pct",
        "start_day_offset",
        "lifespan_quartile",
    )


ENRICHED_PROFILES_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"


def median_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's exact median utilization."""
    median = distributions.median_utilization(_profiles(spark, data_dir))
    return create_local_df(spark, [(median,)], "median_utilization double")


MEDIAN_UTILIZATION_SQL = f"""WITH {FLEET_CTE}
SELECT median(utilization_pct) AS median_utilization FROM fleet"""


def top_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five machines by utilization."""
    return ranking.get_top_by_utilization(_profiles(spark, data_dir))


TOP_UTILIZATION_SQL = f"""WITH {FLEET_CTE}
SELECT (row_number() OVER (ORDER BY utilization_pct DESC NULLS LAST, node_id))::INT AS place,
       node_id, utilization_pct, active_span_days
FROM fleet QUALIFY place <= 5"""


def utilization_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count machines in 30 equal-width utilization bins."""
    return distributions.compute_utilization_histogram(_profiles(spark, data_dir))


UTILIZATION_HISTOGRAM_SQL = f"""WITH {_AXES},
bins AS (
    SELECT bin::INT AS bin, a + bin * ((b - a) / 30) AS bin_lo,
           if(bin = 29, b, a + (bin + 1) * ((b - a) / 30)) AS bin_hi
    FROM (
        SELECT if(r = 0, lo - 0.5, lo) AS a, if(r = 0, hi + 0.5, hi) AS b, unnest(range(30)) AS bin
        FROM axes WHERE feature = 'utilization_pct'
    )
)
SELECT bin, bin_lo, bin_hi, count(utilization_pct) AS machines
FROM bins LEFT JOIN fleet ON utilization_pct >= bin_lo AND (utilization_pct < bin_hi OR bin = 29)
GROUP BY ALL"""


def utilization_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kernel density estimate (KDE) overlaid on the utilization histogram."""
    return distributions.compute_utilization_density(_profiles(spark, data_dir))


UTILIZATION_KDE_SQL = f"""WITH {_AXES}
SELECT i, x, density, density * n * r / 30 AS scaled
FROM curves WHERE feature = 'utilization_pct'"""


def utilization_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical cumulative distribution function (ECDF) of utilization."""
    return distributions.compute_utilization_ecdf(_profiles(spark, data_dir))


UTILIZATION_ECDF_SQL = f"""WITH {FLEET_CTE}
SELECT utilization_pct, count(*) AS machines,
       (sum(count(*)) OVER (ORDER BY utilization_pct))::BIGINT AS cumulative_machines,
       cumulative_machines / sum(count(*)) OVER () AS proportion
FROM fleet WHERE utilization_pct IS NOT NULL GROUP BY utilization_pct"""


def box_stats_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of utilization for each lifespan quartile."""
    box_stats_df, _ = distributions.compute_lifespan_boxplots(
        _profiles(spark, data_dir)
    )
    return box_stats_df


BOX_STATS_BY_QUARTILE_SQL = f"""WITH {_BOXED}
SELECT lifespan_quartile, count(*) AS machines, q1, median, q3,
       least(q1, min(utilization_pct) FILTER (NOT is_outlier)) AS whisker_lo,
       greatest(q3, max(utilization_pct) FILTER (NOT is_outlier)) AS whisker_hi,
       count(*) FILTER (is_outlier) AS outliers
FROM boxed GROUP BY lifespan_quartile, q1, median, q3"""


def box_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one box plot point per machine, flagging outliers beyond their group's whiskers."""
    _, points_df = distributions.compute_lifespan_boxplots(_profiles(spark, data_dir))
    return points_df


BOX_POINTS_SQL = f"""WITH {_BOXED}
SELECT node_id, lifespan_quartile, utilization_pct, is_outlier FROM boxed"""


def marginal_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram and a KDE for each axis of the lifespan vs. utilization chart."""
    return distributions.compute_marginal_distributions(_profiles(spark, data_dir))


MARGINAL_DISTRIBUTIONS_SQL = f"""WITH {_AXES},
binned AS (
    SELECT feature, lo, r, if(r = 0, 1, ceil(r / least(
        greatest(2 * iqr / pow(n, 1 / 3), r / (2 * sqrt(n))), r / (log2(n) + 1)
    )))::INT AS b FROM axes
),
bins AS (
    SELECT feature, i::INT AS i, if(r = 0, lo - 0.5, lo + i * (r / b)) AS x,
           if(i = b - 1, 'inf'::DOUBLE, lo + (i + 1) * (r / b)) AS next_x
    FROM (SELECT *, unnest(range(b)) AS i FROM binned)
)
SELECT bins.feature, 'histogram' AS kind, i, x, count(v)::DOUBLE AS y
FROM bins LEFT JOIN axis_values a ON a.feature = bins.feature AND v >= x AND v < next_x GROUP BY ALL
UNION ALL
SELECT feature, 'density', i, x, density * n * r / b FROM curves JOIN binned USING (feature, r)"""


def span_hours_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of machines by lifespan and daily active hours."""
    return distributions.compute_span_hours_grid(_profiles(spark, data_dir))


SPAN_HOURS_GRID_SQL = """
SELECT *, machines / sum(machines) OVER () AS fleet_share,
       machines / sum(machines) OVER (PARTITION BY span_bin) AS span_share
FROM (
    SELECT try_cast(floor(active_span_days / 30) AS BIGINT) AS span_bin,
           try_cast(floor(avg_hours_per_day) AS BIGINT) AS hours_bin, count(*) AS machines
    FROM saved_profiles WHERE isfinite(active_span_days + avg_hours_per_day)
        AND greatest(abs(active_span_days), abs(avg_hours_per_day)) <= 1e9
    GROUP BY ALL
)"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted, stratified sample of 200 machines per lifespan bin."""
    return distributions.sample_scatter_points(_profiles(spark, data_dir))


def lifespan_group_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare utilization between each pair of lifespan quartiles (Mann-Whitney U, KS distance)."""
    return group_tests.compare_lifespan_quartiles(_profiles(spark, data_dir))


LIFESPAN_GROUP_TESTS_SQL = f"""WITH {ENRICHED_CTE},
machines AS (
    SELECT lifespan_quartile AS quartile, avg_hours_per_day AS v
    FROM enriched JOIN saved_profiles USING (node_id) WHERE quartile LIKE 'Q%' AND isfinite(v)
),
quartiles AS (SELECT DISTINCT quartile FROM machines),
counts AS (
    SELECT x.quartile AS quartile_a, y.quartile AS quartile_b, v,
           count(*) FILTER (m.quartile = x.quartile) AS a,
           count(*) FILTER (m.quartile = y.quartile) AS b
    FROM quartiles x JOIN quartiles y ON x.quartile < y.quartile
    JOIN machines m ON m.quartile IN (x.quartile, y.quartile) GROUP BY ALL
),
steps AS (
    SELECT *, sum(a) OVER pair AS na, sum(b) OVER pair AS nb,
           sum(a) OVER (pair ORDER BY v) AS upto_a, sum(b) OVER (pair ORDER BY v) AS upto_b
    FROM counts WINDOW pair AS (PARTITION BY quartile_a, quartile_b)
),
tested AS (
    SELECT quartile_a, quartile_b, na, nb, na + nb AS n, sum(b * (upto_a - a / 2)) AS u,
           sum(pow(a + b, 3) - (a + b)) AS ties, count(*) > 1 AS varies,
           max(abs(upto_a / na - upto_b / nb)) AS ks_distance
    FROM steps GROUP BY ALL
)
SELECT quartile_a, quartile_b, na::BIGINT AS machines_a, nb::BIGINT AS machines_b,
       u / (na * nb) AS superiority,
       if(varies, (u - na * nb / 2) / sqrt(na * nb / 12 * (n + 1 - ties / (n * (n - 1)))), NULL)
           AS z,
       ks_distance
FROM tested"""


def ols_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of utilization on lifespan and compute their correlation."""
    return trend.fit_lifespan_trend(_profiles(spark, data_dir))


OLS_TREND_SQL = f"""WITH {FLEET_CTE}
SELECT count(*) AS machines, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r
FROM (SELECT active_span_days AS x, utilization_pct AS y FROM fleet) WHERE x + y IS NOT NULL"""


def ols_confidence_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trend line's 95% confidence band from 1,000 bootstrap fits."""
    return trend.bootstrap_lifespan_trend_band(_profiles(spark, data_dir))


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of utilization on lifespan that is robust to outliers in daily hours."""
    return trend.fit_robust_lifespan_trend(_profiles(spark, data_dir))
