"""Weekly, monthly and quarterly baseline configs for the largest cohorts.

Facts and traffic are rolled up per calendar period (weeks start on Sunday)
with ``GROUPING SETS``; the period is computed as a column before grouping so
the roll-up is per period rather than per day.  Top cohorts per period use a
``row_number`` filter with a literal bound, which Spark turns into a
per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackrank.functions.dates import period_start
from stackrank.operators.assignment import PERIOD_LEVELS
from stackrank.operators.hierarchy import EXCLUDED_BIDDERS, eligible_facts, rollup_levels, with_continent

PERIOD_DIMS = ("geo_continent", "country_code", "domain", "device_category")
# Most cohorts kept per period at each level, for week, month and quarter.
PERIOD_CAPS = {
    "week": (10, 10, 5, 10),
    "month": (10, 10, 30, 30, 100, 100),
    "quarter": (10, 10, 50, 50, 200, 200),
}
# Experiment sessions a periodic cohort needs to be supported.
MIN_PERIOD_SESSIONS = 100

KEY = ("period", "config_level", "period_start", *PERIOD_DIMS)


def _with_country(df: DataFrame) -> DataFrame:
    return df.where(F.col("country_code").isNotNull() & (F.length("country_code") > 0))


def _period_facts(facts: DataFrame, continents: DataFrame, period: str, excluded) -> DataFrame:
    rows = _with_country(with_continent(eligible_facts(facts, excluded), continents))
    return rows.withColumn("period_start", period_start(F.col("date"), period))


def _finish(df: DataFrame, period: str, extra: Sequence[str]) -> DataFrame:
    return df.select(F.lit(period).alias("period"), "config_level", "period_start", *PERIOD_DIMS, *extra)


def supported_cohorts(facts: DataFrame, continents: DataFrame, period: str,
                      min_sessions: int = MIN_PERIOD_SESSIONS, excluded=EXCLUDED_BIDDERS) -> DataFrame:
    """(period, cohort) pairs with more than ``min_sessions`` eligible-bidder sessions."""
    rows = _period_facts(facts, continents, period, excluded)
    grouped = rollup_levels(rows, ["period_start"], PERIOD_LEVELS[period], PERIOD_DIMS,
                            [F.sum("session_count").alias("session_count")])
    return _finish(grouped.where(F.col("session_count") > F.lit(min_sessions)), period, ["session_count"])


def period_traffic(traffic: DataFrame, continents: DataFrame, period: str) -> DataFrame:
    """Traffic sessions per period and cohort at each periodic level."""
    rows = _with_country(with_continent(traffic, continents)).withColumn(
        "period_start", period_start(F.col("date"), period)
    )
    grouped = rollup_levels(rows, ["period_start"], PERIOD_LEVELS[period], PERIOD_DIMS,
                            [F.sum("session_count").alias("session_count")])
    return _finish(grouped, period, ["session_count"])


def period_rps(facts: DataFrame, continents: DataFrame, period: str, excluded=EXCLUDED_BIDDERS) -> DataFrame:
    """Revenue per session (not per thousand) of each bidder per period and cohort."""
    rows = _period_facts(facts, continents, period, excluded)
    grouped = rollup_levels(
        rows, ["period_start", "bidder"], PERIOD_LEVELS[period], PERIOD_DIMS,
        [F.sum("revenue").alias("_rev"), F.sum("session_count").alias("_n")],
    )
    rps = F.coalesce(F.try_divide(F.col("_rev"), F.col("_n").cast("double")), F.lit(0.0))
    return _finish(grouped.withColumn("rps", rps), period, ["bidder", "rps"])


def _null_safe_on(a: str, b: str, cols: Sequence[str]):
    cond = None
    for c in cols:
        e = F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        cond = e if cond is None else cond & e
    return cond


def _in_level_present(period: str):
    cond = None
    for level, dims in PERIOD_LEVELS[period].items():
        c = F.col("config_level") == F.lit(level)
        for d in dims:
            c = c & F.col(d).isNotNull()
        cond = c if cond is None else cond | c
    return cond


def top_cohorts(traffic_p: DataFrame, supported_p: DataFrame, period: str) -> DataFrame:
    """The largest supported cohorts per period and level by traffic, up to the level's cap."""
    caps = PERIOD_CAPS[period]
    t = traffic_p.alias("t")
    s = supported_p.select(*KEY).alias("s")
    both = t.join(s, _null_safe_on("t", "s", KEY), "left_semi").where(_in_level_present(period))
    order = [F.col("session_count").desc(), *[F.col(d).asc() for d in PERIOD_DIMS]]
    ranked = both.withColumn(
        "cohort_rank", F.row_number().over(Window.partitionBy("config_level", "period_start").orderBy(*order))
    )
    cap = None
    for level, n in enumerate(caps):
        cap = F.when(F.col("config_level") == level, F.lit(n)) if cap is None else cap.when(
            F.col("config_level") == level, F.lit(n))
    limited = ranked.where(F.col("cohort_rank") <= F.lit(max(caps))).where(F.col("cohort_rank") <= cap)
    return limited.select(*KEY, "session_count", "cohort_rank")


def periodic_configs(rps: DataFrame, top: DataFrame, period: str, bidder_count: int) -> DataFrame:
    """Top-K bidders per top cohort, by rps descending with ties to the bidder name."""
    r = rps.alias("r")
    t = top.select(*KEY).alias("t")
    chosen = r.join(t, _null_safe_on("r", "t", KEY), "left_semi")
    group = ["config_level", "period_start", *PERIOD_DIMS]
    ranked = chosen.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy(*group).orderBy(F.col("rps").desc(), F.col("bidder").asc())),
    ).where(F.col("_rank") <= F.lit(bidder_count))
    nested = ranked.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct("_rank", "bidder"))).alias("_b"))
    dims = PERIOD_DIMS if period != "week" else ("geo_continent", "country_code", "domain")
    return nested.select("config_level", "period_start", *dims, F.transform("_b", lambda e: e["bidder"]).alias("bidders"))
