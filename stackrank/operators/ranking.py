"""Smoothing, thresholds, rps statistics and ranking of bidders per level, date and cohort.

Per-cohort windows partition by (level, date, cohort) -- groups no larger than
the number of bidders -- and the threshold sum and the rank share one
partitioning, so the stats need a single shuffle after the roll-up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackrank.functions.stats import rps_columns
from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS

GROUP_KEYS = ("config_level", "date", *COHORT_DIMS)
STATS_COLUMNS = (
    "processing_date", "config_level", "date", "bidder", *COHORT_DIMS, "session_count",
    "all_bidder_session_count", "revenue", "rps", "rps_std", "rps_z_score", "rn",
)


def smooth_moments(moments: DataFrame, days_smoothing: int) -> DataFrame:
    """Trailing sums over the last N rows (not calendar days) of each level, bidder and cohort series."""
    if days_smoothing < 1:
        raise ValueError("days_smoothing must be at least 1")
    if days_smoothing == 1:
        return moments
    w = (
        Window.partitionBy("config_level", "bidder", *COHORT_DIMS)
        .orderBy("date")
        .rowsBetween(1 - days_smoothing, Window.currentRow)
    )
    return moments.select(
        "config_level", "date", "bidder", *COHORT_DIMS,
        F.sum("session_count").over(w).alias("session_count"),
        F.sum("revenue").over(w).alias("revenue"),
        F.sum("revenue_sq").over(w).alias("revenue_sq"),
    )


SERIES_KEYS = ("config_level", "bidder", *COHORT_DIMS)
MOMENTS = ("session_count", "revenue", "revenue_sq")


def recent_moments(moments: DataFrame, days_smoothing: int) -> DataFrame:
    """The last N rows of each level, bidder and cohort series, as an array ``recent`` in date order."""
    newest = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("date").desc())
    last = moments.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= days_smoothing)
    return last.groupBy(*SERIES_KEYS).agg(F.sort_array(F.collect_list(F.struct("date", *MOMENTS))).alias("recent"))


def extend_recent_moments(recent: DataFrame, day: DataFrame, days_smoothing: int) -> DataFrame:
    """``recent_moments`` after one more day, from those before it and the day's own moments."""
    both = recent.select(*SERIES_KEYS, "recent").unionByName(recent_moments(day, 1))
    rows = F.sort_array(F.flatten(F.collect_list("recent")))
    return both.groupBy(*SERIES_KEYS).agg(rows.alias("recent")).withColumn(
        "recent", F.slice("recent", F.greatest(F.size("recent") - days_smoothing + 1, F.lit(1)), F.lit(days_smoothing))
    )


def smoothed_day(recent: DataFrame, day: dt.date) -> DataFrame:
    """The rows of ``smooth_moments`` on ``day``, from the recent moments up to it."""
    total = lambda name: F.aggregate(F.slice(f"recent.{name}", 2, F.size("recent")), F.col(f"recent.{name}")[0], lambda a, b: a + b)
    present = recent.where(F.element_at("recent", -1)["date"] == F.lit(day))
    return present.select("config_level", F.lit(day).alias("date"), "bidder", *COHORT_DIMS, *[total(m).alias(m) for m in MOMENTS])


def bidder_stats(
    smoothed: DataFrame,
    earliest_fact_date: Column,
    processing_date: dt.date,
    days_smoothing: int,
    min_one: int,
    min_all: int,
) -> DataFrame:
    """Thresholded rps statistics and ranks.

    Keeps bidder rows above ``min_one`` sessions from the first fully smoothed
    date on, then cohorts whose kept bidders sum above ``min_all``; ranks by rps
    descending with ties to the bidder name.
    """
    kept = smoothed.where(
        (F.col("session_count") > F.lit(min_one))
        & (F.col("date") >= F.date_add(earliest_fact_date, days_smoothing - 1))
    )
    cohort = Window.partitionBy(*GROUP_KEYS)
    with_all = kept.withColumn("all_bidder_session_count", F.sum("session_count").over(cohort)).where(
        F.col("all_bidder_session_count") > F.lit(min_all)
    )
    stats = with_all.withColumns(rps_columns(F.col("session_count"), F.col("revenue"), F.col("revenue_sq")))
    ranked = stats.withColumn(
        "rn", F.row_number().over(cohort.orderBy(F.col("rps").desc(), F.col("bidder").asc()))
    ).withColumn("processing_date", F.lit(processing_date))
    return ranked.select(*STATS_COLUMNS)


def bidder_profiles(stats: DataFrame) -> DataFrame:
    """Every ranked bidder of a (level, date, cohort) as an rn-ordered array of (bidder, rps, rn)."""
    nested = stats.groupBy(*GROUP_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("rn", "bidder", "rps"))).alias("_by_rank")
    )
    entries = F.transform(
        "_by_rank",
        lambda e: F.struct(e["bidder"].alias("bidder"), e["rps"].alias("rps"), e["rn"].alias("rn")),
    )
    return nested.select(*GROUP_KEYS, entries.alias("bidder_rps"))


def top_k_configs(stats: DataFrame, bidder_count: int) -> DataFrame:
    """The bidders with rn <= K of each (level, date, cohort), in rank order."""
    nested = (
        stats.where(F.col("rn") <= F.lit(bidder_count))
        .groupBy(*GROUP_KEYS)
        .agg(F.array_sort(F.collect_list(F.struct("rn", "bidder"))).alias("_by_rank"))
    )
    return nested.select(*GROUP_KEYS, F.transform("_by_rank", lambda e: e["bidder"]).alias("bidders"))


def config_strings(stats: DataFrame, bidder_count: int) -> DataFrame:
    """Top-K bidder sets as comma-joined text in name order, so equal sets compare equal."""
    return (
        stats.where(F.col("rn") <= F.lit(bidder_count))
        .groupBy(*GROUP_KEYS)
        .agg(F.array_join(F.array_sort(F.collect_list("bidder")), ",").alias("bidders"))
    )


def pad_dims(
    df: DataFrame,
    levels: Mapping[int, Sequence[str]] = DAILY_LEVELS,
    dims: Sequence[str] = COHORT_DIMS,
    fill: str = "default",
    level_col: str = "config_level",
) -> DataFrame:
    """Fills the dimensions outside each row's level with ``fill``."""
    cols = {}
    for d in dims:
        holding = [lvl for lvl, ds in levels.items() if d in ds]
        cols[d] = F.when(F.col(level_col).isin(holding), F.col(d)).otherwise(F.lit(fill))
    return df.withColumns(cols)


def dashboard_stats(stats: DataFrame) -> DataFrame:
    """All levels' stats in one table with absent dimensions reading ``default``."""
    return pad_dims(stats).select(*STATS_COLUMNS)
