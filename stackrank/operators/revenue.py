"""Scoring assignments: expected revenue per cohort, daily series, alignment and uplift.

Each assignment row looks up the profile of its *traffic* date (not the config
date) by most specific match; the chosen bidders found in that profile
contribute their rps.  The contribution sums are array expressions on the row,
so scoring adds lookups but no aggregation shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS, fallback_lookup, level_steps

REVENUE_COLUMNS = (
    "date", "geo_continent", "country_code", "domain", "device_category", "rtt_category",
    "rps_sum", "bidder_count", "rn_avg", "revenue", "session_count_min", "session_count_max",
)


def attach_profiles(rows: DataFrame, profiles: DataFrame) -> DataFrame:
    """Adds ``bidder_rps`` and ``profile_level``: the most specific profile of the row's traffic date.

    The lookup carries levels only.  The wide arrays come in one last join, on the
    level found and the dimensions that this level has.  They are never broadcast, as
    they take far more memory than their files.
    """
    steps = level_steps(DAILY_LEVELS, (7, 6, 5, 4, 3, 2, 1, 0), ("date", "date"))
    found = fallback_lookup(rows, profiles, steps, [], out_level="profile_level")
    key = {"profile_level": F.col("profile_level"), "date": F.col("date")}
    for d in COHORT_DIMS:
        key[d] = F.when(F.col("profile_level").isin([lv for lv, dims in DAILY_LEVELS.items() if d in dims]), F.col(d))
    left = found.withColumns({f"_{k}": c for k, c in key.items()})
    right = profiles.withColumnRenamed("config_level", "profile_level").select(*[F.col(k).alias(f"_p_{k}") for k in key], "bidder_rps")
    same = reduce(and_, [F.col(f"_{k}").eqNullSafe(F.col(f"_p_{k}")) for k in key])
    return left.join(right.hint("merge"), same, "left").select(*found.columns, "bidder_rps")


def with_profiles(rows: DataFrame, profiled: DataFrame) -> DataFrame:
    """Adds ``bidder_rps`` from traffic whose profiles are already attached (NULL dimensions are equal)."""
    key = ("date", *COHORT_DIMS)
    right = profiled.select(*[F.col(c).alias(f"_{c}") for c in key], "bidder_rps")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    return rows.join(right.hint("merge"), same).drop(*[f"_{c}" for c in key])


def score_rows(scored: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Revenue of rows holding ``bidders`` and ``bidder_rps``; rows with no contribution are dropped."""
    matched = F.filter("bidder_rps", lambda e: F.array_contains(F.col("bidders"), e["bidder"]))
    sessions = F.col("session_count")
    return scored.withColumn("_m", matched).where(F.size("_m") > 0).select(
        *carry,
        "date", "geo_continent", "country_code", "domain", "device_category", "rtt_category",
        F.aggregate("_m", F.lit(0.0), lambda acc, e: acc + e["rps"]).alias("rps_sum"),
        F.size("_m").cast("bigint").alias("bidder_count"),
        (F.aggregate("_m", F.lit(0).cast("bigint"), lambda acc, e: acc + e["rn"]) / F.size("_m")).alias("rn_avg"),
        (F.aggregate("_m", F.lit(0.0), lambda acc, e: acc + e["rps"] * sessions) / F.lit(1000.0)).alias("revenue"),
        sessions.alias("session_count_min"),
        sessions.alias("session_count_max"),
    )


def expected_revenue(assignments: DataFrame, profiles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Expected revenue of each assigned cohort from the rps its bidders earned that day."""
    rows = assignments.select(*carry, "date", "geo_continent", "country_code", "domain", "device_category",
                              "rtt_category", "session_count", "bidders")
    return score_rows(attach_profiles(rows, profiles), carry)


def daily_revenue(revenue: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total expected revenue per traffic date (per strategy when ``keys`` holds it)."""
    return revenue.groupBy(*keys, "date").agg(F.sum("revenue").alias("revenue"))


def strategy_series(revenue: DataFrame, strategy: str) -> DataFrame:
    return daily_revenue(revenue).select(F.lit(strategy).alias("strategy"), "date", "revenue")


def revenue_table(series: DataFrame, strategies: Sequence[str]) -> DataFrame:
    """Every (date, strategy) over the union of dates, revenue NULL where a series has no row.

    The named strategies become columns of one row per date (a pivot with
    fixed values) and are unpivoted back to long form.
    """
    wide = revenue_wide(series, strategies)
    long = wide.unpivot("date", list(strategies), "strategy", "revenue")
    return long.select("date", "strategy", F.col("revenue").cast("double").alias("revenue"))


def revenue_wide(series: DataFrame, strategies: Sequence[str]) -> DataFrame:
    """One row per date and one revenue column per strategy."""
    return series.groupBy("date").pivot("strategy", list(strategies)).agg(F.first("revenue"))


def strategy_uplift(table: DataFrame, baseline: str) -> DataFrame:
    """Totals over dates every strategy covers, and the percentage uplift over ``baseline``."""
    incomplete = table.where(F.col("revenue").isNull()).select("date").distinct()
    complete = table.join(incomplete, "date", "left_anti")
    per_strategy = complete.groupBy("strategy").agg(F.sum("revenue").alias("total"))
    totals = table.select("strategy").distinct().join(per_strategy, "strategy", "left")
    totals = totals.withColumn("total", F.coalesce(F.col("total"), F.lit(0.0)))
    base_total = complete.where(F.col("strategy") == baseline).agg(F.sum("revenue")).scalar()
    n_complete = complete.agg(F.count_distinct("date")).scalar()
    uplift = F.when(
        (base_total != 0) & (n_complete > 0), (F.col("total") / base_total - F.lit(1.0)) * F.lit(100.0)
    )
    return totals.select("strategy", "total", uplift.alias("uplift_pct"))
