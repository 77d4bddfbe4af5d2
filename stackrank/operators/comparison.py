"""Comparing strategies: the cost of config changes, of old configs and of missing configs, and gains per site.

Inputs are stored assignments, scored cohorts and traffic.  Rows of the same
date and cohort meet in one aggregation over their union, which treats NULL
dimensions as equal and shuffles narrow rows once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackrank.functions.dates import event_date
from stackrank.functions.stats import rps_columns
from stackrank.functions.tags import MODE_KEYS, has_required_tags, tag_value
from stackrank.operators.hierarchy import COHORT_DIMS

#: Groups whose live revenue is compared; the first one calls all bidders as before.
CONTROL_GROUP = "control"
LIVE_GROUPS = (CONTROL_GROUP, "experiment", "optimised")


def _stack(*parts: DataFrame) -> DataFrame:
    """Union by column name; columns that a part lacks are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _uplift_pct(value: Column, base: Column) -> Column:
    """Percentage by which ``value`` exceeds ``base``, to 6 decimals; NULL if the base is 0 or NULL."""
    return F.round((F.try_divide(value, base) - F.lit(1.0)) * F.lit(100.0), 6)


def _bidder_set(bidders: Column) -> Column:
    return F.when(F.size(bidders) > 0, F.array_join(F.array_sort(bidders), ","))


def churn_cost(current: DataFrame, previous: DataFrame, revenue: DataFrame, kept_revenue: DataFrame) -> DataFrame:
    """Revenue each cohort lost on dates whose config differs from the one it was due a day earlier.

    ``current`` and ``previous`` are assignments of the same traffic with lags
    L and L + 1; ``revenue`` and ``kept_revenue`` are their scored cohorts.  Only
    dates on which both have bidders are compared.
    """
    key = ("date", *COHORT_DIMS)
    days = _stack(
        current.select(*key, _bidder_set(F.col("bidders")).alias("now")),
        previous.select(*key, _bidder_set(F.col("bidders")).alias("before")),
        revenue.select(*key, "revenue"),
        kept_revenue.select(*key, F.col("revenue").alias("kept_revenue")),
    ).groupBy(*key).agg(*[F.max(c).alias(c) for c in ("now", "before", "revenue", "kept_revenue")])
    changed = F.col("now") != F.col("before")
    over_changed = lambda c: F.sum(F.when(changed, F.coalesce(c, F.lit(0.0))).otherwise(0.0)).alias(c)
    cohorts = days.where(F.col("now").isNotNull() & F.col("before").isNotNull()).groupBy(*COHORT_DIMS).agg(
        F.count(F.lit(1)).alias("compared_days"), F.count_if(changed).alias("changed_days"),
        over_changed("revenue"), over_changed("kept_revenue"),
    )
    return cohorts.withColumn("revenue_lost", F.round(F.col("kept_revenue") - F.col("revenue"), 10))


def lag_sensitivity(grid: DataFrame) -> DataFrame:
    """Uplift of each daily strategy of a backtest grid over the same strategy with configs of the same day.

    Strategies are named daily_<smoothing>_<lag>_<min_all>_<min_one>.
    """
    part = F.split("strategy", "_")
    key = ("eval_min_all", "eval_min_one", "bidder_count", "min_all", "min_one", "days_smoothing")
    rows = grid.where(F.col("strategy").startswith("daily_")).select(
        "eval_min_all", "eval_min_one", "bidder_count",
        part[3].cast("bigint").alias("min_all"), part[4].cast("bigint").alias("min_one"),
        part[1].cast("int").alias("days_smoothing"), part[2].cast("int").alias("days_match"), "total",
    )
    fresh = F.max(F.when(F.col("days_match") == 0, F.col("total"))).over(Window.partitionBy(*key))
    return rows.withColumn("uplift_pct", _uplift_pct(F.col("total"), fresh))


def domain_uplift(traffic: DataFrame, daily: DataFrame, weekly: DataFrame) -> DataFrame:
    """Sessions and expected revenue per domain under two scored strategies, over dates that both cover."""
    common = daily.select("date").distinct().join(weekly.select("date").distinct(), "date")
    rows = _stack(
        traffic.select("date", "domain", "session_count"),
        daily.select("date", "domain", F.col("revenue").alias("daily_revenue")),
        weekly.select("date", "domain", F.col("revenue").alias("weekly_revenue")),
    ).join(common, "date", "left_semi")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0)).alias(c)
    domains = rows.groupBy("domain").agg(F.sum("session_count").alias("session_count"), total("daily_revenue"), total("weekly_revenue"))
    return domains.withColumn("uplift_pct", _uplift_pct(F.col("daily_revenue"), F.col("weekly_revenue")))


def strategy_coverage(traffic: DataFrame, continents: DataFrame, assigned: DataFrame, scored: DataFrame,
                      strategies: Sequence[str]) -> DataFrame:
    """Sessions per strategy and date without a continent, a config or a revenue estimate, and with all three.

    ``assigned`` and ``scored`` have a column ``strategy``.  Each of ``strategies``
    gets a row for every date that has traffic.
    """
    mapped = continents.select(F.col("geo_country").alias("country_code"), F.lit(True).alias("mapped")).distinct()
    dates = traffic.join(mapped, "country_code", "left").groupBy("date").agg(
        F.sum("session_count").alias("session_count"),
        F.sum(F.when(F.col("mapped"), 0).otherwise(F.col("session_count"))).alias("unmapped_sessions"),
    )
    key = ("strategy", "date", *COHORT_DIMS)
    rows = _stack(
        assigned.select(*key, F.col("session_count").alias("sessions"), F.col("bidders").isNotNull().alias("has_config")),
        scored.select(*key, "revenue"),
    ).groupBy(*key).agg(F.max("sessions").alias("sessions"), F.max("has_config").alias("has_config"), F.max("revenue").alias("revenue"))
    sessions_if = lambda condition: F.sum(F.when(condition, F.col("sessions")).otherwise(0))
    has_revenue = F.col("revenue").isNotNull()
    classes = rows.groupBy("strategy", "date").agg(
        sessions_if(~F.col("has_config")).alias("no_config_sessions"),
        sessions_if(F.col("has_config") & ~has_revenue).alias("unscored_sessions"),
        sessions_if(F.col("has_config") & has_revenue).alias("scored_sessions"),
        F.sum("revenue").alias("revenue"),
    )
    counts = ("no_config_sessions", "unscored_sessions", "scored_sessions")
    names = F.explode(F.array(*[F.lit(s) for s in strategies]))
    return dates.withColumn("strategy", names).join(classes, ["strategy", "date"], "left").select(
        "strategy", "date", "session_count", "unmapped_sessions",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "revenue",
    )


def live_group_revenue(auctions: DataFrame, wins: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Realised revenue per thousand sessions of each test group, per date and (NULL date) overall, against control.

    Wins are summed per auction and placement before the join, so repeated
    auctions and wins count as often as they pair without making the pairs.
    """
    tags = ("fs_auction_id", "fs_session_id", "fs_testgroup")
    rows = auctions.where(has_required_tags("kvps", MODE_KEYS["experiment"])).select(
        event_date("server_time").alias("date"), "placement_id", *[tag_value("kvps", k).alias(k) for k in tags]
    ).where(F.col("fs_session_id").isNotNull() & F.col("fs_testgroup").isin(list(LIVE_GROUPS)))
    won = wins.groupBy(F.col("auction_id").alias("fs_auction_id"), "placement_id").agg(F.sum("cpm").alias("cpm"))
    sessions = rows.join(won, ["fs_auction_id", "placement_id"], "left").groupBy("fs_testgroup", "fs_session_id").agg(
        F.min("date").alias("date"), (F.coalesce(F.sum("cpm"), F.lit(0.0)) / F.lit(1e7)).alias("revenue")
    ).where(F.col("date").between(F.lit(first), F.lit(last)))
    groups = sessions.groupingSets([["date", "fs_testgroup"], ["fs_testgroup"]], "date", "fs_testgroup").agg(
        F.count(F.lit(1)).alias("session_count"), F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("revenue_sq"),
    )
    rps = rps_columns(F.col("session_count"), F.col("revenue"), F.col("revenue_sq"))
    stats = groups.select("date", "fs_testgroup", "session_count", "revenue", rps["rps"].alias("rps"), rps["rps_std"].alias("rps_std"))
    is_control = F.col("fs_testgroup") == CONTROL_GROUP
    control = lambda c: F.max(F.when(is_control, F.col(c))).over(Window.partitionBy("date"))
    error = F.sqrt(F.col("rps_std") * F.col("rps_std") + control("rps_std") * control("rps_std"))
    return stats.select(
        "*",
        F.when(~is_control, (F.try_divide(F.col("rps"), control("rps")) - F.lit(1.0)) * F.lit(100.0)).alias("uplift_pct"),
        F.when(~is_control, F.try_divide(F.abs(F.col("rps") - control("rps")), error)).alias("z_score"),
    )
