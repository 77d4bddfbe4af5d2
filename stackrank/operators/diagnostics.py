"""Diagnostics: rank-gap significance, z-score distributions and rank stability.

Pairs are formed with ``lead`` over a bounded number of rank gaps, never by a
self-join over all pairs of a cohort.  Histogram ranges come from a grouped
aggregate (partial per partition), and curves are filled over ordered windows
whose partitions are bounded by bins times ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackrank.operators.hierarchy import COHORT_DIMS

Z_CAP = 2.5
BINS = 100
MAX_GAP = 4
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def rank_pair_z_scores(stats: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """z of the rps gap between bidders 1..max_gap ranks apart in each (level, date, cohort)."""
    w = Window.partitionBy("config_level", "date", *COHORT_DIMS).orderBy("rn")
    lead_cols = {}
    for g in range(1, max_gap + 1):
        lead_cols[f"_rn{g}"] = F.lead("rn", g).over(w)
        lead_cols[f"_rps{g}"] = F.lead("rps", g).over(w)
        lead_cols[f"_std{g}"] = F.lead("rps_std", g).over(w)
    with_leads = stats.withColumns(lead_cols)
    leads = [
        F.struct(F.col(f"_rn{g}").alias("rn2"), F.col(f"_rps{g}").alias("rps2"), F.col(f"_std{g}").alias("std2"))
        for g in range(1, max_gap + 1)
    ]
    pairs = with_leads.select("config_level", "rn", "rps", "rps_std", F.explode(F.array(*leads)).alias("p")).where(
        F.col("p.rn2").isNotNull()
    )
    pairs = pairs.where(
        (F.col("p.rn2") - F.col("rn") <= F.lit(max_gap)) & (F.col("rps_std") > 0) & (F.col("p.std2") > 0)
    )
    z = F.abs(F.col("rps") - F.col("p.rps2")) / F.sqrt(F.col("rps_std") ** 2 + F.col("p.std2") ** 2)
    return pairs.select(
        "config_level",
        F.col("rn").cast("int").alias("rn_1"),
        (F.col("p.rn2") - F.col("rn")).cast("int").alias("rn_1_2"),
        z.alias("z_score"),
    )


def _capped(z: DataFrame, cap: float) -> DataFrame:
    return z.withColumn("z", F.least(F.col("z_score"), F.lit(cap)))


def _edge(b):
    return F.col("lo") + (b - 1) * F.col("w")


def z_score_histogram(z_scores: DataFrame, bins: int = BINS, cap: float = Z_CAP) -> DataFrame:
    """Counts of capped z per (level, gap, rank) in equal bins over the group's own range."""
    group = ["config_level", "rn_1_2", "rn_1"]
    z = _capped(z_scores, cap)
    ranges = z.groupBy(*group).agg(F.min("z").alias("_lo0"), F.max("z").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    ranges = ranges.select(
        *group,
        F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
        F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    located = z.join(ranges, group, "inner")
    guess = (F.floor((F.col("z") - F.col("lo")) / F.col("w")) + 1).cast("int")
    located = located.withColumn("_b", guess)
    fixed = (
        F.when(F.col("z") < _edge(F.col("_b")), F.col("_b") - 1)
        .when(F.col("z") >= _edge(F.col("_b") + 1), F.col("_b") + 1)
        .otherwise(F.col("_b"))
    )
    located = located.withColumn("bin", F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))
    counts = located.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("count"))
    dense = ranges.select(*group, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return dense.join(counts, [*group, "bin"], "left").select(
        *group,
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("left_edge"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def z_score_cdf(histogram: DataFrame) -> DataFrame:
    """Cumulative share of each group's z-scores up to each bin."""
    group = ["config_level", "rn_1_2", "rn_1"]
    running = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*group)
    return histogram.select(
        *group, "bin", "left_edge",
        (F.sum("count").over(running) / F.sum("count").over(total)).alias("cdf"),
    )


def aligned_z_score_curves(cdf: DataFrame, order_below: float = 2.0) -> DataFrame:
    """Curves of all ranks of one gap on the union of their left edges, with a display order."""
    gap = ["config_level", "rn_1_2"]
    xs = cdf.select(*gap, F.col("left_edge").alias("x")).distinct()
    ranks = cdf.select(*gap, "rn_1").distinct()
    grid = xs.join(ranks, gap, "inner").select(*gap, "rn_1", "x", F.lit(None).cast("double").alias("cdf"),
                                              F.lit(1).alias("_grid"))
    points = cdf.select(*gap, "rn_1", F.col("left_edge").alias("x"), "cdf", F.lit(0).alias("_grid"))
    both = grid.unionByName(points)
    series = Window.partitionBy(*gap, "rn_1").orderBy("x", "_grid")
    fwd = F.last("cdf", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bwd = F.first("cdf", ignorenulls=True).over(series.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    filled = both.withColumn("_f", F.coalesce(fwd, bwd)).where(F.col("_grid") == 1).select(
        *gap, "x", "rn_1", F.col("_f").alias("cdf")
    )
    below = filled.where(F.col("x") < F.lit(order_below))
    x_star = below.groupBy(*gap).agg(F.max("x").alias("_xs"))
    at_star = filled.join(x_star, gap, "inner").where(F.col("x") == F.col("_xs")).select(
        *gap, "rn_1", F.col("cdf").alias("_c")
    )
    order = at_star.withColumn(
        "series_rank",
        F.row_number().over(Window.partitionBy(*gap).orderBy(F.col("_c").desc(), F.col("rn_1").asc())),
    ).select(*gap, "rn_1", "series_rank")
    return filled.join(order, [*gap, "rn_1"], "left").select(
        *gap, "x", "rn_1", "cdf", F.col("series_rank").cast("int").alias("series_rank")
    )


def approx_z_score_quantiles(z_scores: DataFrame, quantiles: Sequence[float] = QUANTILES,
                             cap: float = Z_CAP, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of capped z per (level, gap, rank), with the exact group size."""
    group = ["config_level", "rn_1_2", "rn_1"]
    z = _capped(z_scores, cap)
    agg = z.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("z", list(quantiles), accuracy).alias("_qs"),
    )
    qs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("_qs").alias("z_q"))
    return agg.select(*group, "n", F.explode(qs).alias("_e")).select(
        *group, F.col("_e.q").alias("q"), "n", F.col("_e.z_q").alias("z_q")
    )


def rank_summary(stats: DataFrame, scope: str | None = None) -> DataFrame:
    """How often, with how many sessions and at what mean rps each bidder held each rank."""
    scope_col = F.lit(scope) if scope is not None else F.col("config_level").cast("string")
    grouped = stats.withColumn("scope", scope_col).groupBy("scope", "bidder", "rn").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("session_count").alias("session_count"),
        F.avg("rps").alias("rps"),
    )
    return grouped.select(
        "scope", "bidder", F.col("rn").cast("int").alias("rn"), "count", "session_count", "rps",
        (F.col("session_count") * F.col("rps")).alias("revenue"),
    )


def rank_cdf(summary: DataFrame) -> DataFrame:
    """Per bidder and metric, cumulative percentage earned at each rank or better."""
    bidders = summary.select("scope", "bidder").distinct()
    ranks = summary.select("scope", "rn").distinct()
    grid = bidders.join(ranks, "scope", "inner")
    full = grid.join(summary, ["scope", "bidder", "rn"], "left")
    metrics = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value"))
            for m in ("count", "session_count", "revenue")
        ]
    )
    long = full.select("scope", "bidder", "rn", F.explode(metrics).alias("_m")).select(
        "scope", "_m.metric", "bidder", "rn", "_m.value"
    )
    series = Window.partitionBy("scope", "metric", "bidder")
    running = series.orderBy("rn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("value").over(series)
    with_pct = long.withColumn(
        "cum_pct", F.when(total != 0, F.lit(100.0) * F.sum("value").over(running) / total)
    )
    means = with_pct.groupBy("scope", "metric", "bidder").agg(F.avg("cum_pct").alias("_mean"))
    order = means.withColumn(
        "series_rank",
        F.row_number().over(
            Window.partitionBy("scope", "metric").orderBy(F.col("_mean").desc_nulls_last(), F.col("bidder").asc())
        ),
    ).drop("_mean")
    return with_pct.join(order, ["scope", "metric", "bidder"], "left").select(
        "scope", "metric", "bidder", "rn", "value", "cum_pct", F.col("series_rank").cast("int")
    )


def bidder_daily_trend(stats: DataFrame, country: str | None = "US", device: str | None = "desktop") -> DataFrame:
    """Per level, date and bidder: mean rank, rows, sessions and mean rps, optionally sliced."""
    rows = stats
    if country is not None:
        rows = rows.where(F.col("country_code").isNull() | (F.col("country_code") == country))
    if device is not None:
        rows = rows.where(F.col("device_category").isNull() | (F.col("device_category") == device))
    return _trend(rows, ["config_level", "date", "bidder"])


def bidder_continent_trend(stats: DataFrame) -> DataFrame:
    """Per level, date, continent and bidder: mean rank, rows, sessions and mean rps."""
    rows = stats.where(F.col("config_level") >= 1)
    return _trend(rows, ["config_level", "date", "bidder", "geo_continent"])


def _trend(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.avg("rn").alias("rn"),
        F.count(F.lit(1)).alias("count"),
        F.sum("session_count").alias("session_count"),
        F.avg("rps").alias("rps"),
    )


def bidder_trend_grid(trend: DataFrame) -> DataFrame:
    """Date-by-bidder grid of mean rank and rps, bidders ordered by their latest-date value."""
    dates = trend.select("config_level", "date").distinct()
    bidders = trend.select("config_level", "bidder").distinct()
    grid = dates.join(bidders, "config_level", "inner")
    full = grid.join(trend.select("config_level", "date", "bidder", "rn", "rps"),
                     ["config_level", "date", "bidder"], "left")
    latest = trend.groupBy("config_level").agg(F.max("date").alias("_last"))
    last_vals = full.join(latest, "config_level").where(F.col("date") == F.col("_last"))
    by_level = Window.partitionBy("config_level")
    order = last_vals.select(
        "config_level", "bidder",
        F.row_number().over(by_level.orderBy(F.col("rn").desc_nulls_last(), F.col("bidder").asc())).alias("rn_order"),
        F.row_number().over(by_level.orderBy(F.col("rps").desc_nulls_last(), F.col("bidder").asc())).alias("rps_order"),
    )
    return full.join(order, ["config_level", "bidder"], "left").select(
        "config_level", "date", "bidder", "rn", "rps",
        F.col("rn_order").cast("int"), F.col("rps_order").cast("int"),
    )


def config_churn(config_strings: DataFrame) -> DataFrame:
    """Per level: how often a cohort's top-K set differs from its set on the previous calendar day.

    Compares each config with the same cohort's config of the day before, when
    both exist; the window holds one cohort's dates only.
    """
    series = Window.partitionBy("config_level", *COHORT_DIMS).orderBy("date")
    with_prev = config_strings.select(
        "config_level", "date", "bidders",
        F.lag("date").over(series).alias("_prev_date"),
        F.lag("bidders").over(series).alias("_prev"),
        *COHORT_DIMS,
    )
    adjacent = F.col("_prev_date") == F.date_sub(F.col("date"), 1)
    return with_prev.groupBy("config_level").agg(
        F.count(F.lit(1)).alias("cohort_days"),
        F.sum(F.when(adjacent, 1).otherwise(0)).cast("bigint").alias("comparisons"),
        F.sum(F.when(adjacent & (F.col("bidders") != F.col("_prev")), 1).otherwise(0)).cast("bigint").alias("changes"),
    ).withColumn("churn_rate", F.try_divide(F.col("changes").cast("double"), F.col("comparisons").cast("double")))
