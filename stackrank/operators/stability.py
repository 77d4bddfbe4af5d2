"""How firm configs are: held until a newcomer is significantly better, and learned again without lucky sessions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS, eligible_facts, nonempty_dims, rollup_levels, with_continent
from stackrank.operators.ranking import GROUP_KEYS

SERIES = ("config_level", *COHORT_DIMS)


def _with(value: Column, body) -> Column:
    """``body(value)``, with the value computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _next_config(held: Column, ranked: Column, bidder_count: int, z_min: float) -> Column:
    """The bidders called after ``held`` on a day with the given (rn, bidder, rps, rps_std), in rn order.

    The best outsider meets the worst member, the second best the second worst, and so on until a
    pair fails.  A bidder that was swapped can't be part of a later swap: rps falls with rn.
    """
    stay = F.filter(ranked, lambda r: F.array_contains(held, r["bidder"]))
    outside = F.filter(ranked, lambda r: ~F.array_contains(held, r["bidder"]))

    def fill(sides: Column) -> Column:
        free = F.lit(bidder_count) - F.size(sides["stay"])
        members = F.array_sort(F.concat(sides["stay"], F.slice(sides["outside"], F.lit(1), free)))
        return F.struct(members.alias("members"), F.slice(sides["outside"], free + 1, F.size(sides["outside"])).alias("others"))

    def better(new: Column, old: Column) -> Column:
        noise = F.sqrt(new["rps_std"] * new["rps_std"] + old["rps_std"] * old["rps_std"])
        return F.coalesce(new["rps"] - old["rps"] > F.lit(float(z_min)) * noise, F.lit(False))

    def swap(sides: Column) -> Column:
        wins = F.zip_with(sides["others"], F.reverse(sides["members"]), better)
        # The appended pair fails, so that one always does.
        swaps = (F.array_position(F.concat(wins, F.array(F.lit(False))), F.lit(False)) - 1).cast("int")
        return _with(swaps, lambda n: F.array_sort(F.concat(
            F.slice(sides["members"], F.lit(1), F.size(sides["members"]) - n), F.slice(sides["others"], F.lit(1), n))))

    config = _with(_with(F.struct(stay.alias("stay"), outside.alias("outside")), fill), swap)
    return F.transform(config, lambda r: r["bidder"])


def stable_configs(stats: DataFrame, bidder_count: int, z_min: float = 2.0, earlier: DataFrame | None = None) -> DataFrame:
    """Top-K configs that swap a bidder only for one whose rps is higher by more than ``z_min`` standard errors.

    Each (level, cohort) is a series over its dates.  Members without statistics on a date leave, and the
    best outsiders fill free places.  ``joined_count`` is missing on the first date of a series.

    With the ``earlier`` configs of a former run, returns the configs of later dates only, as a run over all dates
    would.  A series is gathered into one row: at most one entry for each date and bidder.
    """
    day = F.struct("date", F.array_sort(F.collect_list(F.struct("rn", "bidder", "rps", "rps_std"))).alias("ranked"))
    none = F.lit(None).cast("array<string>")
    if earlier is not None:
        known = earlier.agg(F.max("date")).scalar()
        stats = stats.where(F.coalesce(F.col("date") > known, F.lit(True)))
    days = stats.groupBy(*GROUP_KEYS).agg(day.alias("day")).select(*SERIES, "day", none.alias("held"))
    if earlier is not None:
        last = earlier.groupBy(*SERIES).agg(F.max_by("bidders", "date").alias("held"))
        days = days.unionByName(last, allowMissingColumns=True)
    series = days.groupBy(*SERIES).agg(F.array_sort(F.collect_list("day")).alias("days"), F.first("held", ignorenulls=True).alias("held"))

    start = F.struct("held", F.lit(None).cast("array<struct<date:date,bidders:array<string>,joined_count:int>>").alias("configs"))

    def follow(state: Column, today: Column) -> Column:
        before = F.coalesce(state["held"], F.array().cast("array<string>"))

        def add(bidders: Column) -> Column:
            joined = F.when(state["held"].isNotNull(), F.size(F.array_except(bidders, state["held"])))
            row = F.struct(today["date"].alias("date"), bidders.alias("bidders"), joined.alias("joined_count"))
            return F.struct(bidders.alias("held"), F.when(state["configs"].isNull(), F.array(row)).otherwise(F.concat(state["configs"], F.array(row))).alias("configs"))

        return _with(_next_config(before, today["ranked"], bidder_count, z_min), add)

    configs = series.select(*SERIES, F.explode(F.aggregate("days", start, follow)["configs"]).alias("c"))
    return configs.select("config_level", "c.date", *COHORT_DIMS, "c.bidders", "c.joined_count")


def stability_summary(configs: dict[float, DataFrame], revenues: dict[float, DataFrame]) -> DataFrame:
    """Changes of the configs held with each ``z_min``, beside their daily ``revenues`` over the dates that all have."""
    tagged = lambda frames: reduce(DataFrame.unionByName, [df.withColumn("z_min", F.lit(float(z))) for z, df in frames.items()])
    changes = tagged(configs).groupBy("z_min").agg(
        F.count(F.lit(1)).alias("config_count"), F.count_if(F.col("joined_count") > 0).alias("changed_configs"),
        F.coalesce(F.sum("joined_count"), F.lit(0)).alias("joined_bidders"))
    # One row for each date and z_min.
    shared = tagged(revenues).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("date"))).where(F.col("_n") == len(revenues))
    total = shared.groupBy("z_min").agg(F.sum("revenue").alias("revenue"))
    rows = changes.join(total, "z_min", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    base = F.max(F.when(F.col("z_min") == 0, F.col("revenue"))).over(Window.partitionBy(F.lit(0)))
    return rows.withColumn("uplift_pct", F.round((F.try_divide(F.col("revenue"), base) - 1) * 100, 6))


def best_sessions(statuses: DataFrame, continents: DataFrame) -> DataFrame:
    """Largest revenue of one session that each eligible bidder won, per level, date and cohort."""
    won = eligible_facts(statuses).where(F.col("bidder") == F.col("winning_bidder"))
    finest = won.groupBy("date", "bidder", *[d for d in COHORT_DIMS if d != "geo_continent"]).agg(F.max("revenue").alias("best"))
    rows = with_continent(finest, continents).select("date", "bidder", *COHORT_DIMS, "best")
    levels = rollup_levels(rows, ["date", "bidder"], DAILY_LEVELS, COHORT_DIMS, [F.max("best").alias("best_revenue")])
    return levels.where(nonempty_dims(DAILY_LEVELS)).select(*GROUP_KEYS, "bidder", "best_revenue")


def fragile_configs(stats: DataFrame, best: DataFrame, bidder_count: int) -> DataFrame:
    """Top-K bidders of each cohort beside those ranked without every bidder's best session.

    ``best_share`` is the share of the cohort's revenue that these sessions brought.
    """
    keys = (*GROUP_KEYS, "bidder")
    same = reduce(lambda a, b: a & b, [F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
    rows = stats.alias("s").join(best.alias("b"), same, "left").select(
        *[f"s.{k}" for k in keys], "s.rn", "s.session_count", "s.revenue", F.coalesce("b.best_revenue", F.lit(0.0)).alias("best"))
    # Revenue has seven decimals; without rounding, equal remainders could differ in the last bits.
    rest = F.round(F.col("revenue") - F.col("best"), 7) / F.col("session_count")
    groups = rows.groupBy(*GROUP_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("rn", "bidder")))["bidder"].alias("ranked"),
        F.array_sort(F.collect_list(F.struct((F.lit(0.0) - rest).alias("order"), "bidder")))["bidder"].alias("steady"),
        F.try_divide(F.sum("best"), F.sum("revenue")).alias("best_share"))
    out = groups.withColumns({"bidders": F.slice("ranked", 1, bidder_count), "steady_bidders": F.slice("steady", 1, bidder_count)})
    changed = F.array_sort("bidders") != F.array_sort("steady_bidders")
    return out.select(*GROUP_KEYS, "bidders", "steady_bidders", changed.alias("changed"), "best_share")
