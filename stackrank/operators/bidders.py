"""Reports on single bidders: what each is worth, how well its revenue is predicted, and where masks misstate it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackrank.functions.stats import rps_columns
from stackrank.operators.hierarchy import COHORT_DIMS, eligible_facts, with_continent
from stackrank.operators.revenue import attach_profiles
from stackrank.operators.sessions import SESSION_KEYS


def bidder_removal(assignments: DataFrame, profiles: DataFrame, bidder_count: int) -> DataFrame:
    """Expected revenue with and without each assigned bidder, whose place the next-ranked one takes.

    ``assignments`` list one bidder more than the ``bidder_count`` that are used: the one that moves up.
    Only rows that use a bidder change when it leaves, so one pass sums every bidder's change
    together with the revenue of all rows.
    """
    rows = assignments.where(F.col("bidders").isNotNull()).select("date", *COHORT_DIMS, "session_count", "bidders")
    earned = lambda bidder: F.coalesce(F.get(F.filter("bidder_rps", lambda e: e["bidder"] == bidder), F.lit(0))["rps"], F.lit(0.0))
    revenue = lambda bidder: earned(bidder) * F.col("session_count") / 1000
    used = F.slice("bidders", 1, bidder_count)
    scored = attach_profiles(rows, profiles).select(
        "session_count", revenue(F.get("bidders", F.lit(bidder_count))).alias("next"),
        F.transform(used, lambda b: F.struct(b.alias("bidder"), revenue(b).alias("revenue"))).alias("used"),
    )
    total = F.aggregate("used", F.lit(0.0), lambda acc, e: acc + e["revenue"])
    changes = F.transform("used", lambda e: F.struct(e["bidder"].alias("bidder"), (F.col("next") - e["revenue"]).alias("amount")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("bidder"), total.alias("amount")))
    sums = scored.select("session_count", F.explode(F.concat(whole, changes)).alias("e")).groupBy("e.bidder").agg(
        F.sum("session_count").alias("assigned_sessions"), F.sum("e.amount").alias("amount"))
    # One row for each bidder is left here, and one without a bidder for the revenue of all rows.
    all_revenue = F.max(F.when(F.col("bidder").isNull(), F.col("amount"))).over(Window.partitionBy(F.lit(0)))
    out = sums.withColumn("revenue", all_revenue).where(F.col("bidder").isNotNull())
    without = F.col("revenue") + F.col("amount")
    return out.select("bidder", "assigned_sessions", "revenue", without.alias("revenue_without"),
                      F.round((1 - F.try_divide(without, F.col("revenue"))) * 100, 6).alias("loss_pct"))


def revenue_forecast(facts: DataFrame, continents: DataFrame, profiles: DataFrame, days_match: int) -> DataFrame:
    """Revenue that the profiles of ``days_match`` days earlier predict for each bidder, beside what it earned.

    Each fact takes the most specific profile of that date.  Facts whose bidder it doesn't list have
    no prediction and are summed under a NULL level.
    """
    learned = profiles.select(F.date_add("date", days_match).alias("date")).distinct()
    rows = with_continent(eligible_facts(facts), continents).join(learned, "date", "left_semi")
    rows = rows.select(F.date_sub("date", days_match).alias("date"), "bidder", *COHORT_DIMS, "session_count", "revenue")
    rps = F.get(F.filter("bidder_rps", lambda e: e["bidder"] == F.col("bidder")), F.lit(0))["rps"]
    predicted = attach_profiles(rows, profiles).withColumn("rps", rps).select(
        F.when(F.col("rps").isNotNull(), F.col("profile_level")).alias("config_level"), "bidder", "session_count", "revenue",
        (F.col("session_count") * F.col("rps") / 1000).alias("predicted"),
    )
    sums = predicted.groupBy("config_level", "bidder").agg(
        F.sum("session_count").alias("session_count"), F.sum("predicted").alias("predicted_revenue"), F.sum("revenue").alias("revenue"))
    return sums.withColumn("error_pct", F.round((F.try_divide("predicted_revenue", "revenue") - 1) * 100, 6))


def contradicted_masks(statuses: DataFrame, min_ratio: float = 0.5) -> DataFrame:
    """Periods in which a bidder won although masks called it disabled.

    A date counts if the bidder's share of wins while ``disabled`` is at least ``min_ratio`` of its share
    while ``client``.  Each row is a longest run of consecutive such dates.  ``overridden_sessions``
    are those that the status overrides already treat as client; 0 marks a period that they miss.
    """
    won, disabled, client = F.col("bidder") == F.col("winning_bidder"), F.col("raw_status") == "disabled", F.col("raw_status") == "client"
    counts = {
        "disabled_sessions": disabled, "disabled_wins": disabled & won, "client_sessions": client, "client_wins": client & won,
        "overridden_sessions": disabled & (F.col("status") == "client"),
    }
    days = statuses.where(F.col("bidder").isNotNull()).groupBy("bidder", "date").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    # Shares are compared without dividing: a bidder without client rows has a share of 0 there.
    enough = F.col("disabled_wins") * F.col("client_sessions") >= F.lit(min_ratio) * F.col("client_wins") * F.col("disabled_sessions")
    found = days.where((F.col("disabled_wins") > 0) & enough)
    place = F.row_number().over(Window.partitionBy("bidder").orderBy("date"))
    runs = found.withColumn("_run", F.date_sub("date", place)).groupBy("bidder", "_run")
    names = ("disabled_sessions", "disabled_wins", "client_sessions", "client_wins", "overridden_sessions")
    return runs.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), *[F.sum(c).alias(c) for c in names]).drop("_run")


def bidder_interactions(statuses: DataFrame, continents: DataFrame) -> DataFrame:
    """What each bidder earns per thousand sessions that also call a certain other bidder, and in those that don't.

    Sessions are first summed by continent, called bidders and winner, which leaves few rows to pair.
    """
    calls = eligible_facts(statuses).groupBy("date", *SESSION_KEYS, "revenue").agg(F.array_sort(F.collect_set("bidder")).alias("called"))
    earned = [F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"), F.sum(F.col("revenue") * F.col("revenue")).alias("revenue_sq")]
    sets = with_continent(calls, continents).groupBy("geo_continent", "called", "winning_bidder").agg(*earned)
    everyone = sets.select(F.explode("called").alias("bidder")).agg(F.collect_set("bidder")).scalar()
    level = lambda number, continent: F.struct(F.lit(number).alias("config_level"), continent.alias("geo_continent"))
    levels = F.array(level(0, F.lit(None).cast("string")), level(1, F.col("geo_continent")))
    one = sets.withColumn("level", F.explode(levels)).select("level.*", "called", "winning_bidder", "n", "revenue", "revenue_sq", F.explode("called").alias("bidder"))
    one = one.where((F.col("config_level") == 0) | (F.length("geo_continent") > 0))
    pairs = one.withColumn("other_bidder", F.explode(everyone)).where(F.col("other_bidder") != F.col("bidder"))
    together, won = F.array_contains("called", F.col("other_bidder")), F.col("bidder").eqNullSafe(F.col("winning_bidder"))

    def sums(kind: str, rows: Column) -> list[Column]:
        return [F.sum(F.when(rows, F.col("n")).otherwise(0)).alias(f"sessions_{kind}"),
                *[F.sum(F.when(rows & won, F.col(c)).otherwise(0.0)).alias(f"{c}_{kind}") for c in ("revenue", "revenue_sq")]]

    out = pairs.groupBy("config_level", "geo_continent", "bidder", "other_bidder").agg(*sums("with", together), *sums("without", ~together))
    out = out.where((F.col("sessions_with") > 0) & (F.col("sessions_without") > 0))
    a, b = (rps_columns(*[F.col(f"{c}_{kind}") for c in ("sessions", "revenue", "revenue_sq")]) for kind in ("with", "without"))
    noise = F.sqrt(a["rps_std"] * a["rps_std"] + b["rps_std"] * b["rps_std"])
    return out.select("config_level", "geo_continent", "bidder", "other_bidder", "sessions_with", "sessions_without",
                      a["rps"].alias("rps_with"), b["rps"].alias("rps_without"), F.round(F.try_divide(a["rps"] - b["rps"], noise), 6).alias("z_score"))
