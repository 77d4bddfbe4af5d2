"""How far each winning bid gets on its way into the bidder statistics.

Every step of the daily jobs that can lose a win has a rank.  Each auction
carries the highest rank that it reaches, and a win takes the maximum over its
auctions, so repeated auctions and repeated wins need no special case: wins are
added up per (auction, bidder) first and get one outcome together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.functions.tags import tag_value
from stackrank.operators import sessions as ses
from stackrank.operators.hierarchy import eligible_facts

#: Where a win is lost, in the order of the steps; the last outcome is a win that counts.
OUTCOMES = ("no_auction", "missing_tags", "other_group", "outside_dates", "no_position", "not_eligible", "counted")
_RANK = {name: i for i, name in enumerate(OUTCOMES)}

AUCTION = ("fs_auction_id", "placement_id")


def _auction_ranks(auctions: DataFrame, parsed_experiment: DataFrame) -> DataFrame:
    """Highest rank that each auction reaches before it meets its wins."""
    seen = auctions.select(tag_value("kvps", "fs_auction_id").alias("fs_auction_id"), "placement_id", F.lit(_RANK["missing_tags"]).alias("rank"))
    parsed = parsed_experiment.select(*AUCTION, F.lit(_RANK["other_group"]).alias("rank"))
    return seen.union(parsed).groupBy(*AUCTION).agg(F.max("rank").alias("auction_rank"))


def _group_ranks(groups: DataFrame, positions: DataFrame, statuses: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Rank of each session group (its key columns, date): dated outside the window, without the winner's position, or further."""
    inside = F.col("date").between(F.lit(first), F.lit(last))
    rows = ses.session_bidder_statuses(groups.where(inside).withColumn("revenue", F.lit(0.0)), positions, statuses)
    placed = rows.where(F.col("bidder") == F.col("winning_bidder"))
    eligible = eligible_facts(placed).select(*ses.SESSION_KEYS, F.lit(_RANK["counted"]).alias("rank"))
    ranks = (
        groups.select(*ses.SESSION_KEYS, F.when(inside, _RANK["no_position"]).otherwise(_RANK["outside_dates"]).alias("rank"))
        .union(placed.select(*ses.SESSION_KEYS, F.lit(_RANK["not_eligible"])))
        .union(eligible)
    )
    return ranks.groupBy(F.struct(*ses.SESSION_KEYS).alias("session_group")).agg(F.max("rank").alias("group_rank"))


def attribute_wins(auctions: DataFrame, parsed_experiment: DataFrame, wins: DataFrame, devices: DataFrame, rtt_bands: DataFrame,
                   positions: DataFrame, statuses: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Wins and their revenue per ingestion date, bidder and outcome (see ``OUTCOMES``); every row of ``wins`` counts once."""
    summed = wins.groupBy(F.col("auction_id").alias("fs_auction_id"), "placement_id", "bidder", "partition_date").agg(
        F.count(F.lit(1)).alias("wins"), F.sum(F.coalesce("cpm", F.lit(0.0))).alias("cpm"))
    winners = summed.select(*AUCTION, "bidder").distinct()

    experiment = parsed_experiment.where(F.col("fs_testgroup") == ses.EXPERIMENT_GROUP)
    bids = experiment.select(*AUCTION, "date", "country_code", "domain", "fs_clientservermask", "fs_session_id", "floors_rtt").join(winners, list(AUCTION))
    bids = bids.groupBy(*[c for c in bids.columns if c != "date"]).agg(F.min("date").alias("date"))
    bids = ses.with_device_and_rtt(bids, devices, rtt_bands).withColumn("winning_bidder", F.col("bidder"))
    bids = bids.select(*AUCTION, "bidder", F.struct(*ses.SESSION_KEYS).alias("session_group"), "date")
    groups = bids.groupBy("session_group").agg(F.min("date").alias("date")).select("session_group.*", "date")
    # Structs are equal if all their fields are equal or missing together, as in a grouping.
    reached = bids.join(_group_ranks(groups, positions, statuses, first, last), "session_group").groupBy(*AUCTION, "bidder").agg(
        F.max("group_rank").alias("group_rank")).withColumnRenamed("bidder", "winner")

    same_bid = [summed[c] == reached[c] for c in AUCTION] + [summed["bidder"].eqNullSafe(reached["winner"])]
    ranked = summed.join(reached, same_bid, "left").drop(*[reached[c] for c in AUCTION]).join(
        _auction_ranks(auctions, parsed_experiment), list(AUCTION), "left")
    rank = F.greatest(F.lit(0), "auction_rank", "group_rank")
    return ranked.groupBy("partition_date", "bidder", F.get(F.array(*map(F.lit, OUTCOMES)), rank).alias("outcome")).agg(
        F.sum("wins").alias("wins"), (F.sum("cpm") / F.lit(1e7)).alias("revenue"))
