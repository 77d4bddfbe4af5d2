"""Each outcome of a winning bid, on made-up auctions, and the totals over the sample."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stackrank.operators import attribution
from stackrank.operators import sessions as ses
from stackrank.plans import queries as q
from stackrank.plans.params import FactWindow
from stackrank.plans.study import Study

DAY = dt.date(2024, 9, 10)
TAGS = ("fs_auction_id", "fs_clientservermask", "fs_testgroup", "floors_rtt", "fs_session_id")


def auction(name, mask="110", group="experiment", day=DAY, skip=(), session=None):
    millis = int(dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    values = dict(zip(TAGS, (name, mask, group, "50", session or f"s-{name}")))
    return millis, "p", "US", "https://a.com/x", [f"{k}={v}" for k, v in values.items() if k not in skip], DAY


def test_every_outcome(spark):
    auctions = spark.createDataFrame([
        auction("untagged", skip=("floors_rtt",)), auction("control", group="control"), auction("early", day=DAY - dt.timedelta(days=1)),
        auction("server", mask="120"), auction("short", mask="1"), auction("good"), auction("good"),
        auction("twice", group="control"), auction("twice"),  # ingested again with another group: the better outcome counts
    ], "server_time long, placement_id string, iso string, page_url string, kvps array<string>, partition_date date")
    wins = spark.createDataFrame([
        ("none", "p", "b", 1e7), ("good", "other", "b", 1e7), (None, "p", "b", 1e7), ("untagged", "p", "b", 1e7), ("control", "p", "b", 1e7), ("early", "p", "b", 1e7),
        ("server", "p", "b", 1e7), ("short", "p", "b", 1e7), ("good", "p", None, 1e7), ("good", "p", "amazon", 1e7),
        ("good", "p", "b", 2e7), ("good", "p", "b", 2e7), ("good", "p", "b", None), ("twice", "p", "b", 3e7),
    ], "auction_id string, placement_id string, bidder string, cpm double").withColumn("partition_date", F.lit(DAY))
    positions = spark.createDataFrame([(1, "amazon"), (2, "b")], "position long, bidder string")
    statuses = spark.createDataFrame([("0", "disabled"), ("1", "client"), ("2", "server")], "mask_value string, status string")
    suffixes = spark.createDataFrame([("com",)], "suffix string")
    devices = spark.createDataFrame([], "session_id string, device_class string, os string, device_category string")
    bands = spark.createDataFrame([("unknown", 0, None, "fast")], "device_category string, rtt_min long, rtt_max long, rtt_category string")
    rows = attribution.attribute_wins(auctions, ses.parsed_auctions(auctions, suffixes, "experiment"), wins, devices, bands, positions, statuses, DAY, DAY)
    assert {(r.bidder, r.outcome): (r.wins, r.revenue) for r in rows.collect()} == {
        ("b", "no_auction"): (3, 3.0), ("b", "missing_tags"): (1, 1.0), ("b", "other_group"): (1, 1.0), ("b", "outside_dates"): (1, 1.0),
        ("b", "not_eligible"): (1, 1.0), ("b", "no_position"): (1, 1.0), (None, "no_position"): (1, 1.0), ("amazon", "not_eligible"): (1, 1.0),
        ("b", "counted"): (4, 7.0),
    }


def test_all_wins_are_covered_once(spark, data_root):
    tables, window = os.path.join(data_root, "sf0.01"), FactWindow.between(dt.date(2024, 9, 1), dt.date(2024, 9, 20))
    rows = q.win_attribution_audit(spark, tables, window)
    total = rows.agg(F.sum("wins"), F.count("*"), F.count_distinct("partition_date", F.coalesce("bidder", F.lit("")), "outcome")).first()
    assert total[0] == Study(spark, tables, window).wins_window().count()
    assert total[1] == total[2] and {r.outcome for r in rows.select("outcome").distinct().collect()} <= set(attribution.OUTCOMES)
