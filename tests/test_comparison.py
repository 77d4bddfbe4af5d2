"""Strategy comparisons on small hand-built tables, and their laws over the sample."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stackrank.operators import comparison as cmp
from stackrank.plans import jobs
from stackrank.plans import queries as q

D1, D2 = dt.date(2024, 9, 1), dt.date(2024, 9, 2)
COHORT = ("NA", "US", None, "desktop", "fast")
DIMS = "geo_continent string, country_code string, domain string, device_category string, rtt_category string"


def test_a_changed_config_costs_what_the_kept_one_would_have_earned(spark):
    assigned = lambda *rows: spark.createDataFrame([(d, *COHORT, b) for d, b in rows], f"date date, {DIMS}, bidders array<string>")
    scored = lambda *rows: spark.createDataFrame([(d, *COHORT, r) for d, r in rows], f"date date, {DIMS}, revenue double")
    now, before = assigned((D1, ["a", "c"]), (D2, ["b", "a"])), assigned((D1, ["a", "b"]), (D2, ["a", "b"]))
    row = cmp.churn_cost(now, before, scored((D1, 7.0), (D2, 5.0)), scored((D1, 8.0), (D2, 5.0))).collect()
    assert [tuple(r)[5:] for r in row] == [(2, 1, 7.0, 8.0, 1.0)]
    assert cmp.churn_cost(now, assigned((D1, None), (D2, [])), scored(), scored()).count() == 0


def test_coverage_puts_every_session_into_one_class(spark):
    traffic = spark.createDataFrame(
        [(D1, "US", 10), (D1, "CA", 20), (D1, "GB", 40), (D1, None, 1), (D1, "ZZ", 2), (D2, "ZZ", 5)], "date date, country_code string, session_count long")
    continents = spark.createDataFrame([("US", "NA"), ("CA", "NA"), ("GB", "EU")], "geo_country string, geo_continent string")
    row = lambda cc, *more: ("s", D1, "NA", cc, None, "d", "r", *more)
    assigned = spark.createDataFrame([row("US", 10, ["a"]), row("CA", 20, None), row("GB", 40, ["a"])], f"strategy string, date date, {DIMS}, session_count long, bidders array<string>")
    scored = spark.createDataFrame([row("US", 3.0)], f"strategy string, date date, {DIMS}, revenue double")
    out = sorted(tuple(r) for r in cmp.strategy_coverage(traffic, continents, assigned, scored, ["s"]).collect())
    assert out == [("s", D1, 73, 3, 20, 40, 10, 3.0), ("s", D2, 5, 5, 0, 0, 0, None)]


def test_live_groups_compare_with_control(spark):
    def auction(group, session, auction_id):
        return int(dt.datetime(2024, 9, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1000), "p", [
            f"fs_auction_id={auction_id}", "fs_clientservermask=1", f"fs_testgroup={group}", "floors_rtt=5", f"fs_session_id={session}"]

    auctions = spark.createDataFrame(
        [auction("control", "s1", "a1"), auction("control", "s2", "a2"), auction("optimised", "s3", "a3"), auction("optimised", "s3", "a3"), auction("other", "s4", "a4")],
        "server_time long, placement_id string, kvps array<string>")
    wins = spark.createDataFrame([("a1", "p", 2e7), ("a3", "p", 1e7), ("a3", "p", 1e7), ("a4", "p", 9e7)], "auction_id string, placement_id string, cpm double")
    rows = {(r.date, r.fs_testgroup): r for r in cmp.live_group_revenue(auctions, wins, D1, D1).collect()}
    assert set(rows) == {(d, g) for d in (D1, None) for g in ("control", "optimised")}
    control, optimised = rows[D1, "control"], rows[None, "optimised"]
    assert (control.session_count, control.revenue, control.rps, control.uplift_pct, control.z_score) == (2, 2.0, 1000.0, None, None)
    assert (optimised.session_count, optimised.revenue, optimised.rps, optimised.uplift_pct) == (1, 4.0, 4000.0, pytest.approx(300))
    assert optimised.z_score == pytest.approx(3000 / control.rps_std)


def test_reports_over_the_sample_keep_their_laws(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    grid = dict(smoothing=(1,), lags=(0, 1))
    lags = jobs.lag_sensitivity_report(spark, tables, **grid).collect()
    assert {r.days_match for r in lags} == {0, 1} and all(r.uplift_pct in (0, None) for r in lags if r.days_match == 0)
    coverage = jobs.strategy_coverage_report(spark, tables, **grid)
    classes = F.col("unmapped_sessions") + F.col("no_config_sessions") + F.col("unscored_sessions") + F.col("scored_sessions")
    assert coverage.where((classes != F.col("session_count")) | (F.col("revenue").isNull() != (F.col("scored_sessions") == 0))).count() == 0
    total = q.build_daily_cohort_traffic(spark, tables).agg(F.sum("session_count")).first()[0]
    assert {r.n for r in coverage.groupBy("strategy").agg(F.sum("session_count").alias("n")).collect()} == {total}
    daily, weekly = (f(spark, tables).withColumnRenamed("revenue", name) for f, name in ((q.daily_config_revenue_backtest, "a"), (q.weekly_baseline_revenue_backtest, "b")))
    want = daily.join(weekly, "date").agg(F.sum("a"), F.sum("b")).first()
    found = q.domain_uplift_report(spark, tables).agg(F.sum("daily_revenue"), F.sum("weekly_revenue")).first()
    assert tuple(found) == pytest.approx(tuple(want))
    churn = q.config_churn_revenue_cost(spark, tables)
    assert churn.count() > 0 and churn.where("changed_days > compared_days or (changed_days = 0 and revenue_lost <> 0)").count() == 0
