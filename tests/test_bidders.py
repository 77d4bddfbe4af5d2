"""Reports on single bidders: hand-made cases, and each against a plainer computation."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stackrank.operators import bidders
from stackrank.operators import revenue as rev
from stackrank.operators.hierarchy import COHORT_DIMS
from stackrank.plans import queries as q
from stackrank.plans.study import Study

D = dt.date
DIMS = ", ".join(f"{d} string" for d in COHORT_DIMS)
PROFILE = f"config_level int, date date, {DIMS}, bidder_rps array<struct<bidder:string,rps:double,rn:int>>"
NOWHERE, BERLIN = (None,) * 5, ("Europe", "DE", "a.de", "mobile", "fast")


def test_the_next_ranked_bidder_moves_up(spark):
    day = D(2024, 9, 2)
    profiles = spark.createDataFrame([(0, day, *NOWHERE, [("A", 5.0, 1), ("B", 3.0, 2)])], PROFILE)
    rows = [(day, *BERLIN, 1000, ["A", "B"]), (day, *BERLIN, 500, ["C"]), (day, *BERLIN, 70, None), (D(2024, 9, 3), *BERLIN, 9, ["A"])]
    assigned = spark.createDataFrame(rows, f"date date, {DIMS}, session_count long, bidders array<string>")
    got = {r.bidder: tuple(r)[1:] for r in bidders.bidder_removal(assigned, profiles, 1).collect()}
    assert got == {"A": (1009, 5.0, 3.0, 40.0), "C": (500, 5.0, 5.0, 0.0)}


def test_removal_equals_a_backtest_without_the_bidder(spark, data_root):
    study = Study(spark, os.path.join(data_root, "sf0.01"), q.SAMPLE_WINDOW)
    got = {r.bidder: r for r in q.bidder_removal_report(spark, os.path.join(data_root, "sf0.01")).collect()}
    k, profiles = q.SAMPLE_BIDDER_COUNT, study.profiles(1, q.SAMPLE_EVAL)
    wide = study.assignments("daily", 1, 1, q.SAMPLE_CONFIG, k + 1).where("bidders is not null")
    total = lambda rows: rev.expected_revenue(rows, profiles).agg(F.sum("revenue")).first()[0]
    whole = total(wide.withColumn("bidders", F.slice("bidders", 1, k)))
    assert len(got) > k and all(r.revenue == pytest.approx(whole) for r in got.values())
    for name in sorted(got)[:2]:
        without = wide.withColumn("bidders", F.slice(F.array_remove("bidders", name), 1, k))
        assert got[name].revenue_without == pytest.approx(total(without))


def test_forecasts_use_the_earlier_profile_only(spark):
    profiles = spark.createDataFrame([
        (0, D(2024, 9, 1), *NOWHERE, [("A", 2.0, 1), ("B", 1.0, 2)]), (1, D(2024, 9, 1), "Europe", *NOWHERE[1:], [("A", 4.0, 1)]),
    ], PROFILE)
    fact = lambda day, bidder, country, n, revenue: (D(2024, 9, day), bidder, "client", country, "a.de", "mobile", "fast", n, revenue)
    facts = spark.createDataFrame([
        fact(2, "A", "DE", 1000, 5.0), fact(2, "B", "DE", 10, 1.0), fact(2, "A", "US", 500, 0.0), fact(3, "A", "DE", 7, 7.0), fact(1, "A", "DE", 7, 7.0),
    ], "date date, bidder string, status string, country_code string, domain string, device_category string, rtt_category string, session_count long, revenue double")
    continents = spark.createDataFrame([("DE", "Europe")], "geo_country string, geo_continent string")
    got = {tuple(r) for r in bidders.revenue_forecast(facts, continents, profiles, 1).collect()}
    assert got == {(1, "A", 1000, 4.0, 5.0, -20.0), (None, "B", 10, None, 1.0, None), (0, "A", 500, 1.0, 0.0, None)}


def test_forecasts_of_the_same_day_are_exact_at_the_finest_level(spark, data_root):
    rows = q.revenue_forecast_report(spark, os.path.join(data_root, "sf0.01"), days_match=0).where("config_level = 7").collect()
    assert rows and all(r.predicted_revenue == pytest.approx(r.revenue) for r in rows)


def test_runs_of_contradicting_dates(spark):
    def day(n, disabled, disabled_wins, client=0, client_wins=0, status="disabled", bidder="A"):
        one = lambda raw, now, won: (D(2024, 9, n), bidder, bidder if won else None, raw, now)
        return [one("disabled", status, i < disabled_wins) for i in range(disabled)] + [one("client", "client", i < client_wins) for i in range(client)]

    rows = [
        *day(1, 2, 1), *day(2, 4, 1, 4, 2, "client"), *day(3, 4, 1, 4, 3), *day(4, 2, 2), *day(6, 1, 1), *day(7, 3, 0, 2, 0),
        *day(5, 1, 1, bidder="B"), *day(5, 1, 1, bidder=None),
    ]
    statuses = spark.createDataFrame(rows, "date date, bidder string, winning_bidder string, raw_status string, status string")
    got = sorted(tuple(r) for r in bidders.contradicted_masks(statuses).collect())
    assert got == [
        ("A", D(2024, 9, 1), D(2024, 9, 2), 6, 2, 4, 2, 4), ("A", D(2024, 9, 4), D(2024, 9, 4), 2, 2, 0, 0, 0),
        ("A", D(2024, 9, 6), D(2024, 9, 6), 1, 1, 0, 0, 0), ("B", D(2024, 9, 5), D(2024, 9, 5), 1, 1, 0, 0, 0),
    ]


def test_reported_periods_neither_overlap_nor_touch(spark, data_root):
    rows = sorted(q.status_override_report(spark, os.path.join(data_root, "sf0.01")).collect(), key=lambda r: (r.bidder, r.first_date))
    assert rows and all(r.overridden_sessions <= r.disabled_sessions for r in rows)
    assert all(a.bidder != b.bidder or (b.first_date - a.last_date).days > 1 for a, b in zip(rows, rows[1:]))


def test_a_bidder_that_earns_less_beside_another(spark):
    def session(number, country, winner, revenue, called):
        return [(D(2024, 9, 1), country, "a.de", "mask", str(number), winner, "fast", "mobile", revenue, b, "client") for b in called]

    rows = [*session(1, "DE", "A", 2.0, "AB"), *session(2, "DE", "B", 5.0, "AB"), *session(3, "DE", "A", 4.0, "A"),
            *session(4, "XX", "A", 6.0, "A"), *session(5, "XX", None, 0.0, "B")]
    statuses = spark.createDataFrame(rows, "date date, country_code string, domain string, fs_clientservermask string, fs_session_id string, "
                                     "winning_bidder string, rtt_category string, device_category string, revenue double, bidder string, status string")
    continents = spark.createDataFrame([("DE", "EU")], "geo_country string, geo_continent string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in bidders.bidder_interactions(statuses, continents).collect()}
    # A earns 2 and 0 beside B, 4 and 6 without it; standard errors are 1000 / sqrt(2) each.
    assert got == {
        (0, None, "A", "B"): (2, 2, 1000.0, 5000.0, -4.0), (0, None, "B", "A"): (2, 1, 2500.0, 0.0, 1.414214),
        (1, "EU", "A", "B"): (2, 1, 1000.0, 4000.0, -4.242641),
    }
