"""Trailing numbers of different sessions against exact counts."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS
from stackrank.operators.reach import daily_reach_sketches, trailing_reach
from stackrank.plans import queries as q
from stackrank.plans.params import FactWindow
from stackrank.plans.study import Study

D = dt.date
SESSION = "date date, country_code string, domain string, device_category string, rtt_category string, fs_session_id string"


def exact_reach(sessions, continent_of, first, last, days):
    """Session ids per (level, date, dimensions), counted one by one."""
    seen = defaultdict(set)
    for row in sessions:
        values = {**row, "geo_continent": continent_of.get(row["country_code"])}
        for level, dims in DAILY_LEVELS.items():
            if row["fs_session_id"] is None or not all(values[d] for d in dims):
                continue
            key = tuple(values[d] if d in dims else None for d in COHORT_DIMS)
            for i in range(days):
                if first <= (day := row["date"] + dt.timedelta(days=i)) <= last:
                    seen[level, day, *key].add(row["fs_session_id"])
    return {key: len(ids) for key, ids in seen.items()}


def reach_of(rows):
    return {(r.config_level, r.date, *[r[d] for d in COHORT_DIMS]): r.approx_session_count for r in rows.collect()}


def test_ids_count_once_over_dates_and_cohorts(spark):
    rows = [
        (D(2024, 9, 1), "DE", "a.de", "desktop", "fast", "s1"), (D(2024, 9, 2), "DE", "b.de", "desktop", "fast", "s1"),
        (D(2024, 9, 2), "DE", "a.de", "", "fast", "s2"), (D(2024, 9, 2), None, "a.de", "mobile", None, "s3"),
        (D(2024, 9, 5), "FR", "a.de", "mobile", "slow", "s1"), (D(2024, 9, 5), "FR", "a.de", "mobile", "slow", None),
        (D(2024, 9, 5), "XX", "a.de", "mobile", "slow", "s4"),
    ]
    sessions = spark.createDataFrame(rows, SESSION)
    continents = spark.createDataFrame([("DE", "Europe"), ("FR", "Europe")], "geo_country string, geo_continent string")
    sketches = daily_reach_sketches(sessions, continents)
    for first, last, days in ((D(2024, 9, 1), D(2024, 9, 6), 3), (D(2024, 9, 2), D(2024, 9, 4), 1), (D(2024, 9, 5), D(2024, 9, 5), 7)):
        expected = exact_reach([r.asDict() for r in sessions.collect()], {"DE": "Europe", "FR": "Europe"}, first, last, days)
        assert reach_of(trailing_reach(sketches, first, last, days)) == expected
    assert daily_reach_sketches(sessions.limit(0), continents).count() == 0


def test_large_sets_stay_within_the_error(spark):
    ids = spark.range(60_000).select(
        F.date_add(F.lit(D(2024, 9, 1)), (F.col("id") % 3).cast("int")).alias("date"), F.lit("DE").alias("country_code"), F.lit("a.de").alias("domain"),
        F.lit("mobile").alias("device_category"), F.lit("fast").alias("rtt_category"), (F.col("id") % 40_000).cast("string").alias("fs_session_id"))
    continents = spark.createDataFrame([("DE", "Europe")], "geo_country string, geo_continent string")
    counts = reach_of(trailing_reach(daily_reach_sketches(ids, continents), D(2024, 9, 3), D(2024, 9, 3), 3))
    assert len(counts) == len(DAILY_LEVELS) and all(abs(n - 40_000) <= 2_000 for n in counts.values())


def test_other_ranges_are_answered_from_summaries(spark, data_root, scratch):
    tables, window = os.path.join(data_root, "sf0.01"), FactWindow.between(D(2024, 9, 1), D(2024, 9, 20))
    reach = reach_of(q.approx_cohort_reach(spark, tables, window, work_dir=scratch))
    study = Study(spark, tables, window, work_dir=scratch)
    continent_of = {r.geo_country: r.geo_continent for r in study.lookup("continents").collect()}
    exact = exact_reach([r.asDict() for r in study.traffic_sessions().collect()], continent_of, D(2024, 9, 7), window.last, 7)
    assert reach.keys() == exact.keys() and exact
    assert all(abs(reach[key] - n) <= 0.05 * n + 2 for key, n in exact.items())
    other = q.approx_cohort_reach(spark, tables, window, 2, D(2024, 9, 10), D(2024, 9, 12), work_dir=scratch)
    assert {key[1] for key in reach_of(other)} == {D(2024, 9, 10), D(2024, 9, 11), D(2024, 9, 12)}
    assert other.inputFiles() and all("/reach_sketches/" in file for file in other.inputFiles())
