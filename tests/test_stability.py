"""Held configs against a plain loop over dates, and fragile configs by hand-made cases."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from stackrank.operators import stability as st
from stackrank.operators.hierarchy import COHORT_DIMS
from stackrank.plans import queries as q
from stackrank.plans.study import Study

DAY = dt.date(2024, 9, 1)
DIMS = ", ".join(f"{d} string" for d in COHORT_DIMS)
STATS = f"config_level int, date date, {DIMS}, bidder string, rn int, rps double, rps_std double"
EUROPE, NOWHERE = ("EU", None, None, None, None), (None,) * 5


def random_stats():
    """Made-up statistics of two cohorts over eight dates, with bidders that come and go."""
    rng, rows = random.Random(5), []
    for level, dims in ((0, NOWHERE), (1, EUROPE)):
        for d in range(8):
            ranked = sorted(((float(rng.randint(0, 12)), b) for b in "ABCDEFG" if rng.random() < 0.8), key=lambda r: (-r[0], r[1]))
            rows += [(level, DAY + dt.timedelta(days=d), *dims, b, i + 1, rps, rng.choice([0.0, 0.5, 2.0])) for i, (rps, b) in enumerate(ranked)]
    return rows


def hold_by_hand(rows, k, z_min):
    """The rule as stated, one swap at a time."""
    out, held = {}, {}
    for level, day in sorted({(r[0], r[1]) for r in rows}):
        today = {r[7]: r[8:] for r in rows if r[:2] == (level, day)}
        order = sorted(today, key=lambda b: today[b][0])
        members = [b for b in held.get(level, []) if b in today]
        members += [b for b in order if b not in members][:k - len(members)]
        while outsiders := [b for b in order if b not in members]:
            new, old = outsiders[0], max(members, key=order.index)
            if not today[new][1] - today[old][1] > z_min * (today[new][2] ** 2 + today[old][2] ** 2) ** 0.5:
                break
            members[members.index(old)] = new
        members.sort(key=order.index)
        out[level, day] = (members, len(set(members) - set(held[level])) if level in held else None)
        held[level] = members
    return out


def found(df):
    return {(r.config_level, r.date): (r.bidders, r.joined_count) for r in df.collect()}


def test_configs_are_held_as_by_a_loop_over_dates(spark):
    rows = random_stats()
    stats = spark.createDataFrame(rows, STATS)
    for k, z_min in ((1, 2.0), (3, 1.0), (3, 0.0), (9, 2.0)):
        assert found(st.stable_configs(stats, k, z_min)) == hold_by_hand(rows, k, z_min)


def test_later_dates_follow_from_stored_configs(spark):
    stats = spark.createDataFrame(random_stats(), STATS)
    whole, cut = found(st.stable_configs(stats, 3, 1.0)), DAY + dt.timedelta(days=4)
    earlier = st.stable_configs(stats.where(F.col("date") <= cut), 3, 1.0)
    assert found(st.stable_configs(stats, 3, 1.0, earlier)) == {key: v for key, v in whole.items() if key[1] > cut}
    nothing = st.stable_configs(stats.where("false"), 3, 1.0)
    assert found(st.stable_configs(stats, 3, 1.0, nothing)) == whole


def test_a_config_that_hangs_on_one_session(spark):
    stats = spark.createDataFrame(
        [(1, DAY, *EUROPE, "A", 1, 10, 10.0), (1, DAY, *EUROPE, "B", 2, 10, 6.0), (0, DAY, *NOWHERE, "C", 1, 5, 0.0)],
        f"config_level int, date date, {DIMS}, bidder string, rn int, session_count long, revenue double")
    session = lambda winner, revenue, bidder: (DAY, bidder, winner, "client", "FR", "a.fr", "mobile", "fast", revenue)
    statuses = spark.createDataFrame(
        [session("A", 9.0, "A"), session("A", 1.0, "A"), session("B", 3.0, "B"), session("B", 3.0, "B"), session("A", 9.0, "B")],
        "date date, bidder string, winning_bidder string, status string, country_code string, domain string, "
        "device_category string, rtt_category string, revenue double")
    best = st.best_sessions(statuses, spark.createDataFrame([("FR", "EU")], "geo_country string, geo_continent string"))
    got = {r.config_level: tuple(r)[7:] for r in st.fragile_configs(stats, best, 1).collect()}
    assert got == {1: (["A"], ["B"], True, 0.75), 0: (["C"], ["C"], False, None)}


def test_reports_over_the_tables(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    study = Study(spark, tables, q.SAMPLE_WINDOW)
    configs = study.configs(1, q.SAMPLE_CONFIG, q.SAMPLE_BIDDER_COUNT)
    fragile = q.fragile_config_report(spark, tables)
    assert fragile.count() == configs.count() > 0
    assert fragile.where("best_share < 0 or best_share > 1.000001").count() == 0
    rows = {r.z_min: r for r in q.config_stability_report(spark, tables).collect()}
    assert set(rows) == {0.0, 1.0, 2.0} and rows[0.0].uplift_pct == 0
    assert {r.config_count for r in rows.values()} == {configs.count()}
    assert rows[0.0].joined_bidders >= rows[1.0].joined_bidders >= rows[2.0].joined_bidders
