"""Operators on small hand-built tables, one test per semantic trap."""

import datetime as dt

from pyspark.sql import functions as F

from stackrank.operators import assignment as asg
from stackrank.operators import consolidation as cons
from stackrank.operators import diagnostics as diag
from stackrank.operators import periodic as per
from stackrank.operators import ranking as rk
from stackrank.operators import revenue as rev
from stackrank.operators import sessions as ses
from stackrank.operators.hierarchy import DAILY_LEVELS, level_moments

D = dt.date
FACTS = ("date date, bidder string, status string, country_code string, domain string, device_category string, "
         "rtt_category string, session_count bigint, revenue double, revenue_sq double, wins bigint")


def continents(spark):
    return spark.createDataFrame([("US", "NA"), ("CA", "NA"), ("GB", "EU")], "geo_country string, geo_continent string")


def fact(d, bidder, n, rev_=1.0, cc="US", dom="news.com", dev="desktop", rtt="fast", status="client"):
    return (d, bidder, status, cc, dom, dev, rtt, n, rev_, rev_ * rev_, 1)


def stats_for(spark, rows, n_smooth=1, min_one=0, min_all=0, levels=DAILY_LEVELS):
    facts = spark.createDataFrame(rows, FACTS)
    moments = rk.smooth_moments(level_moments(facts, continents(spark), levels), n_smooth)
    earliest = facts.agg(F.min("date")).scalar()
    last = facts.agg(F.max("date")).collect()[0][0]
    return rk.bidder_stats(moments, earliest, last, n_smooth, min_one, min_all)


def test_null_and_empty_domain_count_only_below_domain_levels(spark):
    rows = [fact(D(2024, 9, 1), "ix", 10, dom=None), fact(D(2024, 9, 1), "rise", 10, dom="")]
    m = level_moments(spark.createDataFrame(rows, FACTS), continents(spark))
    levels = sorted({r.config_level for r in m.collect()})
    assert levels == [0, 1, 2, 3, 4]


def test_excluded_unmapped_and_non_client_facts_are_left_out(spark):
    rows = [
        fact(D(2024, 9, 1), "amazon", 10),
        fact(D(2024, 9, 1), None, 10),
        fact(D(2024, 9, 1), "ix", 10, status="disabled"),
        fact(D(2024, 9, 1), "rise", 10, cc="ZZ"),
    ]
    m = level_moments(spark.createDataFrame(rows, FACTS), continents(spark)).collect()
    assert {(r.config_level, r.bidder) for r in m} == {(0, "rise")}


def test_smoothing_counts_rows_not_days(spark):
    rows = [fact(D(2024, 9, 1), "ix", 10), fact(D(2024, 9, 2), "ix", 20), fact(D(2024, 9, 9), "ix", 30)]
    m = rk.smooth_moments(level_moments(spark.createDataFrame(rows, FACTS), continents(spark), {0: ()}), 2)
    got = {r.date: r.session_count for r in m.collect()}
    assert got[D(2024, 9, 9)] == 50 and got[D(2024, 9, 1)] == 10


def test_rank_ties_go_to_the_bidder_name_and_thresholds_are_strict(spark):
    rows = [fact(D(2024, 9, 1), "rise", 10, 1.0), fact(D(2024, 9, 1), "ix", 10, 1.0), fact(D(2024, 9, 1), "openx", 5)]
    s = stats_for(spark, rows, min_one=5, levels={0: ()})
    got = sorted((r.rn, r.bidder) for r in s.collect())
    assert got == [(1, "ix"), (2, "rise")]
    assert rk.top_k_configs(s, 1).collect()[0].bidders == ["ix"]
    assert stats_for(spark, rows, min_one=5, min_all=20, levels={0: ()}).count() == 0


def test_warm_up_starts_from_the_earliest_unfiltered_fact(spark):
    rows = [fact(D(2024, 9, 1), "amazon", 10), fact(D(2024, 9, 2), "ix", 10), fact(D(2024, 9, 3), "ix", 10)]
    s = stats_for(spark, rows, n_smooth=3, levels={0: ()})
    assert [r.date for r in s.collect()] == [D(2024, 9, 3)]


def test_session_with_two_winners_counts_twice(spark):
    sessions = spark.createDataFrame(
        [
            ("US", "news.com", "11", "s1", "ix", "fast", "desktop", 2.0, D(2024, 9, 1), None),
            ("US", "news.com", "11", "s1", "rise", "fast", "desktop", 3.0, D(2024, 9, 1), None),
        ],
        "country_code string, domain string, fs_clientservermask string, fs_session_id string, winning_bidder string, "
        "rtt_category string, device_category string, revenue double, date date, ts timestamp",
    )
    positions = spark.createDataFrame([(1, "ix"), (2, "rise")], "position bigint, bidder string")
    statuses = spark.createDataFrame([("1", "client")], "mask_value string, status string")
    facts = ses.bidder_day_facts(ses.session_bidder_statuses(sessions, positions, statuses)).collect()
    got = {r.bidder: (r.session_count, r.revenue, r.wins) for r in facts}
    assert got == {"ix": (2, 2.0, 1), "rise": (2, 3.0, 1)}


def test_mask_expansion_and_status_override(spark):
    sessions = spark.createDataFrame(
        [
            ("US", None, "0x1", "s1", None, "fast", "desktop", 0.0, D(2024, 9, 24), None),
            ("US", None, "", "s2", None, "fast", "desktop", 0.0, D(2024, 9, 24), None),
            ("US", None, None, "s3", None, "fast", "desktop", 0.0, D(2024, 9, 24), None),
        ],
        "country_code string, domain string, fs_clientservermask string, fs_session_id string, winning_bidder string, "
        "rtt_category string, device_category string, revenue double, date date, ts timestamp",
    )
    positions = spark.createDataFrame([(1, "yieldmo"), (2, "amazon")], "position bigint, bidder string")
    statuses = spark.createDataFrame([("0", "disabled"), ("1", "client")], "mask_value string, status string")
    got = sorted(
        (r.bidder_position, r.bidder, r.raw_status, r.status)
        for r in ses.session_bidder_statuses(sessions, positions, statuses).collect()
    )
    assert got == [(1, "yieldmo", "disabled", "client"), (2, "amazon", None, None), (3, None, "client", "client")]


def test_weekly_support_sums_the_week(spark):
    rows = [fact(D(2024, 10, 6), "ix", 60), fact(D(2024, 10, 9), "ix", 60)]
    sup = per.supported_cohorts(spark.createDataFrame(rows, FACTS), continents(spark), "week")
    got = {(r.config_level, r.period_start, r.session_count) for r in sup.collect()}
    assert (0, D(2024, 10, 6), 120) in got and len({r[1] for r in got}) == 1


def test_consolidation_drops_a_domain_child_without_its_parent(spark):
    # level 6 keeps 1,001 desktop sessions in its two-row window, level 5 only 2 sessions
    rows = [
        fact(D(2024, 9, 1), "ix", 1000, dev="desktop"),
        fact(D(2024, 9, 2), "ix", 1, dev="mobile"),
        fact(D(2024, 9, 3), "ix", 1, dev="desktop"),
    ]
    s = stats_for(spark, rows, n_smooth=2, min_one=0, min_all=100)
    day3 = s.where(F.col("date") == D(2024, 9, 3))
    assert {r.config_level for r in day3.collect()} >= {3, 6, 7}
    assert 5 not in {r.config_level for r in day3.collect()}
    consolidated = cons.consolidate_configs(rk.config_strings(s, 10), continents(spark))
    levels_day3 = {r.config_level for r in consolidated.where(F.col("date") == D(2024, 9, 3)).collect()}
    assert 6 not in levels_day3 and 7 not in levels_day3


def test_revenue_falls_back_per_cohort_not_per_bidder(spark):
    assignments = spark.createDataFrame(
        [(D(2024, 9, 1), "NA", "US", "news.com", "desktop", "fast", 500, ["A", "B"])],
        "date date, geo_continent string, country_code string, domain string, device_category string, "
        "rtt_category string, session_count bigint, bidders array<string>",
    )
    profiles = spark.createDataFrame(
        [(0, D(2024, 9, 1), None, None, None, None, None, [("A", 2.0, 1)])],
        "config_level int, date date, geo_continent string, country_code string, domain string, "
        "device_category string, rtt_category string, bidder_rps array<struct<bidder:string,rps:double,rn:int>>",
    )
    got = rev.expected_revenue(assignments, profiles).collect()[0]
    assert (got.revenue, got.bidder_count, got.rps_sum, got.rn_avg) == (1.0, 1, 2.0, 1.0)


def test_config_dates_match_exactly(spark):
    traffic = spark.createDataFrame(
        [("US", "news.com", "fast", "desktop", D(2024, 9, 3), 10)],
        "country_code string, domain string, rtt_category string, device_category string, date date, "
        "session_count bigint",
    )
    configs = spark.createDataFrame(
        [(0, D(2024, 9, 1), None, None, None, None, None, ["ix"])],
        "config_level int, date date, geo_continent string, country_code string, domain string, "
        "device_category string, rtt_category string, bidders array<string>",
    )
    got = asg.assign_daily(traffic, continents(spark), configs, 1).collect()[0]
    assert got.bidders is None and got.config_level is None and got.date_config == D(2024, 9, 2)
    hit = asg.assign_daily(traffic, continents(spark), configs, 2).collect()[0]
    assert hit.bidders == ["ix"] and hit.config_level == 0


def test_histogram_caps_and_closes_the_last_bin(spark):
    z = spark.createDataFrame([(2, 1, 1, 0.0), (2, 1, 1, 1.0), (2, 1, 1, 9.0)],
                              "config_level int, rn_1 int, rn_1_2 int, z_score double")
    h = diag.z_score_histogram(z)
    counts = {r.bin: r["count"] for r in h.collect()}
    assert len(counts) == 100 and counts[1] == 1 and counts[41] == 1 and counts[100] == 1
    cdf = {r.bin: r.cdf for r in diag.z_score_cdf(h).collect()}
    assert cdf[100] == 1.0 and all(cdf[b] <= cdf[b + 1] for b in range(1, 100))
    single = diag.z_score_histogram(spark.createDataFrame([(2, 1, 1, 0.3)], z.schema))
    row = [r for r in single.collect() if r["count"] == 1][0]
    assert row.bin == 51


def test_uplift_of_the_baseline_is_zero_and_dates_must_be_complete(spark):
    series = spark.createDataFrame(
        [("a", D(2024, 9, 1), 2.0), ("a", D(2024, 9, 2), 4.0), ("b", D(2024, 9, 1), 3.0)],
        "strategy string, date date, revenue double",
    )
    table = rev.revenue_table(series, ["a", "b"])
    assert table.count() == 4
    up = {r.strategy: (r.total, r.uplift_pct) for r in rev.strategy_uplift(table, "a").collect()}
    assert up == {"a": (2.0, 0.0), "b": (3.0, 50.0)}
