"""Column functions on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from stackrank.functions.classify import parse_rtt
from stackrank.functions.dates import event_date, period_start, previous_period_start
from stackrank.functions.domains import host_domains, url_host
from stackrank.functions.stats import cpm_revenue, rps_columns
from stackrank.functions.tags import CONTROL_KEYS, prefix_count, tag_value


def test_tag_value_takes_first_element_containing_key(spark):
    df = spark.createDataFrame(
        [(["x_floors_rtt=9", "floors_rtt=5"],), (["floors_rtt="],), (None,), ([None, "fs_testgroup=Experiment"],)],
        "kvps array<string>",
    )
    got = df.select(tag_value("kvps", "floors_rtt").alias("v"), tag_value("kvps", "fs_testgroup").alias("g")).collect()
    assert [r.v for r in got] == ["9", "", None, None]
    assert got[3].g == "Experiment"


def test_prefix_count_counts_elements_not_keys(spark):
    df = spark.createDataFrame(
        [(["x_floors_rtt=9", "floors_rtt=5", "floors_rtt=6"],), (None,), (["fs_testgroup_x=1"],)], "kvps array<string>"
    )
    got = [r.n for r in df.select(prefix_count("kvps", CONTROL_KEYS).alias("n")).collect()]
    assert got == [2, 0, 0]


def test_url_host_and_registered_domain(spark):
    urls = [
        ("https://WWW.Shop.co.uk:80/a b",),
        ("co.uk",),
        ("about:blank",),
        ("http://m.news.example.com?q=1",),
        ("https://blog.pages.example/x",),
        ("",),
        ("https://ÉCOLE.fr/",),
    ]
    df = spark.createDataFrame(urls, "url string").withColumn("host", url_host("url"))
    suffixes = spark.createDataFrame([("com",), ("co.uk",), ("uk",), ("pages.example",), ("fr",)], "suffix string")
    domains = {r.host: r.domain for r in host_domains(df, suffixes).collect()}
    hosts = [r.host for r in df.collect()]
    assert hosts[0] == "www.shop.co.uk" and domains["www.shop.co.uk"] == "shop.co.uk"
    assert domains["co.uk"] is None
    assert hosts[2] == "about" and domains["about"] is None
    assert domains["m.news.example.com"] == "example.com"
    assert domains["blog.pages.example"] == "blog.pages.example"
    assert domains[""] is None
    assert hosts[6] == "\u00c9cole.fr"
    assert domains["\u00c9cole.fr"] == "\u00c9cole.fr"


def test_parse_rtt_rejects_anything_but_whole_numbers(spark):
    df = spark.createDataFrame(
        [("120",), ("-1",), ("undefined",), ("",), (" 5",), ("5\n",), ("99999999999999999999",), (None,), ("007",)],
        "t string",
    )
    got = [r.v for r in df.select(parse_rtt("t").alias("v")).collect()]
    assert got == [120, -1, None, None, None, None, None, None, 7]


def test_weeks_start_on_sunday_and_previous_periods(spark):
    df = spark.createDataFrame([(dt.date(2024, 10, 6),), (dt.date(2024, 10, 9),), (dt.date(2024, 8, 18),)], "d date")
    got = df.select(
        period_start("d", "week").alias("w"), previous_period_start("d", "week").alias("pw"),
        previous_period_start("d", "month").alias("pm"), previous_period_start("d", "quarter").alias("pq"),
    ).collect()
    assert got[0].w == dt.date(2024, 10, 6) and got[1].w == dt.date(2024, 10, 6)
    assert got[0].pw == dt.date(2024, 9, 29) and got[1].pw == dt.date(2024, 9, 29)
    assert got[2].pm == dt.date(2024, 7, 1) and got[2].pq == dt.date(2024, 4, 1)


def test_event_date_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1724025599999,), (1724025600000,)], "ms bigint")
        got = [r.d for r in df.select(event_date("ms").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(2024, 8, 18), dt.date(2024, 8, 19)]


def test_rps_statistics_example(spark):
    df = spark.createDataFrame([(4, 2.0, 2.0), (4, 2.0, 0.5)], "n bigint, r double, q double")
    got = df.select(*[c.alias(k) for k, c in rps_columns(F.col("n"), F.col("r"), F.col("q")).items()]).collect()
    assert (got[0].rps, got[0].rps_std, got[0].rps_z_score) == (500.0, 250.0, 2.0)
    assert got[1].rps_std == 0.0 and got[1].rps_z_score == 0.0


def test_cpm_revenue_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (None,), (-2.5,)], "s double")
    got = [r.v for r in df.select(cpm_revenue(F.col("s")).alias("v")).collect()]
    assert got == [3e-7, 4e-7, 0.0, -3e-7]
