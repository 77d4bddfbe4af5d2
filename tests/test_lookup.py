"""Most-specific lookup against a plain loop over the levels, and the joins that it plans."""

import datetime as dt
import itertools
import random

import pytest

from stackrank.operators import assignment as asg
from stackrank.operators import revenue as rev
from stackrank.operators.consolidation import CONSOLIDATED_LEVELS
from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS, fallback_lookup, level_steps

DAYS = [dt.date(2024, 9, 1) + dt.timedelta(days=i) for i in range(3)]
CONTINENTS = {"US": "NA", "CA": "NA", "DE": "EU", None: None}
SCHEMA = "date date, geo_continent string, country_code string, domain string, device_category string, rtt_category string"


@pytest.fixture(scope="module")
def cohorts():
    """Made-up cohorts, with missing values in every dimension but the date."""
    dims = itertools.product(DAYS, CONTINENTS, ("a.com", "b.com", None), ("desktop", "mobile", None), ("fast", "slow", None))
    return [(day, CONTINENTS[country], country, *rest) for day, country, *rest in dims]


def table_of(cohorts, levels, share=0.4):
    """Config rows of random cohorts: {(level, date, dimensions): bidders}."""
    rng = random.Random(7)
    rows = {}
    for cohort in cohorts:
        values = dict(zip(("date", *COHORT_DIMS), cohort))
        for level, dims in levels.items():
            if all(values[d] is not None for d in dims) and rng.random() < share / (1 + level * 0.3):
                key = (level, values["date"], *[values[d] if d in dims else None for d in COHORT_DIMS])
                rows[key] = [f"bidder{len(rows)}"]
    return rows


def first_match(table, levels, order, cohort):
    values = dict(zip(("date", *COHORT_DIMS), cohort))
    for level in order:
        key = (level, values["date"], *[values[d] if d in levels[level] else None for d in COHORT_DIMS])
        if all(values[d] is not None for d in levels[level]) and key in table:
            return level, table[key]
    return None, None


@pytest.mark.parametrize("levels, order", [
    (DAILY_LEVELS, (7, 6, 5, 4, 3, 2, 1, 0)), (DAILY_LEVELS, (1, 0)), (asg.WEEK_LEVELS, (3, 2, 1, 0)), (asg.MONTH_LEVELS, (5, 4, 3, 2, 1, 0)),
])
def test_lookup_takes_the_most_specific_level(spark, cohorts, levels, order):
    table = table_of(cohorts, levels)
    configs = spark.createDataFrame([(*k, v) for k, v in table.items()], f"config_level int, {SCHEMA}, bidders array<string>")
    rows = spark.createDataFrame(cohorts, SCHEMA)
    found = fallback_lookup(rows, configs, level_steps(levels, order, ("date", "date")), ["bidders"]).collect()
    assert len(found) == len(cohorts)
    assert all((r.config_level, r.bidders) == first_match(table, levels, order, tuple(r)[:6]) for r in found)


def test_profiles_come_from_the_most_specific_level(spark, cohorts):
    table = table_of(cohorts, DAILY_LEVELS)
    profiles = spark.createDataFrame([(*k, [(v[0], 1.5, 1)]) for k, v in table.items()],
                                     f"config_level int, {SCHEMA}, bidder_rps array<struct<bidder string, rps double, rn int>>")
    found = rev.attach_profiles(spark.createDataFrame(cohorts, SCHEMA), profiles).collect()
    assert len(found) == len(cohorts)
    for r in found:
        level, bidders = first_match(table, DAILY_LEVELS, range(7, -1, -1), tuple(r)[:6])
        assert (r.profile_level, r.bidder_rps and [e.bidder for e in r.bidder_rps]) == (level, bidders)


@pytest.mark.parametrize("kind, joins", [("daily", 3), ("consolidated", 3), ("profiles", 4)])
def test_large_levels_take_few_joins(spark, cohorts, kind, joins):
    levels = CONSOLIDATED_LEVELS if kind == "consolidated" else DAILY_LEVELS
    table = spark.createDataFrame([(*k, v) for k, v in table_of(cohorts, levels).items()], f"config_level int, {SCHEMA}, bidders array<string>")
    rows = spark.createDataFrame(cohorts, SCHEMA).withColumn("date_config", asg.F.col("date"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = {"daily": asg.lookup_daily, "consolidated": asg.lookup_consolidated,
               "profiles": lambda r, t: rev.attach_profiles(r, t.withColumnRenamed("bidders", "bidder_rps"))}[kind](rows, table)
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == joins
    assert plan.count("Exchange") <= 2 * joins  # one for each side


@pytest.mark.parametrize("kind, merged", [("daily", 1), ("profiles", 2), ("attached", 1)])
def test_tables_that_grow_with_domains_are_never_broadcast(spark, cohorts, scratch, kind, merged):
    """Small files can hold a table that is large in memory."""
    entries = [(*k, [(v[0], 1.5, 1)]) for k, v in table_of(cohorts, DAILY_LEVELS).items()]
    schema = f"config_level int, {SCHEMA}, bidder_rps array<struct<bidder string, rps double, rn int>>"
    spark.createDataFrame(entries, schema).write.parquet(f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    rows = spark.createDataFrame(cohorts, SCHEMA).withColumn("date_config", asg.F.col("date"))
    out = {"daily": lambda: asg.lookup_daily(rows, table.withColumnRenamed("bidder_rps", "bidders")),
           "profiles": lambda: rev.attach_profiles(rows, table), "attached": lambda: rev.with_profiles(rows, table)}[kind]()
    assert out._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == merged


def test_periodic_configs_leave_traffic_where_it_is(spark, cohorts):
    """Their number has a fixed bound, whatever Spark believes of the table's size."""
    schema = SCHEMA.replace("date date", "period_start date")
    configs = spark.createDataFrame([(*k, v) for k, v in table_of(cohorts, asg.MONTH_LEVELS).items()], f"config_level int, {schema}, bidders array<string>")
    traffic = spark.createDataFrame([], f"{SCHEMA}, session_count long").drop("geo_continent")
    continents = asg.F.broadcast(spark.createDataFrame([("US", "NA")], "geo_country string, geo_continent string"))
    plan = asg.assign_periodic(traffic, continents, configs, "month")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 0
