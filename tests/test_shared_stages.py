"""Stored stages cost no more shuffles than they need."""

import datetime as dt

import pytest

from stackrank.plans import study as plans
from stackrank.plans.params import FactWindow, Thresholds
from stackrank.sources.sinks import clustered

DAY = dt.date(2024, 9, 10)


@pytest.mark.parametrize("column", ["config_level", "days_match"])
def test_tables_by_a_few_values_are_written_where_they_are(spark, column):
    rows = spark.range(9).selectExpr("int(id % 3) AS few", "current_date() AS date").withColumnRenamed("few", column)
    assert clustered(rows, [column]) is rows
    assert clustered(rows, ["date"]) is not rows


def test_moments_are_rolled_up_once_for_all_parameters(spark, scratch, monkeypatch):
    spark.createDataFrame([("FR", "EU")], "geo_country string, geo_continent string").write.parquet(f"{scratch}/tables/continents.parquet")
    facts = spark.createDataFrame(
        [(DAY + dt.timedelta(days=i), b, "client", "FR", "a.fr", "mobile", "fast", 10 + i, 1.0, 1.0, 1) for i in range(3) for b in ("one", "two")],
        "date date, bidder string, status string, country_code string, domain string, device_category string, rtt_category string, "
        "session_count long, revenue double, revenue_sq double, wins long")
    rolled, roll = [], plans.level_moments
    monkeypatch.setattr(plans, "level_moments", lambda *a: rolled.append(a) or roll(*a))
    study = plans.StoredFactsStudy(spark, f"{scratch}/tables", FactWindow.between(DAY, DAY + dt.timedelta(days=2)), facts, f"{scratch}/work")
    assert study.stats(1, Thresholds(5, 1)).count() == 3 * 8 * 2
    assert study.stats(1, Thresholds(20, 1)).count() == 2 * 8 * 2
    assert study.stats(2, Thresholds(5, 1)).count() == 2 * 8 * 2
    assert len(rolled) == 1
