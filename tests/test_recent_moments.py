"""Smoothing that continues from stored moments, against smoothing over the whole history."""

import datetime as dt
import os

from pyspark.sql import functions as F

from stackrank.operators import ranking as rk
from stackrank.operators.hierarchy import COHORT_DIMS
from stackrank.plans import jobs
from stackrank.plans.params import FactWindow, Thresholds
from stackrank.plans.study import StoredFactsStudy
from tests.compare import assert_same_frames

D = dt.date


def test_each_day_continues_the_series(spark):
    days = {"a": (1, 2, 3, 5, 6), "b": (1, 5), "c": (4,)}  # bidders miss some days
    rows = [(2, D(2024, 9, day), bidder, "Europe", "DE", None, None, None, day, day / 7, day / 3) for bidder, of in days.items() for day in of]
    dims = ", ".join(f"{d} string" for d in COHORT_DIMS)
    moments = spark.createDataFrame(rows, f"config_level int, date date, bidder string, {dims}, session_count long, revenue double, revenue_sq double")
    for n in (2, 3):
        recent = rk.recent_moments(moments.where(F.col("date") <= D(2024, 9, 2)), n)
        for day in (D(2024, 9, i) for i in range(3, 8)):
            on_day = moments.where(F.col("date") == day)
            recent = rk.extend_recent_moments(recent, on_day, n)
            assert_same_frames(rk.smoothed_day(recent, day), rk.smooth_moments(moments, n).where(F.col("date") == day))


def test_increments_read_no_history_unless_it_changed(spark, data_root, scratch, monkeypatch):
    tables, th, n = os.path.join(data_root, "sf0.01"), Thresholds(5, 1), 3
    store = jobs.DailyStore(spark, scratch)
    gathered, gather = [], jobs.level_moments
    monkeypatch.setattr(jobs, "level_moments", lambda *args: gathered.append(1) or gather(*args))
    run = lambda day: jobs.daily_increment_update(spark, tables, D(2024, 9, day), n, th, store_dir=scratch)

    def expected(day):
        facts = store.read("facts_inner", jobs.fact_schema(), last=D(2024, 9, day - 1))
        study = StoredFactsStudy(spark, tables, FactWindow(D(2024, 9, day), 1, 1), facts, work_dir=f"{scratch}/whole-{day}-{len(gathered)}")
        return study.stats(n, th).where(F.col("date") == D(2024, 9, day - 1))

    jobs.backfill_daily_tables(spark, tables, last_date=D(2024, 9, 10), days=3, store_dir=scratch)
    for day, times in ((11, 1), (12, 1)):
        run(day)
        assert len(gathered) == times
    whole = expected(12)
    stats = lambda: store.read(f"stats/N{n}_{th.key}_K{jobs.SAMPLE_BIDDER_COUNT}", whole.schema, D(2024, 9, 11), D(2024, 9, 11))
    assert whole.count() > 0
    assert_same_frames(stats(), whole)
    emptied = store.read("facts_inner", jobs.fact_schema()).limit(0)
    store.publish({"facts_inner": emptied}, D(2024, 9, 9), D(2024, 9, 9))
    run(12)
    assert len(gathered) == 2
    assert_same_frames(stats(), expected(12))
