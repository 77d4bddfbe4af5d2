"""Job plumbing: chunking of backfill windows and the commit log restarts rely on."""

import datetime as dt
import os

import pytest

from stackrank.plans import jobs
from stackrank.plans.backfill import ChunkedSessions
from stackrank.plans.jobs import DailyStore, date_chunks
from stackrank.plans.params import FactWindow
from stackrank.plans.study import Study
from tests.compare import assert_same_frames

D = dt.date


def test_chunks_cover_the_window_and_clip_the_last():
    chunks = date_chunks(D(2024, 8, 1), D(2024, 8, 12), 5)
    assert chunks == [(D(2024, 8, 1), D(2024, 8, 5)), (D(2024, 8, 6), D(2024, 8, 10)), (D(2024, 8, 11), D(2024, 8, 12))]


def test_short_windows_run_in_one_pass():
    assert date_chunks(D(2024, 8, 1), D(2024, 8, 9), 5) == [(D(2024, 8, 1), D(2024, 8, 9))]


def test_commit_log_remembers_steps_per_run(spark, scratch):
    store = DailyStore(spark, scratch)
    assert store.committed("a") == set()
    store.commit("a", "stage", D(2024, 8, 1), D(2024, 8, 5))
    store.commit("b", "facts", D(2024, 8, 1), D(2024, 8, 5))
    assert store.committed("a") == {("stage", D(2024, 8, 1), D(2024, 8, 5))}
    assert DailyStore(spark, scratch).committed("b") == {("facts", D(2024, 8, 1), D(2024, 8, 5))}


def test_a_backfill_stopped_in_its_third_chunk_goes_on_there(spark, data_root, scratch, monkeypatch):
    tables, last = os.path.join(data_root, "sf0.001"), D(2024, 9, 20)
    run = lambda: jobs.backfill_daily_tables(spark, tables, last, 11, store_dir=f"{scratch}/store", chunks_at_once=1)
    build, built = ChunkedSessions.sessions_within, []

    def stop_in_third(self, i):
        if i == 2 and built == [0, 1]:
            built.append("stopped")
            raise RuntimeError("stopped")
        built.append(i)
        build(self, i)

    monkeypatch.setattr(ChunkedSessions, "sessions_within", stop_in_third)
    with pytest.raises(RuntimeError, match="stopped"):
        run()
    run()
    assert sorted(built[:2]) == [0, 1] and not {0, 1} & set(built[2:]) and 2 in built

    whole = Study(spark, tables, FactWindow(last, 11, 1), work_dir=f"{scratch}/whole")
    store = DailyStore(spark, f"{scratch}/store")
    for name, one_pass in {"sessions_inner": whole.sessions(), "facts_inner": whole.facts(), "traffic": whole.traffic()}.items():
        assert one_pass.count() > 0
        assert_same_frames(one_pass, store.read(name, one_pass.schema))

    day = D(2024, 9, 12)
    store.publish({"facts_inner": whole.facts().where("false")}, day, day)
    assert_same_frames(whole.facts(), run())


def test_sessions_whose_events_arrive_apart_are_found(spark):
    from pyspark.sql import functions as F

    from stackrank.operators.sessions import sessions_across

    auctions = spark.createDataFrame(
        [("one chunk", "a", "p", True, 1), ("late auction", "b", "p", True, 1), ("late auction", "c", "p", True, 2),
         ("late win", "d", "p", True, 1), ("late view", "e", "p", False, 2), (None, "f", "p", True, 1), (None, "g", "p", True, 2),
         ("win of another placement", "h", "p", True, 1)],
        "fs_session_id string, fs_auction_id string, placement_id string, is_experiment boolean, partition_date int")
    wins = spark.createDataFrame([("a", "p", 1), ("d", "p", 3), ("h", "q", 2)], "auction_id string, placement_id string, partition_date int")
    views = spark.createDataFrame([("one chunk", 1), ("late view", 3)], "session_id string, partition_date int")
    found = sessions_across(auctions, wins, views, F.col("partition_date"))
    assert {r.fs_session_id for r in found.collect()} == {"late auction", "late win", "late view"}
