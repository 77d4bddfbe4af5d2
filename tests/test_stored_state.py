"""Stored stages and daily tables follow their input: no old results, no rows of emptied dates."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stackrank.plans import jobs
from stackrank.plans import queries as q
from stackrank.plans.params import Thresholds
from stackrank.sources.sinks import Workspace, side_by_side
from stackrank.sources.snapshots import DatedTables
from stackrank.sources.tables import TABLE_NAMES
from stackrank.streaming import facts as streaming
from tests.compare import assert_same_frames

D = dt.date


def split_tables(spark, source, folder):
    """The same tables as folders of several part files."""
    for name in TABLE_NAMES:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_added_rows_change_the_result_under_the_same_folders(spark, data_root, scratch):
    tables, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    split_tables(spark, os.path.join(data_root, "sf0.001"), tables)
    before = q.build_experiment_sessions(spark, tables, work_dir=work).count()
    again = spark.read.parquet(f"{tables}/auction_events.parquet")
    renamed = F.transform("kvps", lambda kv: F.when(kv.startswith("fs_session_id="), F.concat(kv, F.lit("-new"))).otherwise(kv))
    again.withColumn("kvps", renamed).write.parquet(f"{scratch}/more")
    spark.read.parquet(f"{scratch}/more").write.mode("append").parquet(f"{tables}/auction_events.parquet")
    assert q.build_experiment_sessions(spark, tables, work_dir=work).count() > before


def test_a_complete_stage_is_reused_and_an_interrupted_one_built_again(spark, scratch):
    number = spark.range(1).select(F.lit(1).alias("x"))
    assert Workspace(spark, scratch, "a").materialize("t", "k", lambda: number).first().x == 1
    other = number.select(F.lit(2).alias("x"))
    assert Workspace(spark, scratch, "a").materialize("t", "k", lambda: other).first().x == 1
    assert Workspace(spark, scratch, "b").materialize("t", "k", lambda: other).first().x == 2
    interrupted = Workspace(spark, scratch, "c")
    number.write.parquet(interrupted.path("t", "k_c_part"))
    assert interrupted.materialize("t", "k", lambda: other).first().x == 2


def test_replaced_days_lose_their_old_rows(spark, scratch):
    rows = spark.createDataFrame([(D(2024, 9, d), d) for d in (1, 2, 3)], "date date, n int")
    store = DatedTables(spark, scratch)
    before = store.publish({"t": rows}, D(2024, 9, 1), D(2024, 9, 3))
    store.publish({"t": rows.where("n = 1")}, D(2024, 9, 1), D(2024, 9, 2))
    assert sorted(r.n for r in store.read("t", rows.schema).collect()) == [1, 3]
    assert sorted(r.n for r in store.read("t", rows.schema, D(2024, 9, 2), D(2024, 9, 3), at=before).collect()) == [2, 3]


def test_a_stopped_publication_changes_no_table(spark, scratch, monkeypatch):
    day = D(2024, 9, 1)
    row = lambda n: spark.createDataFrame([(day, n)], "date date, n int")
    names = ("facts", "traffic", "configs")
    store = DatedTables(spark, scratch)
    store.publish({name: row(1) for name in names}, day, day)
    now = lambda: [store.read(name, row(1).schema).first().n for name in names]
    for stop in names:
        broken = row(2).select("date", F.raise_error(F.lit("stopped")).cast("int").alias("n"))
        with pytest.raises(Exception, match="stopped"):
            store.publish({name: broken if name == stop else row(2) for name in names}, day, day)
        assert now() == [1, 1, 1]
    store.publish({name: row(2) for name in names}, day, day)
    assert now() == [2, 2, 2]


def test_a_report_for_some_levels_leaves_other_reports_whole(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    pair = dict(pairs=(Thresholds(10, 1),), smoothing=(1,))
    levels = lambda **more: {r.config_level for r in jobs.z_score_report(spark, tables, **pair, **more).select("config_level").distinct().collect()}
    assert levels(levels=(2,)) == {2}
    assert len(levels()) > 1


def test_increment_that_nothing_passes_leaves_no_configs(spark, data_root, scratch):
    tables, day = os.path.join(data_root, "sf0.001"), D(2024, 9, 20)
    run = lambda th: jobs.daily_increment_update(spark, tables, day, thresholds=th, store_dir=f"{scratch}/store")
    assert run(Thresholds(1, 1)).count() > 0
    assert run(Thresholds(10**9, 10**9)).count() == 0


def test_streams_read_tables_of_several_files(spark, data_root, scratch):
    source, tables = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "tables")
    split_tables(spark, source, tables)
    got = streaming.streaming_daily_cohort_traffic(spark, tables, work_dir=f"{scratch}/stream")
    assert got.count() > 0
    assert_same_frames(got, streaming.streaming_daily_cohort_traffic(spark, source, work_dir=f"{scratch}/single"))


def test_missing_tags_count_as_none_without_ansi_mode(spark):
    from stackrank.functions.tags import prefix_count

    row = spark.createDataFrame([(None,)], "kvps array<string>")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert row.select(prefix_count("kvps", ("a",)).alias("n")).first().n == 0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)


def test_a_stage_that_two_threads_want_is_built_once(spark, scratch):
    ws, built = Workspace(spark, scratch), []

    def build():
        built.append(1)
        return spark.range(3)

    tables = list(side_by_side([lambda: ws.materialize("numbers", "three", build)] * 2))
    assert [t.count() for t in tables] == [3, 3]
    assert len(built) == 1
