"""Streaming upkeep: rows arriving in ingestion order, across a restart, end where a batch run does."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from stackrank.plans import queries as q
from stackrank.plans.params import FactWindow
from stackrank.sources.tables import RAW_SCHEMAS, TABLE_NAMES
from stackrank.streaming import facts as streaming
from tests.compare import assert_same_frames

EVERYTHING = FactWindow.between(dt.date(2000, 1, 1), dt.date(2099, 12, 31))


def write_arrivals(src: str, dest: str, names, cut_dates):
    """Copies each table split at ``cut_dates`` by ingestion date, one folder per arrival, in order."""
    con = duckdb.connect()
    bounds = [dt.date(1900, 1, 1), *cut_dates, dt.date(2999, 1, 1)]
    folders = []
    for i in range(len(bounds) - 1):
        folder = os.path.join(dest, f"arrival_{i:02d}")
        os.makedirs(folder)
        for name in names:
            con.execute(
                f"COPY (SELECT * FROM read_parquet('{src}/{name}.parquet') "
                f"WHERE partition_date >= DATE '{bounds[i]}' AND partition_date < DATE '{bounds[i + 1]}') "
                f"TO '{folder}/{name}.parquet' (FORMAT parquet)"
            )
        folders.append(folder)
    return folders


@pytest.mark.parametrize("kind", ["facts", "traffic"])
def test_stream_in_arrival_order_with_restart_equals_batch(spark, data_root, scratch, kind):
    src = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(src):
        pytest.skip("sf0.01 is missing")
    names = ("auction_events", "bid_wins", "page_hits")
    staging = os.path.join(scratch, "staging")
    stream_dir = os.path.join(scratch, "stream")
    os.makedirs(stream_dir)
    folders = write_arrivals(src, staging, names, [dt.date(2024, 9, 5), dt.date(2024, 9, 25), dt.date(2024, 10, 12)])
    run = streaming.streaming_bidder_day_facts if kind == "facts" else streaming.streaming_daily_cohort_traffic
    work = os.path.join(scratch, "work")
    for i, folder in enumerate(folders):
        os.rename(folder, os.path.join(stream_dir, os.path.basename(folder)))
        if i in (1, 3):
            got = run(spark, src, work_dir=work, stream_dir=stream_dir, max_files_per_trigger=len(names))
    if kind == "facts":
        want = q.build_bidder_day_facts(spark, src, window=EVERYTHING, work_dir=os.path.join(scratch, "batch"))
    else:
        want = q.build_daily_cohort_traffic(spark, src, window=EVERYTHING, work_dir=os.path.join(scratch, "batch"))
    assert want.count() > 0
    assert_same_frames(got, want)


def test_streams_over_empty_tables_keep_an_empty_table(spark, data_root, scratch):
    for name in TABLE_NAMES:
        rows = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        (rows.limit(0) if name in RAW_SCHEMAS else rows).write.parquet(f"{scratch}/tables/{name}.parquet")
    for job in (streaming.streaming_bidder_day_facts, streaming.streaming_daily_cohort_traffic):
        assert job(spark, f"{scratch}/tables", work_dir=f"{scratch}/{job.__name__}").count() == 0


def test_arrived_rows_are_not_kept_in_memory(spark, data_root, scratch, monkeypatch):
    src = os.path.join(data_root, "sf0.001")
    job = streaming.SessionUpkeep(spark, src, scratch, "facts")
    parts = [spark.read.schema(RAW_SCHEMAS[n]).parquet(f"{src}/{n}.parquet").withColumn("_source", F.lit(n)) for n in job.sources]
    batch, kept = parts[0].unionByName(parts[1], True).unionByName(parts[2], True), []
    monkeypatch.setattr(type(batch), "persist", lambda self, *level: kept.append(self) or self)
    job.process(batch, 0)
    assert not kept
    assert job.bronze("bid_wins").count() == parts[1].count() > 0
