"""Structured Streaming upkeep of the bidder-day fact table and daily cohort traffic.

The raw tables are read as file streams with declared schemas and unioned
into one tagged stream.  Each micro-batch:

1. parses its auctions and appends every source's rows to bronze tables under
   a folder named by the batch id (a replayed batch overwrites its own rows);
2. finds the sessions it touches: session ids of new auctions and page views,
   and of the stored auctions that new wins belong to;
3. rebuilds only those sessions from the bronze rows (sessions are independent
   of each other, so this equals a full rebuild for them);
4. rewrites the date partitions those sessions occupied before or occupy now,
   in the stored session table and in the daily target table.

Late rows that move a session to another cohort or date therefore move it
exactly once.  The new content of the touched dates is staged per batch and
marked ready before any table changes, so a batch replayed after a failure
re-applies the same staged content.  Stream progress lives in the checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackrank.operators import sessions as ses
from stackrank.sources.sinks import Workspace, read_table, replace_partitions, replace_table, try_read
from stackrank.sources.tables import RAW_SCHEMAS, EventSources

FACT_COLUMNS = ("date", "bidder", "status", "country_code", "domain", "device_category", "rtt_category",
                "session_count", "revenue", "revenue_sq", "wins")
TRAFFIC_COLUMNS = ("country_code", "domain", "rtt_category", "device_category", "date", "session_count")
# Sessions of any date are kept; the stream has no window.
ALL_DATES = (dt.date(1900, 1, 1), dt.date(2999, 12, 31))
READY_SCHEMA = T.StructType([T.StructField("mode", T.StringType())])


def raw_stream(spark: SparkSession, stream_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """All files of the tables ``<name>.parquet`` in ``stream_dir`` or in its subfolders, as a stream.

    Such a table is one file, or a folder of part files as Spark writes it.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{stream_dir}/{{{name}.parquet,*/{name}.parquet}}")


def _schema(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


class SessionUpkeep:
    """Keeps a date-partitioned daily table current from streamed raw rows."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str, kind: str):
        if kind not in ("facts", "traffic"):
            raise ValueError("kind must be 'facts' or 'traffic'")
        self.spark, self.root, self.kind = spark, root.rstrip("/"), kind
        self.src = EventSources(spark, tables_dir)
        self.sources = ("auction_events", "bid_wins", "page_hits") if kind == "facts" else ("auction_events", "page_hits")

    # -- paths ------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def target(self) -> str:
        return self.path(self.kind)

    # -- bronze -------------------------------------------------------------------
    def _parsed_schema(self):
        empty = self.spark.createDataFrame([], RAW_SCHEMAS["auction_events"])
        return ses.parse_auction_rows(empty, self.src.lookup("domain_suffixes")).schema

    def bronze(self, name: str) -> DataFrame:
        schema = self._parsed_schema() if name == "auction_events" else _schema(self.spark, RAW_SCHEMAS[name])
        df = try_read(self.spark, self.path(f"bronze/{name}"), schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def _append_bronze(self, batch: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        # Written once and read per source: a batch kept in memory has tasks read whole uncompressed blocks for each source.
        arrived = self.path(f"arrived/batch_id={batch_id}")
        batch.write.mode("overwrite").option("compression", "zstd").partitionBy("_source").parquet(arrived)
        batch = read_table(self.spark, arrived, like=batch)
        new = {}
        for name in self.sources:
            cols = _schema(self.spark, RAW_SCHEMAS[name]).fieldNames()
            rows = batch.where(F.col("_source") == name).select(*cols)
            if name == "auction_events":
                rows = ses.parse_auction_rows(rows, self.src.lookup("domain_suffixes"))
            path = self.path(f"bronze/{name}/batch_id={batch_id}")
            replace_table(rows, path)
            new[name] = read_table(self.spark, path, like=rows)
        return new

    # -- sessions -----------------------------------------------------------------
    def touched_sessions(self, new: dict[str, DataFrame]) -> DataFrame:
        ids = [new["auction_events"].select(F.col("fs_session_id").alias("sid"))]
        if "page_hits" in new:
            ids.append(new["page_hits"].where(F.col("session_id").isNotNull()).select(F.col("session_id").alias("sid")))
        if "bid_wins" in new:
            wins = new["bid_wins"].select(F.col("auction_id").alias("_aid"), F.col("placement_id").alias("_pid"))
            won = self.bronze("auction_events").join(
                wins, (F.col("fs_auction_id") == F.col("_aid")) & (F.col("placement_id") == F.col("_pid")), "left_semi"
            )
            ids.append(won.select(F.col("fs_session_id").alias("sid")))
        out = ids[0]
        for i in ids[1:]:
            out = out.unionByName(i)
        return out.distinct()

    @staticmethod
    def _of(df: DataFrame, col: str, touched: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(touched, df[col].eqNullSafe(touched["sid"]), how)

    def rebuild_sessions(self, touched: DataFrame) -> DataFrame:
        return self._rebuild_from({n: self.bronze(n) for n in self.sources}, touched)

    def _rebuild_from(self, tables: dict[str, DataFrame], touched: DataFrame | None) -> DataFrame:
        first, last = ALL_DATES
        parsed, hits = tables["auction_events"], tables["page_hits"]
        if touched is not None:
            parsed = self._of(parsed, "fs_session_id", touched)
            hits = self._of(hits, "session_id", touched)
        devices = ses.session_devices(hits, self.src.lookup("device_rules"))
        bands = self.src.lookup("rtt_bands")
        if self.kind == "facts":
            return ses.session_revenue(ses.select_mode(parsed, "experiment"), tables["bid_wins"], devices, bands,
                                       first, last)
        return ses.traffic_sessions_from_parsed(ses.select_mode(parsed, "traffic"), devices, bands, first, last)

    def daily(self, sessions: DataFrame) -> DataFrame:
        if self.kind == "facts":
            statuses = ses.session_bidder_statuses(
                sessions, self.src.lookup("bidder_positions"), self.src.lookup("mask_statuses"))
            return ses.bidder_day_facts(statuses).select(*FACT_COLUMNS)
        return (
            sessions.groupBy("country_code", "domain", "rtt_category", "device_category", "date")
            .agg(F.count(F.lit(1)).alias("session_count"))
            .select(*TRAFFIC_COLUMNS)
        )

    # -- one micro-batch -------------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = self._append_bronze(batch, batch_id)
        scratch = self.path(f"scratch/batch_id={batch_id}")
        ready = try_read(self.spark, f"{scratch}/ready", READY_SCHEMA)
        if ready is None:
            self._stage(new, scratch)
            ready = read_table(self.spark, f"{scratch}/ready", schema=READY_SCHEMA)
        mode = ready.collect()[0].mode
        if mode == "none":
            return
        like = self.spark.createDataFrame([], self._session_schema())
        if mode == "partitions":
            content = read_table(self.spark, f"{scratch}/sessions", like=like)
            replace_partitions(content, self.path("sessions"), ["date"])
            replace_partitions(self.daily(content), self.target, ["date"])
        else:
            whole = read_table(self.spark, f"{scratch}/sessions_whole", like=like)
            replace_table(whole, self.path("sessions"), ["date"])
            replace_table(self.daily(whole), self.target, ["date"])

    def _session_schema(self) -> T.StructType:
        empty = {n: self.spark.createDataFrame([], self._parsed_schema() if n == "auction_events"
                                                else _schema(self.spark, RAW_SCHEMAS[n])) for n in self.sources}
        return self._rebuild_from(empty, None).schema

    def _stage(self, new: dict[str, DataFrame], scratch: str) -> None:
        """Writes the new content of every touched date, then a ready marker; no table changes yet."""
        touched = self.touched_sessions(new)
        rebuilt = self.rebuild_sessions(touched)
        replace_table(rebuilt, f"{scratch}/rebuilt")
        rebuilt = read_table(self.spark, f"{scratch}/rebuilt", like=rebuilt)
        stored = try_read(self.spark, self.path("sessions"), rebuilt.schema)
        touched_dates = rebuilt.select("date")
        if stored is not None:
            touched_dates = touched_dates.unionByName(self._of(stored, "fs_session_id", touched).select("date"))
        day_list = [r.date for r in touched_dates.distinct().collect()]
        mode = "none"
        if day_list:
            in_dates = F.col("date").isin(day_list)
            content = rebuilt.where(in_dates)
            if stored is not None:
                content = self._of(stored.where(in_dates), "fs_session_id", touched, "left_anti").unionByName(content)
            replace_table(content, f"{scratch}/sessions")
            content = read_table(self.spark, f"{scratch}/sessions", like=rebuilt)
            present = {r.date for r in content.select("date").distinct().collect()}
            mode = "partitions"
            if stored is not None and not set(day_list) <= present:
                whole = stored.where(~in_dates).unionByName(content)
                replace_table(whole, f"{scratch}/sessions_whole", ["date"])
                mode = "whole"
        replace_table(self.spark.createDataFrame([(mode,)], READY_SCHEMA), f"{scratch}/ready")

    def run(self, stream_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None):
        streams = [
            raw_stream(self.spark, stream_dir, n, max_files_per_trigger).withColumn("_source", F.lit(n))
            for n in self.sources
        ]
        union = streams[0]
        for s in streams[1:]:
            union = union.unionByName(s, allowMissingColumns=True)
        writer = union.writeStream.foreachBatch(self.process).option("checkpointLocation", self.path("checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def _kept_table(job: SessionUpkeep, columns) -> DataFrame:
    """The table that the stream keeps; without rows if nothing has arrived that it counts."""
    empty = job.daily(job.spark.createDataFrame([], job._session_schema())).select(*columns)
    stored = try_read(job.spark, job.target, empty.schema)
    return job.spark.createDataFrame([], empty.schema) if stored is None else stored


def _root(spark, tables_dir, work_dir, name):
    return Workspace.for_inputs(spark, tables_dir, work_dir).path(f"streaming/{name}")


def streaming_bidder_day_facts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               stream_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the fact upkeep stream until all available input is processed; return the fact table."""
    job = SessionUpkeep(spark, tables_dir, _root(spark, tables_dir, work_dir, "facts"), "facts")
    job.run(stream_dir or tables_dir, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return _kept_table(job, FACT_COLUMNS)


def streaming_daily_cohort_traffic(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                   stream_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the traffic upkeep stream until all available input is processed; return the traffic table."""
    job = SessionUpkeep(spark, tables_dir, _root(spark, tables_dir, work_dir, "traffic"), "traffic")
    job.run(stream_dir or tables_dir, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return _kept_table(job, TRAFFIC_COLUMNS)
