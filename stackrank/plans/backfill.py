"""Sessions of a long window, built chunk by chunk with the result of one pass.

Raw events are read by the date on which they arrived.  A session's auctions, winning bids and page views
may arrive in several chunks, on either side of a chunk's edge or much later.  Such sessions are
set aside and built together from all their events; every other session needs the events of one chunk only.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackrank.operators import sessions as ses
from stackrank.plans.params import FactWindow
from stackrank.sources.sinks import read_table, replace_table, side_by_side
from stackrank.sources.tables import EventSources

FACT_COLUMNS = ("date", "bidder", "status", "country_code", "domain", "device_category", "rtt_category",
                "session_count", "revenue", "revenue_sq", "wins")


def date_chunks(first: dt.date, last: dt.date, chunk_days: int = 5, min_days_to_chunk: int = 10):
    """Consecutive [a, b] date chunks covering [first, last]; the last one is clipped."""
    days = (last - first).days + 1
    if days < min_days_to_chunk:
        return [(first, last)]
    out = []
    a = first
    while a <= last:
        b = min(a + dt.timedelta(days=chunk_days - 1), last)
        out.append((a, b))
        a = b + dt.timedelta(days=1)
    return out


class ChunkedSessions:
    """The steps of one backfill; each writes its own folder below ``root``, anew if it was interrupted."""

    def __init__(self, spark: SparkSession, tables_dir: str, window: FactWindow,
                 chunks: list[tuple[dt.date, dt.date]], root: str, join_kind: str = "inner"):
        self.spark = spark
        self.src = EventSources(spark, tables_dir)
        self.window = window
        self.chunks = chunks
        self.root = root
        self.join_kind = join_kind

    def arrivals(self, i: int) -> tuple[dt.date, dt.date]:
        """First and last arrival date of chunk ``i``; the last chunk takes the day after the window as well."""
        a, b = self.chunks[i]
        return a, self.window.scan_last if i == len(self.chunks) - 1 else b

    def _chunk_number(self) -> Column:
        """Number of the chunk in which a row arrived."""
        starts = F.array(*[F.lit(a) for a, _ in self.chunks])
        return F.size(F.filter(starts, lambda a: a <= F.col("partition_date")))

    # -- 1. auctions --------------------------------------------------------
    def _parse(self, i: int) -> DataFrame:
        return ses.parse_auction_rows(self.src.auctions(*self.arrivals(i)), self.src.lookup("domain_suffixes"))

    def parse(self, i: int) -> None:
        replace_table(self._parse(i), f"{self.root}/auctions/chunk={i}")

    def auctions(self, i: int | None = None) -> DataFrame:
        """Parsed auctions of chunk ``i``, or of all chunks."""
        path = f"{self.root}/auctions" if i is None else f"{self.root}/auctions/chunk={i}"
        return read_table(self.spark, path, like=self._parse(0))

    # -- 2. sessions --------------------------------------------------------
    def find_across(self) -> None:
        """Store the ids of the sessions that one chunk can't build."""
        first, last = self.window.first, self.window.scan_last
        ids = ses.sessions_across(self.auctions(), self.src.wins(first, last), self.src.page_hits(first, last),
                                  self._chunk_number())
        replace_table(ids, f"{self.root}/across")

    def _across(self) -> DataFrame:
        return read_table(self.spark, f"{self.root}/across", schema=self.auctions().select("fs_session_id").schema)

    def _build(self, auctions: DataFrame, first: dt.date, last: dt.date, part: str) -> None:
        """Store the sessions of ``auctions``, with the wins and page views that arrived from ``first`` to ``last``."""
        bands, w = self.src.lookup("rtt_bands"), self.window
        devices = ses.session_devices(self.src.page_hits(first, last), self.src.lookup("device_rules"))
        sessions = ses.session_revenue(ses.select_mode(auctions, "experiment"), self.src.wins(first, last), devices, bands,
                                       w.first, w.last, self.join_kind)
        traffic = ses.traffic_sessions_from_parsed(ses.select_mode(auctions, "traffic"), devices, bands, w.first, w.last)
        built = {"sessions": sessions, "traffic_sessions": traffic}
        list(side_by_side(partial(replace_table, df, f"{self.root}/{name}/part={part}", ["date"]) for name, df in built.items()))

    def sessions_within(self, i: int) -> None:
        """Sessions whose events all arrived in chunk ``i``."""
        rows = self.auctions(i)
        if len(self.chunks) > 1:
            rows = rows.where(F.col("fs_session_id").isNotNull()).join(self._across(), "fs_session_id", "left_anti")
        self._build(rows, *self.arrivals(i), str(i))

    def sessions_across(self) -> None:
        """Sessions whose events arrived in several chunks, and auctions without a session id."""
        rows = self.auctions()
        known = rows.join(self._across(), "fs_session_id", "left_semi")
        self._build(known.unionByName(rows.where(F.col("fs_session_id").isNull())),
                    self.window.first, self.window.scan_last, "across")

    # -- 3. daily tables ----------------------------------------------------
    def _stored(self, table: str, schema: str, a: dt.date, b: dt.date) -> DataFrame:
        rows = self.spark.read.schema(f"{schema}, date date, part string").parquet(f"{self.root}/{table}")
        return rows.drop("part").where(F.col("date").between(F.lit(a), F.lit(b)))

    def daily_tables(self, a: dt.date, b: dt.date) -> dict[str, DataFrame]:
        """Sessions, facts and traffic of the dates ``a`` to ``b``, by table name."""
        texts = lambda columns: ", ".join(f"{c} string" for c in columns)
        sessions = self._stored("sessions", f"{texts(ses.SESSION_KEYS)}, revenue double, ts timestamp", a, b)
        statuses = ses.session_bidder_statuses(sessions, self.src.lookup("bidder_positions"), self.src.lookup("mask_statuses"))
        traffic = self._stored("traffic_sessions", texts(("fs_session_id", *ses.COHORT)), a, b)
        return {
            f"sessions_{self.join_kind}": sessions.select(*ses.SESSION_KEYS, "revenue", "date", "ts"),
            f"facts_{self.join_kind}": ses.bidder_day_facts(statuses).select(*FACT_COLUMNS),
            "traffic": ses.count_traffic(traffic),
        }
