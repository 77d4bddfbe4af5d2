"""Declared schemas and windowed scans of the raw event tables and lookups.

Every table lives at ``<tables_dir>/<name>.parquet`` (a file or a partitioned
directory).  Raw tables are read with declared schemas and filtered on the
ingestion ``partition_date`` so the scan prunes partitions and pushes the
range down to the Parquet reader.  Lookups are read once per source object and
broadcast only after their row count has been checked against a bound; a
lookup over the bound is left to Spark's own join planning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AUCTION_EVENTS_SCHEMA = (
    "server_time bigint, placement_id string, iso string, page_url string, "
    "kvps array<string>, partition_date date"
)
BID_WINS_SCHEMA = "auction_id string, placement_id string, bidder string, cpm double, partition_date date"
PAGE_HITS_SCHEMA = "session_id string, device_class string, os string, partition_date date"

LOOKUP_SCHEMAS = {
    "bidder_positions": "position bigint, bidder string",
    "mask_statuses": "mask_value string, status string",
    "continents": "geo_country string, geo_continent string",
    "domain_suffixes": "suffix string",
    "device_rules": "device_class string, os string, device_category string",
    "rtt_bands": "device_category string, rtt_min bigint, rtt_max bigint, rtt_category string",
}

RAW_SCHEMAS = {
    "auction_events": AUCTION_EVENTS_SCHEMA,
    "bid_wins": BID_WINS_SCHEMA,
    "page_hits": PAGE_HITS_SCHEMA,
}

TABLE_NAMES = (*RAW_SCHEMAS, *LOOKUP_SCHEMAS)

# Upper bound on rows for a lookup to be broadcast.  The public suffix list,
# the largest lookup in practice, has well under this many entries.
BROADCAST_MAX_ROWS = 200_000

# Row-count checks already made, per lookup path, for this process.
_CHECKED: dict[str, bool] = {}


class EventSources:
    """Readers for one folder of event tables and lookups."""

    def __init__(self, spark: SparkSession, tables_dir: str, broadcast_max_rows: int = BROADCAST_MAX_ROWS):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.broadcast_max_rows = broadcast_max_rows
        self._lookups: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def raw(self, name: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        df = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))
        if first is not None:
            df = df.where(F.col("partition_date") >= F.lit(first))
        if last is not None:
            df = df.where(F.col("partition_date") <= F.lit(last))
        return df

    def auctions(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        return self.raw("auction_events", first, last)

    def wins(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        return self.raw("bid_wins", first, last)

    def page_hits(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        return self.raw("page_hits", first, last)

    def lookup(self, name: str) -> DataFrame:
        """A lookup table, broadcast when its checked row count is within the bound."""
        if name not in self._lookups:
            path = self.path(name)
            df = self.spark.read.schema(LOOKUP_SCHEMAS[name]).parquet(path)
            key = f"{path}#{self.broadcast_max_rows}"
            if key not in _CHECKED:
                _CHECKED[key] = df.limit(self.broadcast_max_rows + 1).count() <= self.broadcast_max_rows
            self._lookups[name] = F.broadcast(df) if _CHECKED[key] else df
        return self._lookups[name]
