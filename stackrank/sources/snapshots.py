"""Tables partitioned by date that change together.

New rows of any number of tables are first written beside the current ones.
One small write to the log of publications then makes all of them current, so a
reader sees every table before or after a publication, and never half of a date.
A run that stops earlier has changed nothing.  Replaced files stay until someone
removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackrank.sources.sinks import append_table, clustered, side_by_side, try_read

LOG_SCHEMA = T.StructType([
    T.StructField("number", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("version", T.StringType()),  # missing where the date has no rows
])


class DatedTables:
    """The tables below one folder; one publisher at a time (its threads may publish side by side), any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_lock = Lock()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _log(self) -> DataFrame:
        log = try_read(self.spark, self.path("_published"), LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    def number(self) -> int:
        """Number of the last publication; reading several tables at one number gives one state of all."""
        return self._log().agg(F.max("number")).first()[0] or 0

    def publish(self, tables: Mapping[str, DataFrame], first: dt.date, last: dt.date) -> int:
        """Make ``tables`` the whole content of the dates ``first`` to ``last``; returns the number of the publication.

        Every table needs a column ``date`` within these dates.  Dates without rows become empty.
        """
        version = f"v{uuid.uuid4().hex}"
        dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]

        def write(name: str, df: DataFrame) -> set[dt.date]:
            path = f"{self.path(name)}/version={version}"
            clustered(df, ["date"]).write.partitionBy("date").parquet(path)
            return {r.date for r in self.spark.read.schema(df.schema).parquet(path).select("date").distinct().collect()}

        changes = []
        written = side_by_side(partial(write, name, df) for name, df in tables.items())
        for name, filled in zip(tables, written):
            if outside := filled - set(dates):
                raise ValueError(f"{name} has rows of other dates, such as {min(outside)}")
            changes += [(name, day, version if day in filled else None) for day in dates]
        with self._log_lock:
            number = self.number() + 1
            rows = self.spark.createDataFrame([(number, *change) for change in changes], LOG_SCHEMA)
            append_table(rows.coalesce(1), self.path("_published"))
        return number

    def publications(self, name: str, at: int | None = None) -> dict[dt.date, tuple[int, str | None]]:
        """Number and version of the last publication of each date, up to publication ``at`` (by default all)."""
        log = self._log().where(F.col("table") == name)
        log = log if at is None else log.where(F.col("number") <= at)
        latest = log.groupBy("date").agg(F.max(F.struct("number", "version")).alias("latest"))
        return {r.date: tuple(r.latest) for r in latest.collect()}  # one row for each day

    def dates(self, name: str, at: int | None = None) -> dict[dt.date, str | None]:
        """The version of each date that was ever published, after publication ``at`` (by default the last one)."""
        return {day: version for day, (_, version) in self.publications(name, at).items()}

    def read(self, name: str, schema: T.StructType, first: dt.date | None = None, last: dt.date | None = None,
             at: int | None = None) -> DataFrame:
        """Current rows of a table, of all dates or of ``first`` to ``last``."""
        wanted = [(day, version) for day, version in self.dates(name, at).items()
                  if version and (first is None or first <= day) and (last is None or day <= last)]
        if not wanted:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(name)}/version={version}/date={day}" for day, version in sorted(wanted)]
        stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        return self.spark.read.schema(stored).option("basePath", self.path(name)).parquet(*paths).select(*schema.fieldNames())
