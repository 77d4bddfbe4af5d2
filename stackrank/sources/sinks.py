"""Writing stage results: partition replacement, appends, CSV reports and a workspace.

Stages hand over through written Parquet tables, which cuts lineage and lets a
lost executor or a restarted job pick up from stored results.  The workspace
root comes from the caller or from the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


#: Partition columns with a handful of values, however large the input.
FEW_VALUES = {"config_level", "days_match"}


def clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Groups rows by the output partition columns before a partitioned write.

    The REBALANCE hint lets adaptive execution merge small outputs and split
    hot partition values, so each output partition gets a few well-sized files.
    It shuffles the whole table once more.  Columns of ``FEW_VALUES`` do without,
    as each task writes no more than one file for each of their values.
    """
    return df.hint("rebalance", *partition_by) if set(partition_by or ()) - FEW_VALUES else df


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the whole content of ``path``."""
    writer = clustered(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay untouched."""
    (clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = clustered(df, partition_by).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def side_by_side(works: Iterable[Callable], at_once: int = 4) -> Iterator:
    """Run independent Spark jobs at the same time, so that small ones don't leave executors idle.

    Yields their results in order.  After a failure no further job starts.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(work) for work in works]
        try:
            for job in running:
                yield job.result()
        finally:
            pool.shutdown(cancel_futures=True)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None, schema=None) -> DataFrame:
    """Read a written table back, with the columns and types of ``like`` (or ``schema``)."""
    sch = like.schema if like is not None else schema
    if sch is None:
        return spark.read.parquet(path)
    return spark.read.schema(sch).parquet(path).select(*sch.fieldNames())


def try_read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).count()
        return df.select(*schema.fieldNames())
    except AnalysisException:
        return None


def export_csv(df: DataFrame, path: str) -> None:
    """Write a report as CSV with a header row (one file per partition)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the session's settings name; it is the same for every application."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("no output folder: pass work_dir or set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


@cache
def code_state() -> str:
    """Changes with the package's code, so that stages built by other code are not taken for current ones."""
    package = Path(__file__).parents[1]
    files = sorted(f for part in ("functions", "operators", "plans", "sources") for f in (package / part).glob("*.py"))
    return hashlib.sha1(b"".join(f.read_bytes() for f in files)).hexdigest()[:8]


def input_state(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """Changes whenever a file of the named tables is added, removed or written again."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables_dir)
    own = files.where(F.col("path").rlike(rf"/({'|'.join(names)})\.parquet(/|$)"))
    row = own.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(repr(tuple(row)).encode()).hexdigest()[:12]


def tag(*parts) -> str:
    """A path-safe name for a parameter combination."""
    text = "_".join(str(p) for p in parts)
    return re.sub(r"[^A-Za-z0-9_.-]", "-", text)


class Workspace:
    """Named, parameter-keyed stage tables under one root folder.

    ``materialize`` writes a stage once per parameter tag and state of the input
    files, and returns it read back from storage.  Later requests, also those of
    other applications, reuse the stored table; changed input gives a new one.
    Stages may be built side by side; a thread waits for a stage that another one builds.
    """

    def __init__(self, spark: SparkSession, root: str, state: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = state
        self._done: dict[str, DataFrame] = {}
        self._locks: dict[str, RLock] = {}

    @classmethod
    def for_inputs(cls, spark: SparkSession, tables_dir: str, work_dir: str | None = None, state: str = "") -> "Workspace":
        if work_dir:
            return cls(spark, work_dir, state)
        digest = hashlib.sha1(tables_dir.encode()).hexdigest()[:12]
        return cls(spark, f"{shared_root(spark)}/stackrank-{digest}", state)

    def path(self, table: str, key: str = "") -> str:
        return f"{self.root}/{table}/{key}" if key else f"{self.root}/{table}"

    def materialize(self, table: str, key: str, build, partition_by: list[str] | None = None) -> DataFrame:
        path = self.path(table, "_".join(part for part in (key, self.state, code_state()) if part))
        with self._locks.setdefault(path, RLock()):
            if path not in self._done:
                df = build()
                # Written last: a stage without it was interrupted, and is built again.
                complete = f"{path}-complete"
                if try_read(self.spark, complete, df.limit(0).schema) is None:
                    replace_table(df, path, partition_by)
                    replace_table(df.limit(0), complete)
                self._done[path] = read_table(self.spark, path, like=df)
            return self._done[path]
