"""Archives of crawled pages, in which pages with equal payloads are stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackrank.llm.warc import WarcDataSource

#: Payloads of fewer bytes are always stored.
LEAST_SHARED_BYTES = 1000


def page_records(pages: DataFrame, least: int = LEAST_SHARED_BYTES) -> DataFrame:
    """A WARC record for every row of `pages` (page_id, url, html).

    Of pages with equal html of at least `least` bytes, the one with the largest page_id is a response, and the others are
    revisits of it without a payload. Null html counts as empty. Rows that repeat a page_id are responses or
    revisits alike.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", body.alias("payload")).select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))
    shared = rows.filter(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisit = F.coalesce(F.col("kept") != F.col("page_id"), F.lit(False))
    name = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    return rows.join(shared, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("warc_type"),
        name(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.when(revisit, name(F.col("kept"))).alias("refers_to"),
        F.col("size").cast("string").alias("payload_length"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def enable_warc(spark: SparkSession) -> None:
    """Registers the data source, and lets Spark hand it the filters of a query."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def write_archive(pages: DataFrame, folder: str) -> None:
    """Writes the records of `pages` as archives to a new `folder`."""
    enable_warc(pages.sparkSession)
    page_records(pages).write.format("warc").mode("append").save(folder)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder, with page ids as numbers: page_id, warc_type, refers_to_page and the record's own columns."""
    enable_warc(spark)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1).try_cast("long")
    return spark.read.format("warc").load(folder).select("*", number("record_id").alias("page_id"), number("refers_to").alias("refers_to_page"))
