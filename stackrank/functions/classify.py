"""Rule-driven device and round-trip-time classifiers.

Both classifiers take their rules as lookup tables (``device_rules`` and
``rtt_bands``), so changing a rule is a data change, not a code change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def parse_rtt(text: Column | str) -> Column:
    """Whole number with an optional leading minus and ASCII digits only; anything else is NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"\A-?[0-9]+\z"), t.try_cast("bigint"))


def classify_devices(sessions: DataFrame, device_rules: DataFrame) -> DataFrame:
    """Adds ``device_category`` from an exact (device_class, os) rule, else ``unknown``."""
    rules = device_rules.select("device_class", "os", "device_category").distinct()
    joined = sessions.join(rules, ["device_class", "os"], "left")
    return joined.withColumn("device_category", F.coalesce(F.col("device_category"), F.lit(UNKNOWN)))


def classify_rtt(rows: DataFrame, rtt_bands: DataFrame, rtt_col: str = "rtt") -> DataFrame:
    """Adds ``rtt_category``: the band of the row's device with rtt_min <= rtt < rtt_max (open if NULL)."""
    bands = rtt_bands.select(
        F.col("device_category").alias("_band_device"),
        F.col("rtt_min").alias("_band_min"),
        F.col("rtt_max").alias("_band_max"),
        F.col("rtt_category"),
    ).distinct()
    cond = (
        (F.col("device_category") == F.col("_band_device"))
        & (F.col(rtt_col) >= F.col("_band_min"))
        & (F.col("_band_max").isNull() | (F.col(rtt_col) < F.col("_band_max")))
    )
    joined = rows.join(bands, cond, "left").drop("_band_device", "_band_min", "_band_max")
    return joined.withColumn("rtt_category", F.coalesce(F.col("rtt_category"), F.lit(UNKNOWN)))
