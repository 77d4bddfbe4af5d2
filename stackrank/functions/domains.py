"""Host and registered-domain extraction from page URLs.

The host is the text after the first ``://`` (or the whole URL), cut before the
first ``/``, ``?``, ``#`` or ``:`` and lower-cased for ASCII letters only.  The
registered domain is the longest public suffix that equals the host's trailing
labels, plus the one non-empty label in front of it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_host(url: Column | str) -> Column:
    u = F.col(url) if isinstance(url, str) else url
    sep = F.instr(u, "://")
    rest = F.when(sep > 0, F.substr(u, sep + F.lit(3))).otherwise(u)
    cut = F.regexp_extract(rest, r"^[^/?#:]*", 0)
    return F.translate(cut, string.ascii_uppercase, string.ascii_lowercase)


def host_domains(hosts: DataFrame, suffixes: DataFrame, host_col: str = "host") -> DataFrame:
    """One row per distinct non-NULL host with its registered domain (NULL if none).

    Each host is expanded into its trailing-label candidates (one per label, so
    a handful per host), matched against the suffix lookup, and the longest hit
    decides.  The expansion stays on the host's partition, so the only shuffle
    is the distinct on ``host``.
    """
    distinct_hosts = hosts.select(F.col(host_col).alias("host")).where(F.col("host").isNotNull()).distinct()
    labels = F.split(F.col("host"), r"\.", -1)
    candidates = distinct_hosts.select(
        "host",
        F.posexplode(labels).alias("start", "label"),
        F.size(labels).alias("n_labels"),
    ).select(
        "host",
        (F.col("n_labels") - F.col("start")).alias("suffix_labels"),
        F.array_join(F.slice(F.split(F.col("host"), r"\.", -1), F.col("start") + 1, F.col("n_labels") - F.col("start")), ".").alias("candidate"),
    )
    hits = candidates.join(suffixes.select(F.col("suffix").alias("candidate")), "candidate", "inner")
    longest = hits.groupBy("host").agg(F.max("suffix_labels").alias("suffix_labels"))
    with_all = distinct_hosts.join(longest, "host", "left")
    parts = F.split(F.col("host"), r"\.", -1)
    n = F.size(parts)
    keep = F.col("suffix_labels")
    label = F.get(parts, n - keep - F.lit(1))
    domain = F.when(
        keep.isNotNull() & (n > keep) & (F.length(label) > 0),
        F.array_join(F.slice(parts, n - keep, keep + F.lit(1)), "."),
    )
    return with_all.select("host", domain.alias("domain"))
