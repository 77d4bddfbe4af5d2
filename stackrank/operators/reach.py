"""How many different sessions a cohort reaches over several days, from small daily summaries.

A session may appear on several dates and in several finer cohorts, so its daily
counts can't be added up.  Sketches can: each stands for a set of session ids in
at most a few kilobytes, and the union of sketches stands for the union of sets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS, nonempty_dims, rollup_levels, with_continent

# Log2 of a sketch's registers: 4,096 give a standard error of 1.6 %.
SKETCH_SIZE = 12


def daily_reach_sketches(sessions: DataFrame, continents: DataFrame,
                         levels: Mapping[int, Sequence[str]] = DAILY_LEVELS) -> DataFrame:
    """One sketch of session ids per level, date and cohort, from dated traffic sessions.

    Sessions are summarised once per most specific cohort; every level is a union of
    those summaries.  Sessions without an id are left out, and so are those with a NULL
    or empty dimension, at the levels that have it.
    """
    named = with_continent(sessions.where(F.col("fs_session_id").isNotNull()), continents)
    finest = named.groupBy("date", *COHORT_DIMS).agg(F.hll_sketch_agg("fs_session_id", SKETCH_SIZE).alias("sketch"))
    grouped = rollup_levels(finest, ["date"], levels, COHORT_DIMS, [F.hll_union_agg("sketch").alias("sketch")])
    return grouped.where(nonempty_dims(levels)).select("config_level", "date", *COHORT_DIMS, "sketch")


def trailing_reach(sketches: DataFrame, first: dt.date, last: dt.date, days: int) -> DataFrame:
    """Estimated number of different sessions per level and cohort in the ``days`` days that end on each date.

    Covers the dates ``first`` to ``last`` on which a cohort had a session within those days.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    used = sketches.where(F.col("date").between(F.lit(first - dt.timedelta(days=days - 1)), F.lit(last)))
    ends = F.sequence(F.greatest("date", F.lit(first)), F.least(F.date_add("date", days - 1), F.lit(last)))
    counted = used.withColumn("date", F.explode(ends)).groupBy("config_level", "date", *COHORT_DIMS)
    return counted.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_session_count"))
