"""Assigning each day's cohort traffic a bidder config by most specific match.

Every strategy is a ``fallback_lookup`` with its own priority order: the
daily eight-level hierarchy, its coarse two-level form, the consolidated
tables, and the weekly, monthly or quarterly baselines that use the previous
period's config.  Config dates match exactly; a missing day does not fall back
to an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.functions.dates import previous_period_start
from stackrank.operators.consolidation import CONSOLIDATED_LEVELS
from stackrank.operators.hierarchy import DAILY_LEVELS, fallback_lookup, level_steps

ASSIGNMENT_COLUMNS = (
    "date", "date_config", "geo_country", "geo_continent", "country_code", "domain",
    "device_category", "rtt_category", "session_count", "config_level", "bidders",
)

# Periodic hierarchies: level -> dimensions, for weekly and for monthly/quarterly configs.
WEEK_LEVELS = {0: (), 1: ("geo_continent",), 2: ("geo_continent", "country_code"), 3: ("domain",)}
MONTH_LEVELS = {
    0: (),
    1: ("geo_continent",),
    2: ("geo_continent", "country_code"),
    3: ("geo_continent", "country_code", "device_category"),
    4: ("domain",),
    5: ("geo_continent", "country_code", "domain"),
}
PERIOD_LEVELS = {"week": WEEK_LEVELS, "month": MONTH_LEVELS, "quarter": MONTH_LEVELS}
# Lookup order of the periodic baselines, most preferred first.
PERIOD_ORDER = {"week": (3, 2, 1, 0), "month": (5, 4, 3, 2, 1, 0), "quarter": (5, 4, 3, 2, 1, 0)}


def mapped_traffic(traffic: DataFrame, continents: DataFrame) -> DataFrame:
    """Traffic rows of mapped countries, with ``geo_country`` and ``geo_continent``."""
    return traffic.join(continents, traffic["country_code"] == continents["geo_country"], "inner")


def _finish(df: DataFrame) -> DataFrame:
    return df.select(*ASSIGNMENT_COLUMNS)


def with_lags(rows: DataFrame, lags) -> DataFrame:
    """One copy of each row per lag, with ``days_match`` and ``date_config`` = date - lag."""
    return rows.withColumn("days_match", F.explode(F.array(*[F.lit(int(x)) for x in lags]))).withColumn(
        "date_config", F.date_sub(F.col("date"), F.col("days_match"))
    )


def lookup_daily(rows: DataFrame, configs: DataFrame, order=(7, 6, 5, 4, 3, 2, 1, 0)) -> DataFrame:
    """Most specific daily config of ``date_config`` for rows carrying the cohort dimensions."""
    return fallback_lookup(rows, configs, level_steps(DAILY_LEVELS, order, ("date_config", "date")), ["bidders"])


def lookup_consolidated(rows: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Lookup in the consolidated table without continent: 7, 6, 5, 4, 3, then 1 or 2 by country, then 0."""
    date_pair = ("date_config", "date")
    steps = [([lvl], [date_pair, *[(d, d) for d in CONSOLIDATED_LEVELS[lvl]]]) for lvl in (7, 6, 5, 4, 3)]
    steps.append(([1, 2], [date_pair, ("country_code", "country_code")]))
    steps.append(([0], [date_pair]))
    return fallback_lookup(rows, consolidated, steps, ["bidders"])


def assign_daily(traffic: DataFrame, continents: DataFrame, configs: DataFrame, days_match: int,
                 order=(7, 6, 5, 4, 3, 2, 1, 0)) -> DataFrame:
    """Config of the most specific level learned exactly ``days_match`` days before each traffic date."""
    rows = mapped_traffic(traffic, continents).withColumn("date_config", F.date_sub(F.col("date"), days_match))
    return _finish(lookup_daily(rows, configs, order))


def assign_coarse(traffic: DataFrame, continents: DataFrame, configs: DataFrame, days_match: int) -> DataFrame:
    """Daily baseline using only continent (1) and global (0) configs."""
    return assign_daily(traffic, continents, configs, days_match, order=(1, 0))


def assign_consolidated(traffic: DataFrame, continents: DataFrame, consolidated: DataFrame, days_match: int) -> DataFrame:
    """Lookup in the consolidated table without continent: 7, 6, 5, 4, 3, then 1 or 2 by country, then 0."""
    rows = mapped_traffic(traffic, continents).withColumn("date_config", F.date_sub(F.col("date"), days_match))
    return _finish(lookup_consolidated(rows, consolidated))


def assign_consolidated_by_continent(traffic: DataFrame, continents: DataFrame, consolidated: DataFrame, days_match: int) -> DataFrame:
    """Lookup in the continent-keyed consolidated table over all eight levels."""
    return assign_daily(traffic, continents, consolidated, days_match)


def assign_periodic(traffic: DataFrame, continents: DataFrame, configs: DataFrame, period: str) -> DataFrame:
    """Previous period's config in the period's priority order.

    Periods have a fixed number of configs at most (``PERIOD_CAPS``).
    """
    rows = mapped_traffic(traffic, continents).withColumn("date_config", previous_period_start(F.col("date"), period))
    steps = level_steps(PERIOD_LEVELS[period], PERIOD_ORDER[period], ("date_config", "period_start"))
    return _finish(fallback_lookup(rows, configs, steps, ["bidders"], few_rows=True))


def diff_assignments(full: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Cohorts whose sorted bidder sets differ between two assignments (NULL keys pair up)."""
    keys = ["date", "geo_continent", "country_code", "domain", "device_category", "rtt_category"]

    def usable(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("bidders").isNotNull() & (F.size("bidders") > 0)).select(
            *keys, F.array_join(F.array_sort("bidders"), ",").alias(name)
        )

    a = usable(full, "bidders_full").alias("a")
    b = usable(consolidated, "bidders_consolidated").alias("b")
    cond = None
    for k in keys:
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    return a.join(b, cond, "inner").where(F.col("bidders_full") != F.col("bidders_consolidated")).select(
        *[F.col(f"a.{k}").alias(k) for k in keys], "bidders_full", "bidders_consolidated"
    )
