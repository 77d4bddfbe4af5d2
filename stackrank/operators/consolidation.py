"""Compacting the eight daily config levels into one table.

A child config is kept only when its bidder set differs from the one a
lookup would inherit.  A literal chain (prune a level, then prune the next
level against the pruned result) would reread its own output; instead each
child is compared with its *unpruned* ancestors, which gives the same result
because a pruned config equals what it inherits.  The only difference -- a
child whose ancestor was dropped for having nothing to inherit -- is handled by
gating on the presence of the root ancestors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.operators.hierarchy import COHORT_DIMS, DAILY_LEVELS
from stackrank.operators.ranking import pad_dims

CONSOLIDATED_DIMS = ("country_code", "domain", "device_category", "rtt_category")
# Levels whose rows match by country in the table without continents: 1 (copied to countries) and 2.
CONSOLIDATED_LEVELS = {
    0: (),
    1: ("country_code",),
    2: ("country_code",),
    3: ("country_code", "device_category"),
    4: ("country_code", "device_category", "rtt_category"),
    5: ("country_code", "domain"),
    6: ("country_code", "domain", "device_category"),
    7: ("country_code", "domain", "device_category", "rtt_category"),
}


def _level(cs: DataFrame, level: int, keys: tuple[str, ...], alias: str) -> DataFrame:
    return cs.where(F.col("config_level") == level).select("date", *keys, F.col("bidders").alias(alias))


def _kept(rows: DataFrame, inherited) -> DataFrame:
    return rows.where(inherited.isNotNull() & (F.col("bidders") != inherited))


def _finish(rows: DataFrame, levels, dims) -> DataFrame:
    padded = pad_dims(rows, levels=levels, dims=dims)
    return padded.select("date", *dims, "config_level", F.split(F.col("bidders"), ",").alias("bidders"))


def consolidate_configs(config_strings: DataFrame, continents: DataFrame) -> DataFrame:
    """One config table without continents, dropping children equal to what they inherit."""
    cs = config_strings
    b0 = _level(cs, 0, (), "b0")
    b1 = _level(cs, 1, ("geo_continent",), "b1")
    l2 = cs.where(F.col("config_level") == 2)
    b2 = l2.select("date", "country_code", F.col("bidders").alias("b12"))

    countries = continents.select(F.col("geo_country").alias("country_code"), "geo_continent")
    spread = (
        b1.join(countries, "geo_continent", "inner")
        .join(b2.select("date", "country_code"), ["date", "country_code"], "left_anti")
        .select("date", "geo_continent", "country_code", F.col("b1").alias("bidders"))
        .withColumns({
            "config_level": F.lit(1),
            "domain": F.lit(None).cast("string"),
            "device_category": F.lit(None).cast("string"),
            "rtt_category": F.lit(None).cast("string"),
        })
    )
    b12 = b2.unionByName(spread.select("date", "country_code", F.col("bidders").alias("b12")))

    l3 = cs.where(F.col("config_level") == 3)
    l4 = cs.where(F.col("config_level") == 4)
    l6 = cs.where(F.col("config_level") == 6)
    l7 = cs.where(F.col("config_level") == 7)
    b3 = _level(cs, 3, ("country_code", "device_category"), "b3")
    b5 = _level(cs, 5, ("country_code", "domain"), "b5")
    b6 = _level(cs, 6, ("country_code", "domain", "device_category"), "b6")

    base3 = l3.join(b12, ["date", "country_code"], "left").join(b0, "date", "left")
    kept3 = _kept(base3, F.coalesce("b12", "b0"))

    base4 = (
        l4.join(b3, ["date", "country_code", "device_category"], "left")
        .join(b12, ["date", "country_code"], "left")
        .join(b0, "date", "left")
    )
    root4 = F.coalesce("b12", "b0")
    kept4 = _kept(base4, F.when(root4.isNotNull(), F.coalesce("b3", "b12", "b0")))

    kept6 = _kept(l6.join(b5, ["date", "country_code", "domain"], "left"), F.col("b5"))
    base7 = l7.join(b6, ["date", "country_code", "domain", "device_category"], "left").join(
        b5, ["date", "country_code", "domain"], "left"
    )
    kept7 = _kept(base7, F.when(F.col("b5").isNotNull(), F.coalesce("b6", "b5")))

    whole = cs.where(F.col("config_level").isin(0, 2, 5))
    cols = ["date", *COHORT_DIMS, "config_level", "bidders"]
    parts = [whole, spread, kept3, kept4, kept6, kept7]
    rows = parts[0].select(*cols)
    for p in parts[1:]:
        rows = rows.unionByName(p.select(*cols))
    return _finish(rows, CONSOLIDATED_LEVELS, CONSOLIDATED_DIMS)


def consolidate_by_continent(config_strings: DataFrame) -> DataFrame:
    """Earlier variant keeping the continent: levels 1-4 pruned against every lower level."""
    cs = config_strings
    b0 = _level(cs, 0, (), "b0")
    b1 = _level(cs, 1, ("geo_continent",), "b1")
    b2 = _level(cs, 2, ("geo_continent", "country_code"), "b2")
    b3 = _level(cs, 3, ("geo_continent", "country_code", "device_category"), "b3")
    b5 = _level(cs, 5, ("geo_continent", "country_code", "domain"), "b5")
    b6 = _level(cs, 6, ("geo_continent", "country_code", "domain", "device_category"), "b6")

    def lvl(n):
        return cs.where(F.col("config_level") == n)

    gate = F.col("b0").isNotNull()
    kept1 = _kept(lvl(1).join(b0, "date", "left"), F.col("b0"))
    base2 = lvl(2).join(b1, ["date", "geo_continent"], "left").join(b0, "date", "left")
    kept2 = _kept(base2, F.when(gate, F.coalesce("b1", "b0")))
    base3 = (
        lvl(3).join(b2, ["date", "geo_continent", "country_code"], "left")
        .join(b1, ["date", "geo_continent"], "left")
        .join(b0, "date", "left")
    )
    kept3 = _kept(base3, F.when(gate, F.coalesce("b2", "b1", "b0")))
    base4 = (
        lvl(4).join(b3, ["date", "geo_continent", "country_code", "device_category"], "left")
        .join(b2, ["date", "geo_continent", "country_code"], "left")
        .join(b1, ["date", "geo_continent"], "left")
        .join(b0, "date", "left")
    )
    kept4 = _kept(base4, F.when(gate, F.coalesce("b3", "b2", "b1", "b0")))
    kept6 = _kept(lvl(6).join(b5, ["date", "geo_continent", "country_code", "domain"], "left"), F.col("b5"))
    base7 = lvl(7).join(b6, ["date", "geo_continent", "country_code", "domain", "device_category"], "left").join(
        b5, ["date", "geo_continent", "country_code", "domain"], "left"
    )
    kept7 = _kept(base7, F.when(F.col("b5").isNotNull(), F.coalesce("b6", "b5")))

    cols = ["date", *COHORT_DIMS, "config_level", "bidders"]
    parts = [cs.where(F.col("config_level").isin(0, 5)), kept1, kept2, kept3, kept4, kept6, kept7]
    rows = parts[0].select(*cols)
    for p in parts[1:]:
        rows = rows.unionByName(p.select(*cols))
    return _finish(rows, DAILY_LEVELS, COHORT_DIMS)
