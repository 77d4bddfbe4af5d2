"""The cohort hierarchy: levels, one-pass per-level roll-ups, and most-specific lookup.

A hierarchy is a priority list of dimension tuples indexed by ``config_level``.
Levels are not a chain (a domain level outranks a device level without
containing it), so roll-ups use ``GROUPING SETS`` and identify each level by
``grouping_id()``, never by the values in the row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COHORT_DIMS = ("geo_continent", "country_code", "domain", "device_category", "rtt_category")

# Daily hierarchy, from global (0) to the most specific cohort (7).
DAILY_LEVELS: dict[int, tuple[str, ...]] = {
    0: (),
    1: ("geo_continent",),
    2: ("geo_continent", "country_code"),
    3: ("geo_continent", "country_code", "device_category"),
    4: ("geo_continent", "country_code", "device_category", "rtt_category"),
    5: ("geo_continent", "country_code", "domain"),
    6: ("geo_continent", "country_code", "domain", "device_category"),
    7: ("geo_continent", "country_code", "domain", "device_category", "rtt_category"),
}

# Dimensions with a handful of values below any country or date; lookups gather their table rows per remaining key.
NESTED_DIMS = ("geo_continent", "device_category", "rtt_category")

# Dimensions whose values, and so the tables keyed by them, grow with the events.
OPEN_DIMS = ("domain",)

# Bidders never considered for a configuration.
EXCLUDED_BIDDERS = ("amazon", "preGAMAuction", "seedtag", "justpremium", "sonobi")


def with_continent(df: DataFrame, continents: DataFrame, how: str = "left") -> DataFrame:
    """Adds ``geo_continent`` (and ``geo_country``) by exact country code."""
    return df.join(continents, df["country_code"] == continents["geo_country"], how)


def eligible_facts(facts: DataFrame, excluded: Sequence[str] = EXCLUDED_BIDDERS, status: str = "client") -> DataFrame:
    return facts.where(
        (F.col("status") == status) & F.col("bidder").isNotNull() & ~F.col("bidder").isin(list(excluded))
    )


def level_of(gid: Column, levels: Mapping[int, Sequence[str]], dims: Sequence[str]) -> Column:
    """Maps ``grouping_id()`` (keys first, then ``dims``) to the level whose dimension set produced it."""
    expr = None
    n = len(dims)
    for level, level_dims in levels.items():
        bits = sum(1 << (n - 1 - i) for i, d in enumerate(dims) if d not in level_dims)
        cond = gid == F.lit(bits)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.cast("int")


def nonempty_dims(levels: Mapping[int, Sequence[str]], level_col: str = "config_level") -> Column:
    """True where every dimension of the row's level is non-NULL and non-empty."""
    cond = None
    for level, level_dims in levels.items():
        c = F.col(level_col) == F.lit(level)
        for d in level_dims:
            c = c & F.col(d).isNotNull() & (F.length(F.col(d)) > 0)
        cond = c if cond is None else cond | c
    return cond


def rollup_levels(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[int, Sequence[str]],
    dims: Sequence[str],
    aggs: Sequence[Column],
) -> DataFrame:
    """One scan, one shuffle: aggregates per ``keys`` plus each level's dimensions.

    Dimensions outside a row's level are NULL; ``config_level`` names the level.
    """
    sets = [[*keys, *levels[level]] for level in levels]
    grouped = df.groupingSets(sets, *keys, *dims).agg(*aggs, F.grouping_id().alias("_gid"))
    return grouped.withColumn("config_level", level_of(F.col("_gid"), levels, dims)).drop("_gid")


def level_moments(
    facts: DataFrame,
    continents: DataFrame,
    levels: Mapping[int, Sequence[str]] = DAILY_LEVELS,
    excluded: Sequence[str] = EXCLUDED_BIDDERS,
) -> DataFrame:
    """Sessions, revenue and squared revenue per level, date, bidder and cohort.

    Facts with a NULL or empty dimension of a level are left out of that level
    only; filtering the grouped rows is equivalent because such a fact lands in
    a group whose key carries that NULL or empty value.
    """
    rows = with_continent(eligible_facts(facts, excluded), continents).select(
        "date", "bidder", *COHORT_DIMS, "session_count", "revenue", "revenue_sq"
    )
    grouped = rollup_levels(
        rows,
        ["date", "bidder"],
        levels,
        COHORT_DIMS,
        [
            F.sum("session_count").alias("session_count"),
            F.sum("revenue").alias("revenue"),
            F.sum("revenue_sq").alias("revenue_sq"),
        ],
    )
    return grouped.where(nonempty_dims(levels)).select(
        "config_level", "date", "bidder", *COHORT_DIMS, "session_count", "revenue", "revenue_sq"
    )


def level_win_rates(
    facts: DataFrame,
    continents: DataFrame,
    levels: Mapping[int, Sequence[str]] = DAILY_LEVELS,
    excluded: Sequence[str] = EXCLUDED_BIDDERS,
) -> DataFrame:
    """Share of sessions each eligible bidder wins, and its revenue per win, per level, date and cohort.

    rps / 1000 = win_rate x revenue_per_win, so the two columns separate a
    bidder's win-rate effect from its price effect.
    """
    rows = with_continent(eligible_facts(facts, excluded), continents).select(
        "date", "bidder", *COHORT_DIMS, "session_count", "revenue", "wins"
    )
    grouped = rollup_levels(
        rows, ["date", "bidder"], levels, COHORT_DIMS,
        [F.sum("session_count").alias("session_count"), F.sum("wins").alias("wins"), F.sum("revenue").alias("revenue")],
    ).where(nonempty_dims(levels))
    return grouped.select(
        "config_level", "date", "bidder", *COHORT_DIMS, "session_count", "wins",
        F.try_divide(F.col("wins").cast("double"), F.col("session_count").cast("double")).alias("win_rate"),
        F.try_divide(F.col("revenue"), F.col("wins").cast("double")).alias("revenue_per_win"),
    )


def fallback_lookup(
    rows: DataFrame,
    table: DataFrame,
    steps: Sequence[tuple[Sequence[int], Sequence[tuple[str, str]]]],
    payload: Sequence[str],
    level_col: str = "config_level",
    out_level: str = "config_level",
    few_rows: bool = False,
) -> DataFrame:
    """Attach the payload of the first step (most specific first) with a matching table row.

    ``steps`` lists (levels, [(row column, table column), ...]) in priority
    order; each step has at most one table row for a key.  NULL keys never match
    and rows without any match stay with NULL payload.

    Steps that differ only in ``NESTED_DIMS`` share one join: the table's rows
    are first gathered per remaining key, and each row then picks its best match
    from the short list that it meets.  The daily hierarchy needs three joins --
    by country and domain, by country, and by date alone -- for its eight levels.

    Entries by ``OPEN_DIMS`` are never broadcast: small files say little about the
    size of such a table in memory.  ``few_rows`` promises a table whose size has a
    fixed bound; all of its entries are broadcast, and the rows stay where they are.
    """
    groups: dict[tuple[tuple[str, str], ...], list[int]] = {}
    for i, (_, pairs) in enumerate(steps):
        groups.setdefault(tuple(p for p in pairs if p[0] not in NESTED_DIMS), []).append(i)
    out = rows
    for g, (keys, members) in enumerate(groups.items()):
        inner = {i: dict(p for p in steps[i][1] if p[0] in NESTED_DIMS) for i in members}
        dims = [d for d in NESTED_DIMS if any(d in inner[i] for i in members)]
        found = [
            F.when(F.col(level_col).isin(list(steps[i][0])), F.struct(
                F.lit(i).alias("step"),
                *[(F.col(inner[i][d]) if d in inner[i] else F.lit(None)).cast("string").alias(f"_{d}") for d in dims],
                F.col(level_col).alias("lvl"), *[F.col(p) for p in payload],
            ))
            for i in members
        ]
        entries = table.select(*[F.col(t).alias(f"_k{j}") for j, (_, t) in enumerate(keys)], F.coalesce(*found).alias("_e"))
        right = entries.where(F.col("_e").isNotNull()).groupBy(*[f"_k{j}" for j in range(len(keys))]).agg(
            F.collect_list("_e").alias("_entries"))
        if few_rows:
            right = F.broadcast(right)
        elif any(r in OPEN_DIMS for r, _ in keys):
            right = right.hint("merge")

        def matches(entry: Column) -> Column:
            cond = F.lit(True)
            for d in dims:
                free = [i for i in members if d not in inner[i]]
                same = entry[f"_{d}"] == F.col(d)
                cond = cond & ((entry["step"].isin(free) | same) if free else same)
            return cond

        on = reduce(and_, [F.col(r) == F.col(f"_k{j}") for j, (r, _) in enumerate(keys)]) if keys else F.lit(True)
        best = F.array_min(F.filter("_entries", matches))
        hit = F.struct(best["step"].alias("step"), best["lvl"].alias("lvl"), *[best[p].alias(p) for p in payload])
        out = out.join(right, on, "left").withColumn(f"_hit{g}", F.when(best.isNotNull(), hit)).drop(
            "_entries", *[f"_k{j}" for j in range(len(keys))])
    hits = [F.col(f"_hit{g}") for g in range(len(groups))]
    return out.withColumn("_hit", F.least(*hits) if len(hits) > 1 else hits[0]).select(
        *rows.columns, F.col("_hit.lvl").alias(out_level), *[F.col(f"_hit.{p}").alias(p) for p in payload]
    )


def level_steps(
    levels: Mapping[int, Sequence[str]],
    order: Sequence[int],
    date_pair: tuple[str, str],
) -> list[tuple[list[int], list[tuple[str, str]]]]:
    """Lookup steps that match a level on the date pair and the level's own dimensions."""
    return [([lvl], [date_pair, *[(d, d) for d in levels[lvl]]]) for lvl in order]
