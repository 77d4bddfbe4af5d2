"""Near-duplicate documents by MinHash: groups of documents whose sets of word shingles overlap enough.

1. Every text becomes the set of its word shingles, as 64-bit hashes. Texts with equal sets are one node from here on.
2. A signature holds the least value of the set under each of many universal hash functions. Two sets agree in one
   place of it with a probability equal to their similarity. Sets that agree in a whole band of places share a bucket.
3. Each bucket's sets are checked against its first one: on the signatures, and, if they agree often enough, on the
   whole sets.
4. A set that misses its bucket's first one can still be linked to another. Where that happens, a bucket's sets are compared
   with each other, in tiles of bounded size. A pair of tiles returns only as many links as connect what belongs together.
5. Connected components join what is linked, by alternating large-star and small-star steps.

Two sets of similarity 0.8 share no bucket with a probability of 2 in 10 million; any pair in a bucket is decided exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.llm.components import connected_components, materialise
from stackrank.llm.pieces import small_batches

BANDS, BAND_MINIMA = 40, 5
#: Share of equal minima below the wanted similarity at which a pair is still checked: over four standard deviations.
SLACK = 0.12
#: Elements of a text whose hashes are computed at once, so that they stay in the processor's cache.
STEP = 2**15
#: Elements of all sets in a tile, and bytes of one numpy step of their comparison.
TILE_ELEMENTS, STEP_BYTES = 2**17, 2**25
#: Sets whose texts are looked up by a broadcast of their ids (about 24 bytes each).
BROADCAST_ROWS = 2_000_000
_FACTOR = 0x9E3779B97F4A7C15


def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    """Factors and summands of the universal hash functions x -> (factor * x + summand) mod 2^64 >> 32."""
    draw = np.random.default_rng(2).integers(0, 2**63, (2, BANDS * BAND_MINIMA), np.uint64)
    return draw[0] * np.uint64(2) + np.uint64(1), draw[1]


def shingle_set(text: str | None, shingle_words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles, with A-Z in lower case.

    Words end at the six ASCII whitespace characters. A text of fewer words than a shingle has one, and a text without words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for place in range(width):
        shingles = shingles * np.uint64(_FACTOR) + hashes[place : place + len(shingles)]
    return np.unique(shingles)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, 16 bits of its least value under every hash function."""
    factors, summands = hash_functions()
    out = np.empty((len(sets), len(factors)), np.uint32)
    lengths = np.array([len(s) for s in sets])
    bounds = np.searchsorted(np.cumsum(lengths), np.arange(0, lengths.sum(), STEP), "right")
    for first, last in zip(bounds, [*bounds[1:], len(sets)]):
        if first == last:
            continue
        values, starts = np.concatenate(sets[first:last]), np.cumsum(lengths[first:last]) - lengths[first:last]
        for i, (factor, summand) in enumerate(zip(factors, summands)):
            out[first:last, i] = np.minimum.reduceat((values * factor + summand) >> np.uint64(32), starts)
    return out.astype(np.uint16)


def describe_texts(docs: DataFrame, shingle_words: int, key: str, text: str) -> DataFrame:
    """(id, text_key, size, digest, signature) of every row of `docs`; digest and signature stand for the whole set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(t, shingle_words) for t in batch.column("text").to_pylist()]
            full = [s for s in sets if len(s)]
            rows = iter(signatures(full)) if full else iter(())
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["id", "text_key", "size", "digest", "signature"])

    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(describe, "id long, text_key long, size long, digest binary, signature binary")


def agreeing_pairs(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs (u, v) whose signatures are equal in at least a share `least` of their places."""
    signed = sets.select("node", "signature")
    both = pairs.join(signed.toDF("v", "second"), "v").join(signed.toDF("u", "first"), "u").select("u", "v", "first", "second")

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("first", "second"))
            yield batch.select(["u", "v"]).filter(pa.array((first == second).mean(axis=1) >= least))

    return both.mapInArrow(agree, "u long, v long")


def link_sets(elements: np.ndarray, lengths: np.ndarray, percent: int) -> np.ndarray:
    """For sets that follow each other in `elements`, the place of the first set that each one is connected with.

    Two sets are linked if their intersection has at least `percent` hundredths of their union's elements.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    _, element, times = np.unique(elements, return_inverse=True, return_counts=True)
    common = times > 1
    number, shared = np.cumsum(common) - 1, common[element]
    bits = np.zeros((len(lengths), -(-max(common.sum(), 1) // 64) * 8), np.uint8)
    column = number[element[shared]]
    np.bitwise_or.at(bits, (owner[shared], column // 8), np.uint8(1) << (column % 8).astype(np.uint8))
    bits = bits.view(np.uint64)
    near = np.empty((len(lengths), len(lengths)), bool)
    step = max(1, STEP_BYTES // bits.nbytes)
    for a in range(0, len(lengths), step):
        both = np.bitwise_count(bits[a : a + step, None] & bits[None]).sum(axis=2, dtype=np.int64)
        near[a : a + step] = 100 * both >= percent * (lengths[a : a + step, None] + lengths[None] - both)
    np.fill_diagonal(near, True)
    root = np.arange(len(lengths))
    while ((least := np.where(near, root[None], len(lengths)).min(axis=1)) != root).any():
        root = least
    return root


def _link_tiles(tiles: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) that connect the sets of each cell, from its tiles (cell, leading, part, nodes, sets).

    Sets of tiles marked as leading are connected with each other already.
    """
    left = tiles.select("cell", *[F.col(c).alias(f"{c}_1") for c in ("leading", "part", "nodes", "sets")])
    later = F.struct("leading_1", "part_1") <= F.struct("leading", "part")
    pairs = left.join(tiles, "cell").filter(later & ~(F.col("leading") & F.col("leading_1")))
    same = (F.col("leading") == F.col("leading_1")) & (F.col("part") == F.col("part_1"))
    empty = lambda column: F.when(~same, F.col(column))  # a tile that meets itself needs to come once only

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            nodes, sets = ([x for column in (c, f"{c}_1") if (x := batch.column(column)[0]).is_valid] for c in ("nodes", "sets"))
            names = np.concatenate([x.values.to_numpy() for x in nodes])
            lists = [x.values for x in sets]
            lengths = np.concatenate([x.value_lengths().to_numpy() for x in lists])
            root = link_sets(np.concatenate([x.flatten().to_numpy() for x in lists]), lengths, percent)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[root[linked]])], ["u", "v"])

    return pairs.select("nodes", "sets", empty("nodes_1").alias("nodes_1"), empty("sets_1").alias("sets_1")).mapInArrow(link, "u long, v long")


def _tiled(nodes: DataFrame) -> DataFrame:
    """(cell, node, leading, part, moved) for (cell, node, size, leading): the tile of each set, and the elements that the cell's comparison moves."""
    tiles = lambda leading: F.ceil(F.sum(F.when(F.col("leading") == leading, F.col("size")).otherwise(0)) / TILE_ELEMENTS)
    cells = nodes.groupBy("cell").agg(tiles(True).alias("first"), tiles(False).alias("others"), (tiles(False) * F.sum("size")).alias("moved"))
    part = F.pmod(F.xxhash64("node"), F.when(F.col("leading"), F.col("first")).otherwise(F.col("others")))
    return nodes.join(cells, "cell").select("cell", "node", "leading", part.alias("part"), "moved")


def _cells(shared: DataFrame, links: DataFrame) -> DataFrame:
    """(cell, node, leading, part): sets to compare with each other, as some of a bucket's sets are not linked with its first one.

    Buckets of near copies overlap in most of their sets, so connected buckets are one cell, unless comparing each bucket alone moves less
    data. The leading sets of a cell are linked with one and the same set, and need no comparison with each other.
    """
    linked = links.select(F.col("u").alias("head"), F.col("v").alias("node"), F.lit(True).alias("linked"))
    members = shared.filter("n > 2").join(linked, ["head", "node"], "left").withColumn("linked", F.col("linked").isNotNull() | (F.col("head") == F.col("node")))
    closed = members.groupBy("bucket").agg(F.min("linked").alias("closed")).filter("not closed")
    members = materialise(members.join(closed, "bucket").select("bucket", "head", "node", "size", "linked"))
    wide = materialise(connected_components(members.select(F.col("head").alias("u"), F.col("node").alias("v"))).select("node", F.col("component").alias("cell")))

    nodes = wide.join(members.select("node", "size").distinct(), "node")
    stars = links.select(F.col("u").alias("main"), F.col("v").alias("node")).join(nodes, "node")
    largest = stars.groupBy("cell", "main").agg(F.sum("size").alias("size")).groupBy("cell").agg(F.max(F.struct("size", "main")).alias("largest")).select("cell", "largest.main")
    leading = stars.join(largest, ["cell", "main"]).select("node", F.lit(True).alias("leading"))
    cells = materialise(_tiled(nodes.join(leading, "node", "left").withColumn("leading", F.col("leading").isNotNull())))
    buckets = members.select(F.col("bucket").alias("cell"), "node", "size", F.col("linked").alias("leading"))
    buckets = materialise(_tiled(buckets))

    cell_of = members.filter("head = node").select(F.col("bucket"), "node").join(wide, "node").select("bucket", F.col("cell").alias("wide"))
    alone = buckets.groupBy(F.col("cell").alias("bucket")).agg(F.max("moved").alias("moved")).join(cell_of, "bucket").groupBy("wide").agg(F.sum("moved").alias("alone"))
    apart = cells.groupBy(F.col("cell").alias("wide")).agg(F.max("moved").alias("moved")).join(alone, "wide").filter("alone < moved").select("wide")
    split = cell_of.join(apart, "wide").select(F.col("bucket").alias("cell"))
    kept = cells.join(apart.withColumnRenamed("wide", "cell"), "cell", "left_anti")
    return kept.union(buckets.join(split, "cell").select(kept.columns)).drop("moved")


def _sets_of(docs: DataFrame, wanted: DataFrame, shingle_words: int, key: str, text: str) -> DataFrame:
    """(node, set) of the wanted (node, id, text_key), from the texts of `docs`."""
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"), F.col(f"`{text}`").alias("text")).alias("rows")
    wanted = (F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted).alias("wanted")
    found = rows.join(wanted, F.expr("rows.text_key = wanted.text_key and rows.id <=> wanted.id")).select("node", "text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(t, shingle_words).view(np.int64) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "set"])

    return found.mapInArrow(collect, "node long, set array<long>").dropDuplicates(["node"])


def link_similar_sets(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int, key: str, text: str) -> DataFrame:
    """(node, component) of all distinct sets that are linked with another one; see the steps above."""
    width = 2 * BAND_MINIMA
    band = lambda i: F.xxhash64(i, F.substring("signature", i * width + 1, F.lit(width)))
    places = sets.select("node", "size", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    heads = places.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("n")).filter("n > 1")
    shared = materialise(places.join(heads, "bucket"))
    wanted = materialise(sets.select("node", "id", "text_key").join(shared.select("node").distinct(), "node"))
    elements = materialise(_sets_of(docs, wanted, shingle_words, key, text))

    pairs = shared.filter("node <> head").select(F.col("head").alias("u"), F.col("node").alias("v")).distinct()
    likely = materialise(agreeing_pairs(pairs, sets, percent / 100 - SLACK))
    whole = likely.join(elements.toDF("v", "second"), "v").join(elements.toDF("u", "first"), "u")
    both, total = F.size(F.array_intersect("first", "second")), F.size("first") + F.size("second")
    links = materialise(whole.filter(100 * both >= percent * (total - both)).select("u", "v"))

    tiles = (
        _cells(shared, links).join(elements, "node").groupBy("cell", "leading", "part").agg(F.collect_list(F.struct("node", "set")).alias("rows"))
        .select("cell", "leading", "part", F.col("rows.node").alias("nodes"), F.col("rows.set").alias("sets"))
    )
    return connected_components(links.union(_link_tiles(materialise(tiles), percent)))


def group_near_duplicates(docs: DataFrame, shingle_words: int = 2, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, component) of every row of `docs`: `size` counts its distinct shingles, `component` is the smallest id reachable.

    Null, empty and blank texts have no shingles and stay alone. Rows that repeat an id or a text each keep their row. Rows without
    an id connect others, and get a null component if no row of their group has an id. An empty table gives no rows.
    """
    texts = materialise(describe_texts(docs, shingle_words, key, text))
    sets = texts.filter("size > 0").groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key", "size", "signature")).alias("one"))
    sets = materialise(sets.select(F.monotonically_increasing_id().alias("node"), "digest", "one.id", "one.text_key", "one.size", "one.signature"))
    groups = materialise(link_similar_sets(docs, sets, shingle_words, percent, key, text))
    grouped = sets.select("digest", "id", "node").join(groups, "node").select("digest", "id", "component")
    names = grouped.groupBy("component").agg(F.min("id").alias("name"))
    named = sets.select("digest", F.col("id").alias("first")).join(grouped.join(names, "component").select("digest", "name"), "digest", "left")
    named = named.select("digest", F.coalesce("name", "first").alias("name"))
    return texts.join(named, "digest", "left").select("id", "size", F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("id")).alias("component"))
