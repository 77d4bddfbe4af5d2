"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits; texts that share most of their shingles differ in few of them. The distinct
fingerprints are laid out in tiles of equal population count (number of set bits). As every differing bit changes
the population count by one, two tiles whose counts differ by more than the radius hold no link and are never
compared. All other pairs of tiles are compared in full with numpy's exclusive-or and bit counts. A pair of tiles
returns no more links than it has fingerprints: enough to connect what belongs together, however large a group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.llm.components import connected_components, materialise
from stackrank.llm.files import new_shared_folder
from stackrank.llm.pieces import small_batches

SEED = 42
#: The fingerprints are split into about this many tiles, of the sizes below; a tile has 16 bytes for each of them.
TILES = 256
TILE_SIZES = (1024, 2**20)
#: Fingerprints of either tile in one numpy step (2 MB of exclusive-ors).
STEP = (64, 4096)


def text_fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """64-bit fingerprints of texts, with A-Z in lower case; a text without words has fingerprint zero.

    A bit is set if it is set in more than half of the hashes of the text's shingles, repeats included. A text of
    fewer words than a shingle is one shingle.
    """
    hashes: list[int] = []
    counts = []
    for text in texts:
        words = (text or "").encode().lower().split()  # bytes split at the six ASCII whitespace characters only
        line = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends + 1])[: max(1, len(words) - shingle_words + 1)].tolist()
        ends = ends[shingle_words - 1 :].tolist() or [len(line)]
        own = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)] if words else []
        counts.append(len(own))
        hashes += own
    out = np.zeros(len(texts), np.uint64)
    totals = np.array(counts)
    full = np.flatnonzero(totals)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        starts = (np.cumsum(totals) - totals)[full]
        set_bits = np.add.reduceat(bits, starts, axis=0, dtype=np.int32) * 2 > totals[full][:, None]
        out[full] = np.packbits(set_bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprint_documents(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint) of every row of `docs`; the fingerprint's 64 bits are stored as a signed long."""

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = text_fingerprints(batch.column("text").to_pylist(), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints)], ["id", "fingerprint"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(fingerprint, "id long, fingerprint long")


def _join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Puts i and j of every pair into one group; `root` names the smallest member of each one's group."""
    while (apart := root[i] != root[j]).any():
        i, j = i[apart], j[apart]
        a, b = root[i], root[j]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def link_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in left + right that connect all fingerprints at most `radius` bits apart, as (place, place) links.

    Compares every fingerprint of `left` with every one of `right`; links within a tile come from comparing it with itself.
    """
    root = np.arange(len(left) + len(right))
    for a in range(0, len(left), STEP[0]):
        for b in range(0, len(right), STEP[1]):
            near = np.bitwise_count(left[a : a + STEP[0], None] ^ right[None, b : b + STEP[1]]) <= radius
            if near.any():
                i, j = np.nonzero(near)
                _join_groups(root, i + a, j + b + len(left))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) that connect all rows (id, fingerprint) at most `radius` bits apart, for distinct fingerprints."""
    prints = prints.withColumn("ones", F.bit_count("fingerprint"))
    sizes = {row.ones: row.n for row in prints.groupBy("ones").agg(F.count("*").alias("n")).collect()}  # 65 rows at most
    size = min(max(sum(sizes.values()) // TILES, TILE_SIZES[0]), TILE_SIZES[1])
    if not sizes:
        return prints.select(F.col("id").alias("u"), F.col("id").alias("v"))
    parts = F.create_map(*[F.lit(x) for ones, n in sizes.items() for x in (ones, -(-n // size))])
    tiles = materialise(
        prints.groupBy("ones", F.pmod(F.xxhash64("fingerprint"), parts[F.col("ones")]).cast("int").alias("part"))
        .agg(F.collect_list(F.struct("id", "fingerprint")).alias("rows"))
        .select("ones", "part", F.col("rows.id").alias("ids"), F.col("rows.fingerprint").alias("prints"))
    )
    # Each tile meets itself, the later ones of its own population count, and those of up to `radius` more ones.
    left = tiles.select(F.col("ids").alias("left_ids"), F.col("prints").alias("left_prints"), "ones", F.col("part").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(radius))).alias("more"))
    left = left.withColumn("ones", F.col("ones") + F.col("more"))
    left = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.try_element_at(parts, F.col("ones")).cast("int") - 1)))
    left = left.filter("more > 0 or part >= own").drop("own", "more")
    pairs = left.join(tiles, ["ones", "part"]).select("left_ids", "left_prints", "ids", "prints")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            left_ids, left_prints, ids, others = (column.flatten().to_numpy() for column in batch.columns)
            u, v = link_tiles(left_prints.view(np.uint64), others.view(np.uint64), radius)
            both = np.concatenate([left_ids, ids])
            u, v = both[u], both[v]
            apart = u != v  # in a tile compared with itself, every fingerprint also meets itself
            yield pa.RecordBatch.from_arrays([pa.array(u[apart]), pa.array(v[apart])], ["u", "v"])

    return pairs.mapInArrow(compare, "u long, v long")


def group_near_duplicates(docs: DataFrame, shingle_words: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, fingerprint, component) of every row of `docs`: the component is the smallest id reachable over links.

    Two documents link if their fingerprints differ in at most `radius` bits. Null, empty and blank texts all
    have fingerprint zero. Rows that repeat an id are one document. A row without an id gets the component of equal
    fingerprints, or null if none of them has an id. An empty table gives no rows.
    """
    prints = materialise(fingerprint_documents(docs, shingle_words, key, text))
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("id")).filter("id is not null"))
    groups = connected_components(link_fingerprints(distinct, radius))
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(named, "fingerprint", "left").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row of each group only: that of the smallest id, where rows without an id come last.

    Rows are told apart by numbers of their own, so ids may repeat or be missing.
    """
    folder = new_shared_folder(docs.sparkSession, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    groups = group_near_duplicates(rows.select("row", F.col("doc")[text].alias("text")), shingle_words, radius, "row", "text").select(F.col("id").alias("row"), "component")
    ids = rows.select("row", F.col("doc")[key].alias("id"))
    first = groups.join(ids, "row").groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select("doc.*")
