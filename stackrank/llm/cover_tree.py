"""Exact nearest neighbours by inner product, with cover trees over both queries and data.

A node of a tree covers its vectors by a centre and a radius. The score of any query below one node with any vector
below another is at most

    centre . centre + radius * |centre| + radius * |centre| + radius * radius,

so a pair of nodes is skipped if that lies below the worst of the k-th best scores of the node's queries. Vectors come in
blocks of bounded size; each task searches one block for one group of queries, and the best of all blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackrank.llm.components import materialise

LEAF = 128
#: Centres of a node that may cover next to nothing before its other vectors go to leaves as they are.
SCATTERED = 32
#: Vectors of a block and queries of a group, about.
BLOCK, GROUP = 8192, 2048


@dataclass
class Node:
    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def build_tree(vectors: np.ndarray, members: np.ndarray | None = None, centre: int = 0) -> Node:
    """Cover tree of `vectors[members]`: children cover half the radius of their parent, and their centres lie further apart."""
    members = np.arange(len(vectors)) if members is None else members
    distances = np.linalg.norm(vectors[members] - vectors[centre], axis=1)
    node = Node(members, vectors[centre], float(distances.max(initial=0)))
    if len(members) <= LEAF or not node.radius:
        return node
    left, scattered, next_centre = members, [], centre
    while len(left) and len(scattered) < SCATTERED:
        distances = np.linalg.norm(vectors[left] - vectors[next_centre], axis=1)
        near = distances <= node.radius / 2
        if near.sum() > LEAF // 4:
            node.children.append(build_tree(vectors, left[near], next_centre))
        else:
            scattered.append(left[near])
        left, distances = left[~near], distances[~near]
        if len(left):
            next_centre = left[distances.argmax()]
    if len(rest := np.concatenate([*scattered, left])):
        for part in np.array_split(rest, -(-len(rest) // LEAF)):
            middle = vectors[part].mean(axis=0)
            node.children.append(Node(part, middle, float(np.linalg.norm(vectors[part] - middle, axis=1).max())))
    return node


class Best:
    """The k best (score, id) of every query so far: high scores first, then small ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        some = (scores >= self.scores[rows, -1:]).any(axis=1)
        rows, scores = rows[some], scores[some]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        first = np.lexsort((ids, -scores), axis=1)[:, : self.k]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


def search(query_rows: np.ndarray, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, tree: Node, k: int) -> Best:
    """The k best vectors for every query, but for the query's own row."""
    best = Best(len(queries), k)

    def bound(q: Node, x: Node) -> float:
        top = q.centre @ x.centre + q.radius * np.linalg.norm(x.centre) + x.radius * np.linalg.norm(q.centre) + q.radius * x.radius
        return float(top + 1e-9 * abs(top) + 1e-6)  # for rounding

    stack = [(np.inf, build_tree(queries), tree)]
    while stack:
        top, q, x = stack.pop()
        if top < best.scores[q.members, -1].min():
            continue
        if q.children or x.children:
            pairs = [(bound(a, b), a, b) for a in q.children or [q] for b in x.children or [x]]
            stack += sorted(pairs, key=lambda pair: pair[0])  # the most promising pair comes next
        else:
            scores = queries[q.members] @ vectors[x.members].T
            scores[query_rows[q.members, None] == rows[x.members]] = -np.inf
            best.offer(q.members, scores, ids[x.members])
    return best


def _whole(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))


def _valid(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def top_k(data: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest inner products of each query with all other rows of `data`.

    Components count as floor(scale * x), so scores are whole and exact (below 2 ** 53); ties go to the smaller id. Rows
    whose vector is null or empty, or has a null, infinite or undefined component, take no part. Only vectors of
    equal length meet. Queries with fewer than k others get them all. Rows that repeat an id are queries and candidates
    of their own, so `query_id` then comes once per row and rank. An empty table gives no rows.
    """
    rows = data.filter(_valid(F.col(vector)) & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), _whole(F.col(vector), scale).alias("v"), is_query.alias("q"), F.size(vector).alias("size"))
    rows = materialise(rows.withColumn("row", F.monotonically_increasing_id()))
    total, asked = rows.agg(F.count("*"), F.count_if("q")).first()
    blocks, groups = max(1, round(total / BLOCK)), max(1, round(asked / GROUP))

    def dealt(part: DataFrame, number: int, name: str) -> DataFrame:
        packed = part.groupBy("size", F.pmod(F.xxhash64("row"), F.lit(number)).alias(name)).agg(F.collect_list(F.struct("row", "id", "v")).alias("rows"))
        return packed.select("size", name, F.col("rows.row").alias(f"{name}_rows"), F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.v").alias(f"{name}_values"))

    queries = dealt(rows.filter("q"), groups, "group").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    pairs = queries.join(dealt(rows, blocks, "block"), ["size", "block"]).drop("group")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tree = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                size, block = row["size"][0].as_py(), row["block"][0].as_py()
                query_rows, query_ids, queries = (row[f"group_{c}"].flatten().to_numpy() for c in ("rows", "ids", "values"))
                rows, ids, vectors = (row[f"block_{c}"].flatten().to_numpy() for c in ("rows", "ids", "values"))
                queries, vectors = queries.reshape(-1, size), vectors.reshape(-1, size)
                if known != (size, block):
                    known, tree = (size, block), build_tree(vectors)
                best = search(query_rows, queries, rows, ids, vectors, tree, k)
                q, place = np.nonzero(best.scores > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(query_rows[q]), pa.array(query_ids[q]), pa.array(best.ids[q, place]), pa.array(best.scores[q, place].astype(np.int64))], ["query_row", "query_id", "vec_id", "score"])

    found = pairs.mapInArrow(find, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
