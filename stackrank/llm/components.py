"""Connected components of a graph given as links, by repeated star contraction."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links that one task handles; few links in many partitions would cost a file for each partition and exchange.
TASK_LINKS = 250_000


def materialise(rows: DataFrame) -> DataFrame:
    """The same rows, written to the checkpoint folder that all executors share, so that nothing is computed twice."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return rows.checkpoint()


def _least_neighbour(links: DataFrame, tasks: int) -> DataFrame:
    """Each link (u, v), with the least node `m` among u and all that u links to."""
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return links.join(least.coalesce(tasks), "u").coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (u, v): the component is its smallest node.

    Every step links the neighbours of a node to the least of them: first those larger than the node, then those
    smaller. The number of steps grows with the logarithm of the longest path. A node with very many links costs
    no more than as many nodes with one link, as only its least neighbour is gathered.
    """
    links = materialise(links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state, tasks = None, math.ceil(links.count() / TASK_LINKS) or 1
    links = links.coalesce(tasks)
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least_neighbour(both, tasks).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct().coalesce(tasks)
        small = _least_neighbour(large, tasks)
        small = small.select("v", "m").union(small.select("u", "m")).filter("v <> m").distinct()
        links = materialise(small.toDF("u", "v").coalesce(tasks))
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return nodes.union(links.select("v", "v")).distinct()
