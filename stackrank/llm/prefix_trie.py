"""The trie of conversations: which openings conversations share, and what sharing them would save.

The trie is built by halving. All turn sequences are cut at half of the trie's height. The cut openings get names, which leaves two smaller
tasks: the trie of the distinct openings, and below each of them the forest of what follows. Both go on in parallel, as rows of one table,
until every row is a single turn, that is, a node. An opening that many conversations share is one row from the first cut below it on.
Totals are then grafted upward over doubling heights: each node's total goes to the node 1, 2, 4, ... levels above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.llm.components import materialise

#: Conversation ids that are joined to one text before they are hashed.
CHUNK_IDS = 4096


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) for rows (conv_id, turn, role, text): turns (role, text) in order, those without a number first.

    Null roles and texts are empty, equal numbers go by role and text, and rows without a conversation are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = conversations.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _name_nodes(paths: DataFrame, height: int) -> DataFrame:
    """Cuts the paths (root, depth, turns, conv, n_convs, ends) at half height until each is one turn, and so one node.

    A path leads from the node (root, depth) along its turns. A node is named by its smallest conversation and its depth. `ends`
    names the conversations that end with the path.
    """
    cut = 1 << (height - 1).bit_length() >> 1
    while cut:
        opening, short = F.slice("turns", 1, cut), F.size("turns") <= cut
        upper = materialise(paths.groupBy("root", "depth", opening.alias("turns")).agg(
            F.min("conv").alias("conv"), F.sum("n_convs").alias("n_convs"), F.max(F.when(short, F.col("ends"))).alias("ends")))
        names = upper.select("root", "depth", F.col("turns").alias("opening"), F.col("conv").alias("name"))
        longer = paths.filter(~short).withColumn("opening", opening).join(names, ["root", "depth", "opening"])
        lower = longer.select(F.col("name").alias("root"), F.col("depth") + cut, F.slice("turns", cut + 1, F.size("turns")), "conv", "n_convs", "ends")
        paths = materialise(upper.select(paths.columns).union(lower))
        cut //= 2
    return paths


def _graft_totals(nodes: DataFrame, height: int) -> DataFrame:
    """`nodes` (conv_id, depth, parent, leaves, saved) with `leaves` and `saved` summed over each node's subtree."""
    nodes, reach = nodes.withColumnRenamed("parent", "above"), 1
    while reach <= height:
        grafts = nodes.filter("above is not null").groupBy(F.col("above").alias("conv_id"), (F.col("depth") - reach).alias("depth"))
        grafts = grafts.agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        higher = nodes.filter(F.col("depth") >= reach).select(F.col("conv_id").alias("above"), (F.col("depth") + reach).alias("depth"), F.col("above").alias("next"))
        joined = nodes.join(grafts, ["conv_id", "depth"], "left").join(higher, ["above", "depth"], "left")
        total = lambda c: (F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c)
        nodes, reach = materialise(joined.select("conv_id", "depth", F.col("next").alias("above"), total("leaves"), total("saved"))), 2 * reach
    return nodes.drop("above")


def _hash_members(members: DataFrame) -> DataFrame:
    """(ends, ends_sha256) for rows (ends, conv_id): a hash of the ascending decimal ids, joined by commas.

    Ids are joined to texts wherever they lie, and only these texts meet, one after the other, so a group may have any size.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids = None, []
        pack = lambda: pa.RecordBatch.from_pydict({"ends": [group], "first": [ids[0]], "ids": [",".join(map(str, ids))]})
        for batch in batches:
            for ends, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (ends != group or len(ids) == CHUNK_IDS):
                    yield pack()
                    ids = []
                group = ends
                ids.append(conv)
        if ids:
            yield pack()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            done = []
            for ends, ids in zip(batch.column("ends").to_pylist(), batch.column("ids").to_pylist()):
                if state and ends == group:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((group, state.hexdigest()))
                group, state = ends, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"ends": pa.array([d[0] for d in done], pa.int64()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"ends": [group], "ends_sha256": [state.hexdigest()]})

    dealt = members.select("ends", "conv_id").repartitionByRange("ends", "conv_id").sortWithinPartitions("ends", "conv_id")
    texts = dealt.mapInArrow(join_ids, "ends long, first long, ids string")
    return texts.repartition("ends").sortWithinPartitions("ends", "first").mapInArrow(digest, "ends long, ends_sha256 string")


def build_trie(conversations: DataFrame) -> DataFrame:
    """One row for every different opening of the conversations (conv_id, turns), the empty one included.

    `conv_id` and `depth` name the node: its smallest conversation and its number of turns. `parent_conv_id` is the name of the node above.
    `n_convs` counts the conversations that begin so, `n_children` the nodes right below, `n_leaves` the nodes without children at or below it.
    `saved_tokens` counts the characters of all turns at or below the node that would not be stored again, if each were stored once.
    `ends_sha256` hashes the ids of the conversations that consist of exactly these turns.
    Conversation ids must be unique, and a conversation must fit in a row. Null turns count as none. An empty table gives no rows.
    """
    names = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(
        F.unhex(F.md5(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))).alias("name"), F.char_length(t["text"]).alias("chars")))
    whole = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), names.alias("turns"))
    whole = materialise(whole.withColumn("content", F.md5(F.array_join(F.transform("turns", lambda t: F.hex(t["name"])), ""))))
    copies = materialise(whole.groupBy("content").agg(F.min(F.struct("conv_id", "turns")).alias("one"), F.count("*").alias("n_convs")).select("content", "one.*", "n_convs"))
    members = whole.select("content", "conv_id").join(copies.select("content", F.col("conv_id").alias("ends")), "content")
    hashes = materialise(_hash_members(members))

    top = copies.agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max(F.size("turns")).alias("height"), F.min(F.when(F.size("turns") == 0, F.col("conv_id"))).alias("ends")).filter("conv_id is not null")
    first = top.first()
    root, height = (first.conv_id, first.height) if first else (None, 0)
    paths = copies.filter(F.size("turns") > 0).select(F.lit(root).cast("long").alias("root"), F.lit(0).alias("depth"), "turns", F.col("conv_id").alias("conv"), "n_convs", F.col("conv_id").alias("ends"))
    below = _name_nodes(paths, height).select(F.col("conv").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("root").alias("parent"), "n_convs", F.col("turns")[0]["chars"].alias("chars"), "ends")
    above = top.select("conv_id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent"), "n_convs", F.lit(0).alias("chars"), "ends")
    nodes = materialise(above.union(below))
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = materialise(nodes.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = nodes.select("conv_id", "depth", "parent", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    return nodes.join(_graft_totals(own, height), ["conv_id", "depth"]).join(hashes, "ends", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
