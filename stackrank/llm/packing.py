"""Packing of tokenised documents into training sequences of fixed capacity.

The documents are encoded first. How they are packed follows from the number of pieces of each length alone, so pieces from
anywhere in the corpus fill up one sequence. A sample with the same mix of lengths is packed, and its sequences are repeated
as often as needed; what is left over is packed in the same way. Packing starts from best fit, longest document first. Then a local search takes the emptiest bins one after another and moves their documents away: one or
two of them go to a fuller bin, in exchange for a shorter document or for none. Each exchange increases the sum of
squared fills, so the search ends, and bins that become empty are saved.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackrank.llm.files import new_shared_folder
from stackrank.llm.pieces import library_memo, small_batches, sums_before

#: Pieces of a sample at most, if sequences have fewer than a quarter as many tokens.
SAMPLE_PIECES = 20_000
PIECES = "piece int, start long, length long, ids binary"
PACKED = f"{PIECES}, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every length, where each goes to the fullest bin that has room, the longest first."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    count = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        if room := room - length:
            by_room[room].append(chosen)
            rooms |= 1 << room
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Bins after the local search. It stops when the bins are as few as the sum of lengths allows, or no exchange helps."""
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    before = None
    while (used := np.count_nonzero(fill)) > least and used != before:
        before = used
        items = np.flatnonzero(fill[bins] < capacity)  # full bins take no part
        # An exchange gives a bin more than it takes; an item of length 0 in each bin stands for a plain move.
        open_bins = np.unique(bins[items])
        size = np.concatenate([lengths[items], np.zeros(len(open_bins), np.int64)])
        owner = np.concatenate([bins[items], open_bins])
        for source in open_bins[np.argsort(fill[open_bins], kind="stable")]:
            while fill[source]:
                own = np.flatnonzero((owner == source) & (size > 0))
                sums = size[own, None] + np.where(np.eye(len(own), dtype=bool), 0, size[own])  # of one item (on the diagonal) or two
                table = np.zeros(capacity + 1, np.int64)
                table[sums[sums <= capacity]] = sums[sums <= capacity]
                given = np.maximum.accumulate(table)[np.minimum(size + capacity - fill[owner], capacity)]
                more = given - size
                gain = np.where((more > 0) & (owner != source) & (fill[owner] > 0), more * (fill[owner] - fill[source] + more), 0)
                best = int(gain.argmax())
                if gain[best] <= 0:
                    break
                i, j = np.argwhere(sums == given[best])[0]
                target = owner[best]
                owner[own[[i, j]]] = target
                if size[best]:
                    owner[best] = source
                fill[target] += more[best]
                fill[source] -= more[best]
        bins[items] = owner[: len(items)]
    return bins


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length; the items of a bin lie side by side from offset 0."""
    bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    before = sums_before(lengths[order])[:-1]
    first = np.diff(bins[order], prepend=-1) != 0
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = before - np.maximum.accumulate(np.where(first, before, 0))
    return bins, offsets


class Sample(NamedTuple):
    """A packed sample that is repeated `times` times; its items are in the order of their lengths."""

    times: int
    first_sequence: int
    #: For each length: pieces that earlier samples take, pieces in this one, and the place of the first of these.
    taken: np.ndarray
    own: np.ndarray
    places: np.ndarray
    bins: np.ndarray
    offsets: np.ndarray


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Sample]:
    """Samples that together pack `counts[n]` pieces of every length n up to `capacity`."""
    plan, taken, sequences = [], np.zeros_like(counts), 0
    while (left := counts - taken).any():
        times = -(-int(left.sum()) // max(SAMPLE_PIECES, 4 * capacity))
        lengths = np.repeat(np.arange(capacity + 1), left // times)
        bins, offsets = pack_lengths(lengths, capacity)
        if times > 1:  # the emptiest sequence would be repeated too; its pieces go to the next sample
            fill = np.bincount(bins, lengths)
            kept = bins != np.where(fill > 0, fill, np.inf).argmin()
            lengths, bins, offsets = lengths[kept], bins[kept], offsets[kept]
        names, bins = np.unique(bins, return_inverse=True)
        own = np.bincount(lengths, minlength=capacity + 1)
        plan.append(Sample(times, sequences, taken, own, sums_before(own)[:-1], bins, offsets))
        taken = taken + own * times
        sequences += len(names) * times
    return plan


def find_places(plan: list[Sample], lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of pieces, each given by its length and its rank among all pieces of that length."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    for s in plan:
        rank = ranks - s.taken[lengths]
        here = np.flatnonzero((rank >= 0) & (rank < s.own[lengths] * s.times))
        item = s.places[lengths[here]] + rank[here] // s.times
        sequences[here] = s.first_sequence + s.bins[item] * s.times + rank[here] % s.times
        offsets[here] = s.offsets[item]
    return sequences, offsets


def _encode_pieces(rows: DataFrame, tokenizer_json: bytes, capacity: int, end_id: int) -> DataFrame:
    """All pieces of (key, text), with the task that made each and its rank among that task's pieces of the same length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, task = library_memo(tokenizer_json), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in small_batches(batches):
            keys, starts, ids, ranks = [], [], [], []
            values, counts = memo.of_texts(t or "" for t in batch.column("text").to_pylist())
            ends = sums_before(counts)
            for k, a, b in zip(batch.column("key").to_pylist(), ends[:-1], ends[1:]):
                own = np.append(values[a:b], end_id).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start : start + capacity]
                    keys.append(k)
                    starts.append(start)
                    ids.append(piece.tobytes())
                    ranks.append(seen[len(piece)])
                    seen[len(piece)] += 1
            lengths = pa.array([len(i) // 4 for i in ids], pa.int64())
            columns = [pa.array(keys, batch.column("key").type), pa.array([s // capacity for s in starts], pa.int32()), pa.array(starts, pa.int64()), lengths]
            columns += [pa.array(ids, pa.binary()), pa.array([task] * len(ids), pa.int32()), pa.array(ranks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "piece", "start", "length", "ids", "task", "rank"])

    return rows.mapInArrow(encode, f"key {rows.schema['key'].dataType.simpleString()}, {PIECES}, task int, rank long")


def pack_documents(docs: DataFrame, tokenizer_json: bytes, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its ids and its place: `key` and the columns of PACKED.

    The ids of a document are those of its whole text and `end_id`; they are stored as little-endian unsigned 32-bit
    numbers. Documents longer than `capacity` are cut into pieces of that length, others stay whole. A null text
    counts as empty, so its document has the end id only. Repeated rows are packed as often as they occur.
    """
    spark, folder = docs.sparkSession, new_shared_folder(docs.sparkSession, "pieces")
    _encode_pieces(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), tokenizer_json, capacity, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # `capacity` rows at most
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sequences, offsets = find_places(plan, lengths.to_numpy(), ranks.to_numpy())
        return pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = pieces.groupBy("task", "length").count().select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(tasks, ["task", "length"]).withColumn("place", place("length", F.col("rank") + F.col("before")))
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "ids", "place.*")
