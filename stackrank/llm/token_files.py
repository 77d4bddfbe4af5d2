"""Files of token ids in document order, compressed with one canonical Huffman code for the whole corpus.

A file holds consecutive documents in ascending order. It has a header (a line of JSON and the lengths of all codes),
blocks that can be decoded on their own, and an index of documents and blocks at the end:

    header: 8 bytes of its length, JSON {"ids", "codes"}, zlib-compressed code lengths, one byte for each id
    block: Huffman bits of up to BLOCK ids; documents go on from block to block
    index: numpy arrays, one after another, and 8 bytes with its place
"""

from __future__ import annotations

import io
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackrank.llm.components import materialise
from stackrank.llm.files import new_file, open_file
from stackrank.llm.huffman import STRETCH, Code, code_lengths
from stackrank.llm.pieces import library_memo, small_batches, sums_before

BLOCK = 2**20
ENDING = ".ids"
_INDEX = ("doc_ids", "doc_tokens", "block_places", "block_ids", "checkpoints")


class TokenFile:
    """Writes one file: documents one batch after another, then `close`."""

    def __init__(self, out, lengths: np.ndarray):
        self._out, self._code, self._place = out, Code(lengths), 0
        self._waiting: list[np.ndarray] = []
        self._index: dict[str, list] = {name: [] for name in _INDEX}
        codes = zlib.compress(lengths.tobytes())
        head = json.dumps({"ids": len(lengths), "codes": len(codes)}).encode()
        self._put(len(head).to_bytes(8, "little") + head + codes)

    def _put(self, data: bytes) -> None:
        self._out.write(data)
        self._place += len(data)

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> None:
        self._index["doc_ids"].append(doc_ids)
        self._index["doc_tokens"].append(counts)
        self._waiting.append(ids)
        if sum(map(len, self._waiting)) >= BLOCK:
            self._write_blocks(last=False)

    def _write_blocks(self, last: bool) -> None:
        ids = np.concatenate([np.empty(0, np.int64), *self._waiting])
        end = len(ids) if last else len(ids) // BLOCK * BLOCK
        for start in range(0, end, BLOCK):
            block = ids[start : min(start + BLOCK, end)]
            data, checkpoints = self._code.encode(block)
            for name, value in (("block_places", [self._place]), ("block_ids", [len(block)]), ("checkpoints", checkpoints)):
                self._index[name].append(np.array(value))
            self._put(data)
        self._waiting = [ids[end:]]

    def close(self) -> None:
        self._write_blocks(last=True)
        place, index = self._place, io.BytesIO()
        self._index["block_places"].append(np.array([place]))
        for name in _INDEX:
            np.save(index, np.concatenate([np.empty(0, np.int64), *self._index[name]]).astype(np.int64 if name != "checkpoints" else np.uint32))
        self._put(zlib.compress(index.getvalue(), 1) + place.to_bytes(8, "little"))


def read_token_file(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of a file as (doc_ids, counts, ids), a block's worth at a time."""
    with open_file(path) as file:
        size = file.size()
        place = int.from_bytes(file.read_at(8, size - 8), "little")
        index = io.BytesIO(zlib.decompress(file.read_at(size - 8 - place, place)))
        doc_ids, doc_tokens, places, counts, checkpoints = (np.load(index) for _ in _INDEX)
        head_size = int.from_bytes(file.read_at(8, 0), "little")
        head = json.loads(file.read_at(head_size, 8))
        code = Code(np.frombuffer(zlib.decompress(file.read_at(head["codes"], 8 + head_size)), np.uint8))
        ends = np.cumsum(doc_tokens)
        done, read, waiting, mark = 0, 0, np.empty(0, np.int64), 0
        for block, count in enumerate(counts.tolist()):
            stretches = -(-count // STRETCH)
            data = file.read_at(int(places[block + 1] - places[block]), int(places[block]))
            waiting = np.concatenate([waiting, code.decode(data, checkpoints[mark : mark + stretches], count)])
            mark += stretches
            read += count
            whole = int(np.searchsorted(ends, read, side="right"))
            if whole > done:
                taken = int(doc_tokens[done:whole].sum())
                yield doc_ids[done:whole], doc_tokens[done:whole], waiting[:taken]
                done, waiting = whole, waiting[taken:]


#: A row holds a run of documents: their ids, token counts and all token ids, compressed.
_RUN = "doc_ids array<long>, counts array<long>, ids binary"


def _pressed(ids: np.ndarray) -> bytes:
    """Ids as four planes of bytes; the upper planes hold few different bytes and take little room."""
    return pa.compress(np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, counts, ids) of every row of `_RUN`."""
    for batch in batches:
        for row in batch.to_pylist():
            counts = np.array(row["counts"], np.int64)
            planes = pa.decompress(row["ids"], 4 * int(counts.sum()), "zstd", asbytes=True)
            ids = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4")[:, 0]
            yield np.array(row["doc_ids"], np.int64), counts, ids.astype(np.int64)


def write_token_files(docs: DataFrame, tokenizer_json: bytes, folder: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encodes whole texts, and writes their ids and `end_id` for each document to a new `folder`.

    Files hold ascending ranges of `key`, which must be a whole number; rows without it are left out, and rows that
    repeat it follow each other. A null text counts as empty. The table of global id counts, which the code is
    made from, has one row for each id of the vocabulary.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    parts = max(rows.rdd.getNumPartitions(), 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = library_memo(tokenizer_json)
        for batch in small_batches(batches):
            values, counts = memo.of_texts(t or "" for t in batch.column("text").to_pylist())
            ends = sums_before(counts)
            ids = np.insert(values, ends[1:], end_id)
            yield pa.RecordBatch.from_pydict({"doc_ids": [batch.column("doc_id").to_pylist()], "counts": [(counts + 1).tolist()], "ids": [_pressed(ids)]})

    encoded = materialise(rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").mapInArrow(encode, _RUN))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for _, _, ids in _runs(batches):
            own = np.bincount(ids, minlength=len(total))
            own[: len(total)] += total
            total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    totals = encoded.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in totals), default=0) + 1, np.int64)
    for row in totals:
        counts[row.id] = row.n
    lengths = code_lengths(counts)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = _runs(batches)
        if (run := next(runs, None)) is None:
            return
        documents, tokens = 0, 0
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}{ENDING}"
        with new_file(path) as out:
            file = TokenFile(out, lengths)
            while run:
                file.add(*run)
                documents, tokens, run = documents + len(run[0]), tokens + len(run[2]), next(runs, None)
            file.close()
        yield pa.RecordBatch.from_pylist([{"path": path, "documents": documents, "tokens": tokens}])

    encoded.mapInArrow(write, "path string, documents long, tokens long").write.mode("overwrite").parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document of a folder: `start` counts the ids of all documents before it."""
    listed = spark.read.parquet(f"{folder}/files.parquet").orderBy("path").select("path", "tokens").collect()
    starts = sums_before(np.array([r.tokens for r in listed], np.int64)).tolist()
    files = spark.createDataFrame([(r.path, start) for r, start in zip(listed, starts)], "path string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for doc_ids, counts, ids in read_token_file(row["path"]):
                    ends = sums_before(counts)
                    data = ids.astype("<u4").tobytes()
                    own = pa.array([data[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(start + ends[:-1]), own], ["doc_id", "start", "ids"])
                    start += int(ends[-1])

    return files.repartition(max(len(listed), 1)).mapInArrow(read, "doc_id long, start long, ids binary")
