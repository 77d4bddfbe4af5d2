"""SentencePiece encoding of giant documents in independent chunks, by a max-plus scan.

In a byte-pair model, a sequence of pieces is the encoding of a text exactly if every two neighbours stay as they are
when only the two are encoded together. So the encoding is the one unbroken path through all pieces that match the text.
A path's weight is the sum of 0 for each allowed pair of neighbours and minus infinity for any other.

A document is cut into chunks at fixed places. The state at a cut is the piece that crosses or ends at it. Each chunk gives
a matrix of weights from the states at its start to those at its end. Matrices combine associatively (max for the sum, plus
for the product), which fixes the state at every cut. Then each chunk traces its own pieces back. Documents of up to
one chunk are encoded whole by the library.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stackrank.llm.components import materialise
from stackrank.llm.pieces import small_batches

#: Characters of a chunk, about 25,000 tokens.
CHUNK = 2**16
#: A piece of the text: first character and the one after its last.
Span = tuple[int, int]


class BytePairModel:
    """What is needed of a model to judge pieces: their scores, and how two of them merge."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = range(self.library.get_piece_size())
        usable = (i for i in pieces if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)))
        self.ids = {self.library.id_to_piece(i): i for i in usable}
        self._scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        #: Beginnings of pieces, and whether each is a piece that its own characters merge to (set when first seen).
        self._begins: dict[str, bool | None] = {piece[:n]: None for piece in self.ids for n in range(2, len(piece) + 1)}
        self.stays = lru_cache(maxsize=1_000_000)(self._stays)
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scored pair of neighbours merges first, the leftmost of equals."""
        parts = list(text)
        while True:
            found = [(-self._scores[pair], i) for i in range(len(parts) - 1) if (pair := parts[i] + parts[i + 1]) in self._scores]
            if not found:
                return parts
            i = min(found)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stays(self, left: str, right: str) -> bool:
        return self.merge(left + right) == [left, right]

    def spans(self, text: str, start: int) -> Iterator[Span]:
        """Pieces that begin at `start`: a single character always, longer ones if the model has them."""
        yield start, start + 1
        for end in range(start + 2, min(start + self.longest, len(text)) + 1):
            piece = text[start:end]
            if piece not in self._begins:
                return
            if (whole := self._begins[piece]) is None:
                whole = self._begins[piece] = piece in self.ids and len(self.merge(piece)) == 1
            if whole:
                yield start, end

    def ids_of(self, piece: str) -> list[int]:
        """A piece's id, or the ids of its bytes if the model lacks it."""
        return [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]


def states_at(model: BytePairModel, text: str, cut: int) -> list[Span]:
    """Pieces of `text` that cross or end at `cut`."""
    return [s for start in range(max(0, cut - model.longest), cut) for s in model.spans(text, start) if s[1] >= cut]


def _paths(model: BytePairModel, text: str, cut: int, sources: list[Span]) -> dict[Span, tuple[int, list[Span]]]:
    """Every piece that is reached from `sources` and begins before `cut`, with the sources as bits and its predecessors."""
    reached: dict[Span, tuple[int, list[Span]]] = {s: (1 << i, []) for i, s in enumerate(sources)}
    ending: dict[int, list[Span]] = {}
    for s in sources:
        ending.setdefault(s[1], []).append(s)
    for start in range(min(ending, default=cut), cut):
        before = ending.pop(start, None)
        for span in model.spans(text, start) if before else ():
            piece = text[start : span[1]]
            good = [b for b in before if b[0] == b[1] or model.stays(text[b[0] : b[1]], piece)]
            if good:
                bits = 0
                for b in good:
                    bits |= reached[b][0]
                reached[span] = bits, good
                ending.setdefault(span[1], []).append(span)
    return reached


def transfer(model: BytePairModel, text: str, start: int, end: int, first: bool) -> list[tuple[Span, Span]]:
    """Entries of weight 0 of the chunk [start, end): (state at its start, state at its end). All others are minus infinity."""
    sources = [(start, start)] if first else states_at(model, text, start)
    reached = _paths(model, text, end, sources)
    return [(s, span) for span, (bits, _) in reached.items() if span[1] >= end for i, s in enumerate(sources) if bits >> i & 1]


def trace(model: BytePairModel, text: str, end: int, source: Span, target: Span) -> list[int]:
    """Ids of the pieces after `source` up to `target`, which begin in the chunk that ends at `end`."""
    reached, path = _paths(model, text, end, [source]), []
    while target != source:
        path.append(text[target[0] : target[1]])
        target = reached[target][1][0]
    return [i for piece in reversed(path) for i in model.ids_of(piece)]


def combine(left: dict[Span, set[Span]], right: dict[Span, set[Span]]) -> dict[Span, set[Span]]:
    """Max-plus product of two matrices, as the states that each state reaches."""
    return {a: out for a, middles in left.items() if (out := set().union(*(right.get(m, ()) for m in middles)))}


def states_of_cuts(matrices: list[dict[Span, set[Span]]], length: int) -> list[Span]:
    """The state at every cut of a document, its begin and end included."""
    prefix = [matrices[0]]
    for matrix in matrices[1:]:
        prefix.append(combine(prefix[-1], matrix))
    start = (0, 0)
    states = [next(s for s in prefix[-1][start] if s[1] == length)]
    for i in range(len(matrices) - 1, 0, -1):
        states.append(next(s for s in prefix[i - 1][start] if states[-1] in matrices[i].get(s, ())))
    return [start, *reversed(states)]


@lru_cache(maxsize=1)
def _model(model: bytes) -> BytePairModel:
    return BytePairModel(model)


_TRACED = "row long, chunk int, chunks int, ids array<int>"
_ENCODED = "row long, id long, digest long, chunk int, chunks int, ids array<int>"
_CHUNK = "row long, id long, digest long, chunk int, origin long, text string, start int, end int, length long"


def _encode_short(texts: DataFrame, model: bytes) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _model(model).library
        for batch in small_batches(batches):
            ids = library.encode(batch.column("text").to_pylist(), num_threads=1)
            columns = [*(batch.column(c) for c in ("row", "id", "digest")), pa.array([0] * len(ids), pa.int32()), pa.array([1] * len(ids), pa.int32()), pa.array(ids, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "digest", "chunk", "chunks", "ids"])

    return texts.mapInArrow(encode, _ENCODED)


def _cut(texts: DataFrame, model: bytes, size: int) -> DataFrame:
    """Chunks with as much text around them as the longest piece needs, places counted from `origin`."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = _model(model)
        for batch in small_batches(batches, 1):
            for row in batch.to_pylist():
                text = judge.library.normalize(row["text"])
                for chunk, start in enumerate(range(0, len(text), size)):
                    end, origin = min(start + size, len(text)), max(0, start - judge.longest)
                    part = text[origin : end + judge.longest]
                    yield pa.RecordBatch.from_pylist([dict(row=row["row"], id=row["id"], digest=row["digest"], chunk=chunk, origin=origin, text=part, start=start - origin, end=end - origin, length=len(text))])

    fields = pa.schema([("row", pa.int64()), ("id", pa.int64()), ("digest", pa.int64()), ("chunk", pa.int32()), ("origin", pa.int64()), ("text", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("length", pa.int64())])
    return texts.mapInArrow(lambda batches: (b.cast(fields) for b in cut(batches)), _CHUNK)


def _matrices(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            entries = transfer(_model(model), row.text, row.start, row.end, row.chunk == 0)
            flat = [[x + row.origin for x in (*a, *b)] for a, b in entries]
            yield pd.DataFrame({"row": [row.row], "chunk": [row.chunk], "length": [row.length], "entries": [flat]})


def _states(document: pd.DataFrame) -> pd.DataFrame:
    """All matrices of one document, a few numbers for each chunk, to the states at its cuts."""
    document = document.sort_values("chunk")
    matrices: list[dict[Span, set[Span]]] = []
    for entries in document.entries:
        matrices.append({})
        for a, b, c, d in entries:
            matrices[-1].setdefault((a, b), set()).add((c, d))
    states = np.array(states_of_cuts(matrices, int(document.length.iloc[0])))
    return document[["row", "chunk"]].assign(chunks=len(document), a=states[:-1, 0], b=states[:-1, 1], c=states[1:, 0], d=states[1:, 1])


def _traced(batches: Iterator[pd.DataFrame], model: bytes) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for r in batch.itertuples():
            source, target = ((x - r.origin, y - r.origin) for x, y in ((r.a, r.b), (r.c, r.d)))
            yield pd.DataFrame({"row": [r.row], "chunk": [r.chunk], "chunks": [r.chunks], "ids": [trace(_model(model), r.text, r.end, source, target)]})


def encode_texts(docs: DataFrame, model: bytes, chunk: int = CHUNK, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, id, digest, chunk, chunks, ids) of all documents: the ids of a document are those of its `chunks` chunks in order.

    They equal the library's ids of the whole text. A null or empty text has one chunk without ids. `row` is a number of
    the document's own, as `id` (the `key` as a whole number) may repeat or be missing; `digest` is xxhash64 of its text.
    Rows are numbered as they are encoded, so the result must be stored before it is read twice.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("id"), F.xxhash64(whole).alias("digest"), whole.alias("text"))
    giant = F.char_length("text") > chunk
    # Even and odd numbers, as giant documents are numbered and stored before the others.
    numbered = lambda rows, odd: rows.withColumn("row", F.col("row") * 2 + odd)
    chunks = materialise(_cut(numbered(rows.filter(giant), 1), model, chunk).repartition("row", "chunk"))
    scanned = chunks.select("row", "chunk", "origin", "text", "start", "end", "length")
    matrices = scanned.mapInPandas(lambda b: _matrices(b, model), "row long, chunk int, length long, entries array<array<long>>")
    states = matrices.groupBy("row").applyInPandas(_states, "row long, chunk int, chunks int, a long, b long, c long, d long")
    traced = scanned.join(states, ["row", "chunk"]).mapInPandas(lambda b: _traced(b, model), _TRACED)
    traced = traced.join(chunks.select("row", "chunk", "id", "digest"), ["row", "chunk"]).select("row", "id", "digest", "chunk", "chunks", "ids")
    return _encode_short(numbered(rows.filter(~giant), 0), model).unionByName(traced)


def decoder(model: bytes) -> Callable[[list[list[int]]], list[str]]:
    """Turns ids back into texts."""
    return lambda ids: _model(model).library.decode(ids)


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """(row, id, digest, n_pieces, text) of every document of `encode_texts`; the chunks of a giant one come together before they are decoded."""
    own = ["row", "id", "digest"]
    giants = encoded.filter("chunks > 1").groupBy(*own).agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("chunks")).select(*own, F.flatten("chunks.ids").alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids = batch.column("ids").to_pylist()
            columns = [*(batch.column(c) for c in own), pa.array(map(len, ids), pa.int64()), pa.array(decoder(model)(ids), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*own, "n_pieces", "text"])

    return encoded.filter("chunks = 1").select(*own, "ids").union(giants).mapInArrow(decode, "row long, id long, digest long, n_pieces long, text string")
