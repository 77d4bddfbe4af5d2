"""Token counts by byte-pair merging over ragged numpy arrays.

All pre-tokens of a batch lie in one array of symbols. In each step every pre-token finds the lowest merge
rank among its neighbouring pairs, and all occurrences of that pair merge at once, in every pre-token of the
batch together. A merge can only create pairs of a higher rank than its own, so this gives the same symbols as
merging one pair at a time. The symbols that remain are the tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackrank.llm.pieces import PieceMemo, small_batches, sums_before

#: How byte-level BPE cuts a text into pre-tokens; merges never cross them.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The character by which a byte-level vocabulary writes each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Merge ranks of a byte-level BPE tokenizer file, looked up for arrays of symbol pairs."""

    def __init__(self, tokenizer_json: bytes):
        settings = json.loads(tokenizer_json)
        model, before = settings["model"], settings["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or settings["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer or an added space is supported")
        vocabulary = model["vocab"]
        self._width = max(vocabulary.values()) + 1
        self.byte_symbols = np.array([vocabulary[c] for c in _byte_characters()])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self._width + vocabulary[b] for a, b in pairs])
        self.merged = np.array([vocabulary[a + b] for a, b in pairs])
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]
        self.added = [t["content"] for t in settings["added_tokens"]]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._width + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], _NO_RANK)


def count_symbols(table: MergeTable, tokens: list[bytes]) -> np.ndarray:
    """How many symbols are left of each pre-token after all merges."""
    counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
    owner = np.repeat(np.arange(len(tokens)), counts)
    symbols = table.byte_symbols[np.frombuffer(b"".join(tokens), np.uint8)]
    ranks = np.full(len(symbols), _NO_RANK)  # of the pair that starts at each symbol
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    ranks[inner] = table.ranks(symbols[inner], symbols[inner + 1])
    while len(symbols):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(owner)))
        if (done := lowest == _NO_RANK).any():
            owner, symbols, ranks, lowest = (x[~done] for x in (owner, symbols, ranks, lowest))
        at = np.flatnonzero(ranks == lowest)
        if not len(at):
            break
        # In a run such as "aaaa" the pair occurs at every place; it merges at the first, the third and so on.
        steps = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, steps, 0))
        at = at[(steps - run) % 2 == 0]
        symbols[at] = table.merged[ranks[at]]
        np.subtract.at(counts, owner[at], 1)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        owner, symbols, ranks = owner[keep], symbols[keep], ranks[keep]
        at -= np.arange(len(at))
        changed = np.union1d(at, at[at > 0] - 1)
        ranks[changed] = _NO_RANK
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[owner[changed] == owner[changed + 1]]
        ranks[changed] = table.ranks(symbols[changed], symbols[changed + 1])
    return counts


def piece_counter(tokenizer_json: bytes) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to their token counts, as (counts, ones): one value for each text."""
    table = MergeTable(tokenizer_json)
    added = re.compile("|".join(map(re.escape, sorted(table.added, key=len, reverse=True)))) if table.added else None

    def count(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        tokens: list[bytes] = []
        totals = np.zeros(len(texts), np.int64)
        ends = []
        for i, text in enumerate(texts):
            parts = [text]
            if added and added.search(text):  # a special string is one token, and parts its surroundings
                parts = added.split(text)
                totals[i] = len(parts) - 1
            for part in parts:
                tokens += [t.encode() for t in PRE_TOKENS.findall(part)]
            ends.append(len(tokens))
        sums = sums_before(count_symbols(table, tokens))
        return totals + np.diff(sums[[0, *ends]]), np.ones(len(texts), np.int64)

    return count


@lru_cache(maxsize=1)
def count_memo(tokenizer_json: bytes) -> PieceMemo:
    """The memo of this process; later tasks of the same worker go on with it."""
    return PieceMemo(piece_counter(tokenizer_json))


def count_tokens(docs: DataFrame, tokenizer_json: bytes, text: str = "text") -> DataFrame:
    """Every row of `docs` with n_bytes (UTF-8) and n_tokens of its whole text, in place of columns of these names.

    A null or empty text has no bytes and no tokens. Strings of the tokenizer's special tokens count as one
    token each, as the tokenizers library treats them by default.
    """
    rest = [c for c in docs.columns if c not in ("n_bytes", "n_tokens")]
    rows = docs.select(*[F.col(f"`{c}`") for c in rest], F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = count_memo(tokenizer_json)
        for batch in small_batches(batches):
            values, pieces = memo.of_texts(t or "" for t in batch.column(text).to_pylist())
            totals = np.diff(sums_before(values)[sums_before(pieces)])
            yield batch.set_column(batch.num_columns - 1, "n_tokens", pa.array(totals))

    return rows.mapInArrow(count, rows.schema)
