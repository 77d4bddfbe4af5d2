"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

Texts repeat their words, so most of a tokenizer's work on a corpus is repeated work. A text is cut at every
single space between two other characters. The tokenizers used here never join characters across such a
space, so the ids of a text are the ids of its pieces in a row; the tests compare them with whole texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: A text that has whitespace characters side by side is cut by the slower, exact pattern.
_WHITESPACE_RUN = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Pieces that one worker remembers before it starts anew, which bounds its memory.
REMEMBERED_PIECES = 1_000_000
#: Rows that are encoded at once.
ROWS = 256
#: Pieces that the library encodes in one text, and words that may stand between them.
TOGETHER = 256
MARKS = (" →", " ★", " •", " я")
#: A piece of Latin letters and common signs, with a space before it and no whitespace at its end.
_PLAIN_PIECE = re.compile(r" [!-~\u00a1-\u02ff](?:[\x00-\u02ff]*[!-~\u00a1-\u02ff])?").fullmatch


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    """A tokenizer file's bytes, read where the job is planned; tasks receive them and need no shared folder."""
    with open(path, "rb") as file:
        return file.read()


def split_pieces(text: str) -> list[str]:
    """The pieces of a text. Joined by single spaces they give the text again."""
    return _SINGLE_SPACE.split(text) if _WHITESPACE_RUN.search(text) else text.split(" ")


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every slice (start, length), slice after slice."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def sums_before(values: np.ndarray) -> np.ndarray:
    """Sum of all values before each place, with one more place at the end."""
    return np.concatenate([[0], np.cumsum(values)])


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that long texts don't add up in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


class _Numbers(dict):
    """Numbers pieces in the order in which they are first asked for, and lists the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str | tuple[str]) -> int:
        number = self[piece] = len(self)
        self.new.append(piece[0] if isinstance(piece, tuple) else " " + piece)
        return number


class PieceMemo:
    """Ragged integer results of pieces: `encode` gives the results of new pieces as (values, lengths)."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], remembered: int = REMEMBERED_PIECES):
        self._encode, self._remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._values, self._starts, self._lengths = (np.empty(0, np.int32) for _ in range(3))

    def of_texts(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Results of all texts in a row, and how many belong to each text."""
        if len(self._numbers) > self._remembered:
            self._forget()
        pieces: list[str | tuple[str]] = []
        ends = [0]
        for text in texts:
            own = split_pieces(text)
            pieces.append((own[0],))  # the first piece has no space before it
            pieces += own[1:]
            ends.append(len(pieces))
        numbers = np.fromiter(map(self._numbers.__getitem__, pieces), np.int64, len(pieces))
        if self._numbers.new:
            values, lengths = self._encode(self._numbers.new)
            self._numbers.new = []
            starts = len(self._values) + np.cumsum(lengths) - lengths
            self._values, self._starts, self._lengths = (
                np.concatenate([known, new.astype(np.int32)])
                for known, new in ((self._values, values), (self._starts, starts), (self._lengths, lengths))
            )
        lengths = self._lengths[numbers]
        totals = np.diff(sums_before(lengths)[ends])
        return self._values[ragged_positions(self._starts[numbers], lengths)], totals


def library_encoder(tokenizer_json: bytes) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encodes texts with the tokenizers library: all ids in a row and the count of each text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json.decode())
    if any(re.search(r"\s", token.content) for token in tokenizer.get_added_tokens_decoder().values()):
        raise ValueError("an added token that holds whitespace could span two pieces")

    def ids_of(texts: Sequence[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int64) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    # Many short calls cost more than the merging itself, so pieces are encoded side by side with a mark between them.
    # Plain pieces don't hold its character, so they never have its id.
    mark, mark_id = next(((mark, ids[0]) for mark, ids in zip(MARKS, ids_of(MARKS)) if len(ids) == 1), (None, None))

    def encode(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        joins = [mark is not None and _PLAIN_PIECE(t) is not None for t in texts]
        plain = [t for t, joined in zip(texts, joins) if joined]
        groups = ids_of([mark.join(plain[i : i + TOGETHER]) + mark for i in range(0, len(plain), TOGETHER)])
        marked = np.concatenate([np.empty(0, np.int64), *groups])
        ends = np.flatnonzero(marked == mark_id)
        others = ids_of([t for t, joined in zip(texts, joins) if not joined])
        joined = np.array(joins, bool)
        starts, lengths = np.empty((2, len(texts)), np.int64)
        starts[joined] = np.concatenate([[0], ends + 1])[:-1]
        lengths[joined] = ends - starts[joined]
        lengths[~joined] = [len(ids) for ids in others]
        starts[~joined] = len(marked) + sums_before(lengths[~joined])[:-1]
        return np.concatenate([marked, *others])[ragged_positions(starts, lengths)], lengths

    return encode


@lru_cache(maxsize=1)
def library_memo(tokenizer_json: bytes) -> PieceMemo:
    """The memo of this process for a tokenizer file; later tasks of the same worker go on with it."""
    return PieceMemo(library_encoder(tokenizer_json))
