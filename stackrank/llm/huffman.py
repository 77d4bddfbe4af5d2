"""Canonical Huffman codes of limited length for arrays of token ids."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has 2 ** LONGEST entries.
LONGEST = 20
#: Ids between two bit-offset checkpoints. Decoding advances all stretches between checkpoints together.
STRETCH = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Length of every id's code (0 for ids that don't occur), by merging packages from the rarest up."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of over {longest} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.int64)
    merged, leaves = weights, [np.ones(len(weights), bool)]
    for _ in range(longest - 1):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, packages])
        by_weight = np.argsort(both, kind="stable")
        merged = both[by_weight]
        leaves.append(by_weight < len(weights))
    take = 2 * len(order) - 2
    for is_leaf in reversed(leaves):
        own = int(is_leaf[:take].sum())
        lengths[order[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """Encodes and decodes ids with the canonical code that the lengths define."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        self._bits = int(lengths.max(initial=1))
        spans = 1 << (self._bits - self.lengths[order])  # table entries that start with each code
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (self._bits - self.lengths[order])
        self._table = np.repeat(order << 5 | self.lengths[order], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, and the bit offset of every STRETCH-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        at = ends - lengths
        word = at >> 5
        bits = self.codes[ids] << (64 - (at & 31) - lengths).astype(np.uint64)
        words = np.zeros(int(ends[-1] if len(ids) else 0) // 32 + 2)
        # Codes don't overlap, so their sum is their union; sums below 2 ** 53 are exact.
        words[: len(words)] += np.bincount(word, (bits >> np.uint64(32)).astype(float), len(words))
        words += np.bincount(word + 1, (bits & np.uint64(0xFFFFFFFF)).astype(float), len(words))
        return words.astype(">u4").tobytes(), at[::STRETCH].astype(np.uint32)

    def decode(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The `count` ids of a block."""
        windows = np.ndarray(len(data) - 3, ">u4", data, strides=(1,))  # 32 bits from every byte on
        at = checkpoints.astype(np.int64)
        out = np.empty((STRETCH, len(at)), np.int64)
        last = 8 * (len(windows) - 1)
        for step in range(STRETCH):
            np.minimum(at, last, out=at)  # the last stretch may end early
            peek = (windows[at >> 3].astype(np.int64) >> (32 - self._bits - (at & 7))) & ((1 << self._bits) - 1)
            found = self._table[np.minimum(peek, len(self._table) - 1)]
            out[step] = found >> 5
            at += found & 31
        return out.T.reshape(-1)[:count]
