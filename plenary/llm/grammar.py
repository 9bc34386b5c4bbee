"""Re-Pair compression of token ids, with random access.

A pair of neighbouring symbols that occurs often becomes a rule: a new symbol
that stands for the two. This repeats over the shortened sequence until it
hardly gets shorter. Many pairs are replaced in one pass over the sequence:
where two of them overlap, the more frequent one wins. No rule crosses the
end of a document, and every symbol's expansion length is known, so a reader
can skip to any token of any document without decoding what comes before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Replacements that make a rule worth its place.
LEAST_USES = 16
#: The last pass is the one that shortens the sequence by less than this share.
LEAST_GAIN = 0.02
#: Cells of the table that finds a pair's rank (a power of two).
CELLS = 1 << 18


@dataclass
class Block:
    """Documents as symbols. Those below ``base`` are token ids; symbol ``base + i``
    stands for ``left[i]`` and then ``right[i]``."""

    base: int
    left: np.ndarray
    right: np.ndarray
    symbols: np.ndarray
    #: Where each document's symbols end.
    ends: np.ndarray

    def lengths(self) -> np.ndarray:
        """Tokens that each rule expands to."""
        parts = np.maximum(np.stack([self.left, self.right]).astype(np.int64) - self.base, -1)
        lengths = np.ones(len(self.left), dtype=np.int64)
        while not np.array_equal(longer := np.append(lengths, 1)[parts].sum(axis=0), lengths):
            lengths = longer
        return lengths


def compress(ids: np.ndarray, ends: np.ndarray, base: int, least: int = LEAST_USES, gain: float = LEAST_GAIN) -> Block:
    """The block of the documents whose ids, all below ``base``, end at ``ends``."""
    s = ids.astype(np.uint32)
    last = np.zeros(len(s), dtype=bool)
    last[ends[np.diff(ends, prepend=0) > 0] - 1] = True
    left, right, following, before = [], [], base, np.inf
    while len(s) and len(s) <= (1 - gain) * before:
        before = len(s)
        pairs, at = _pairs_to_replace(s, last, least)
        left.append((pairs >> np.uint64(32)).astype(np.uint32))
        right.append(pairs.astype(np.uint32))
        s[at[0]] = following + at[1]
        last[at[0]] |= last[at[0] + 1]
        keep = np.ones(len(s), dtype=bool)
        keep[at[0] + 1] = False
        s, last = s[keep], last[keep]
        following += len(pairs)
    cut = np.concatenate([[0], np.flatnonzero(last) + 1])
    rules = (np.concatenate(side or [s[:0]]) for side in (left, right))
    return Block(base, *rules, s, cut[np.cumsum(np.diff(ends, prepend=0) > 0)])


def _pairs_to_replace(s: np.ndarray, last: np.ndarray, least: int) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Frequent pairs, and the places without overlap where each stands: positions and numbers of pairs."""
    nothing = np.zeros(0, dtype=np.uint64), (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    if len(s) < 2:
        return nothing
    keys = (s[:-1].astype(np.uint64) << np.uint64(32)) | s[1:]
    pairs, counts = np.unique(keys[~last[:-1]], return_counts=True)
    pairs, counts = pairs[counts >= least], counts[counts >= least]
    if not len(pairs):
        return nothing
    pairs = pairs[np.argsort(counts, kind="stable")]
    # Each pair's rank stands in the cell of its hash; a cell that several want keeps the most frequent.
    table = np.zeros(CELLS, dtype=np.int32)
    table[_cell(pairs)] = np.arange(1, len(pairs) + 1)
    rank = table[_cell(keys)]
    at = np.flatnonzero(rank)
    rank[at[(pairs[rank[at] - 1] != keys[at]) | last[at]]] = 0
    # A run of one rank is one symbol repeated; every second place of it can be replaced.
    starts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1]))
    runs = rank[starts]
    higher = np.concatenate([[True], runs[1:] > runs[:-1], [False]])
    best = np.flatnonzero((runs > 0) & higher[:-1] & ~higher[1:])
    uses = (np.append(starts, len(rank))[best + 1] - starts[best] + 1) // 2
    at = np.repeat(starts[best], uses) + 2 * (np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses))
    ranks = rank[at] - 1
    used = np.bincount(ranks, minlength=len(pairs)) >= least
    kept = used[ranks]
    number = np.cumsum(used) - 1
    return pairs[used], (at[kept], number[ranks[kept]])


def _cell(keys: np.ndarray) -> np.ndarray:
    # Any odd factor will do; it spreads the pairs over the cells.
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, base: int) -> np.ndarray:
    """The token ids that ``symbols`` stand for."""
    s = symbols
    while (ruled := s >= base).any():
        width = ruled + 1
        first = np.cumsum(width) - width
        longer = np.repeat(s, width)
        rule = s[ruled].astype(np.int64) - base
        longer[first[ruled]] = left[rule]
        longer[first[ruled] + 1] = right[rule]
        s = longer
    return s


def tokens(block: Block, lengths: np.ndarray, document: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Token ids ``start`` to ``stop`` of one document, expanding only the symbols that hold them."""
    begin = int(block.ends[document - 1]) if document else 0
    symbols = block.symbols[begin : int(block.ends[document])]
    size = np.append(lengths, 1)[np.maximum(symbols.astype(np.int64) - block.base, -1)]
    before = np.concatenate([[0], np.cumsum(size)])
    stop = int(before[-1]) if stop is None else min(stop, int(before[-1]))
    if start >= stop:
        return symbols[:0]
    first, end = np.searchsorted(before, start, "right") - 1, np.searchsorted(before, stop)
    return expand(symbols[first:end], block.left, block.right, block.base)[start - before[first] : stop - before[first]]
