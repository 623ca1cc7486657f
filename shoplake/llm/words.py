"""Word codes: every word of a batch of texts as a 64-bit number, computed with numpy.

Operators that compare word sequences (repeated passages, near duplicates,
benchmark passages) work on these codes instead of on strings. A code is a
polynomial over the word's UTF-8 bytes, mixed so that all 64 bits are usable,
and depends on the word alone: it is the same in every task and run. Two
different words share a code with probability about 2**-64.

Texts are read in pieces of bounded size, so a very long text needs memory for
its codes (8 bytes a word), not for intermediate arrays over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class WordRule:
    """Which bytes belong to words, and whether A-Z counts as a-z."""

    def __init__(self, separators: bytes, fold_case: bool) -> None:
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[np.frombuffer(separators, dtype=np.uint8)] = False
        values = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold_case:
            values[65:91] = values[97:123]
            self.is_word[65:91] = self.is_word[97:123]
        self.value = values


BLANKS = bytes([0x20, *range(0x09, 0x0E)])
ASCII_NON_ALNUM = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

#: Runs of anything but ASCII white space, as written.
EXACT_WORDS = WordRule(BLANKS, fold_case=False)
#: The same with A-Z read as a-z.
FOLDED_WORDS = WordRule(BLANKS, fold_case=True)
#: Runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z.
ALNUM_WORDS = WordRule(ASCII_NON_ALNUM, fold_case=True)

_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        _POWERS["up"] = _powers(_MULTIPLIER, n)
        _POWERS["down"] = _powers(pow(_MULTIPLIER, -1, 1 << 64), n)
    return _POWERS["up"], _POWERS["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts in it; NULL is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    size = int(offsets[-1])
    whole = np.frombuffer(data, dtype=np.uint8)[int(offsets[0]) : size] if data is not None and size else np.empty(0, np.uint8)
    return whole, offsets - offsets[0]


def _piece_ends(data: np.ndarray, starts: np.ndarray, rule: WordRule) -> Iterator[int]:
    """Ends of pieces of about PIECE_BYTES that cut no word in two."""
    at, size = 0, len(data)
    while at < size:
        at = min(size, at + PIECE_BYTES)
        while at < size:
            ahead = data[at - 1 : at + 4096]
            gaps = np.flatnonzero(~rule.is_word[ahead])
            start = starts[min(np.searchsorted(starts, at), len(starts) - 1)]
            gap = at - 1 + int(gaps[0]) + 1 if len(gaps) else None
            if gap is not None or at <= start < at + 4096:
                at = min(x for x in (gap, int(start) if start >= at else None) if x is not None)
                break
            at = min(size, at + 4096)
        yield at


def word_spans(data: np.ndarray, starts: np.ndarray, rule: WordRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, first bytes and end bytes of all words; texts start at ``starts`` and no word crosses a start."""
    codes, firsts, ends = [], [], []
    begin = 0
    for end in _piece_ends(data, starts, rule):
        piece = data[begin:end]
        inside = rule.is_word[piece]
        before = np.empty_like(inside)
        before[0] = False
        before[1:] = inside[:-1]
        bounds = starts[np.searchsorted(starts, begin) : np.searchsorted(starts, end)] - begin
        before[bounds] = False
        first = np.flatnonzero(inside & ~before)
        after = np.zeros(len(piece), dtype=bool)
        after[:-1] = inside[1:] & before[1:]
        last = np.flatnonzero(inside & ~after)
        up, down = _power_tables(len(piece))
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(rule.value[piece] * up[: len(piece)], out=sums[1:])
        codes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        firsts.append(first + begin)
        ends.append(last + 1 + begin)
        begin = end
    if not codes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(codes), np.concatenate(firsts), np.concatenate(ends)


def word_codes(texts: pa.Array, rule: WordRule) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of all texts, and the index of each text's first word (with the total at the end)."""
    data, starts = text_buffers(texts)
    codes, firsts, _ = word_spans(data, starts, rule)
    return codes, np.searchsorted(firsts, starts)


def sequence_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit code for every run of ``length`` consecutive words (none when there are fewer)."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(length):
        out *= np.uint64(_MULTIPLIER)
        out += codes[i : i + n]
    return mix(out)


def full_windows(first_word: np.ndarray, length: int) -> np.ndarray:
    """For each word, whether a run of ``length`` words that starts there stays inside its text."""
    inside = np.ones(int(first_word[-1]), dtype=bool)
    for back in range(1, length):
        at = first_word[1:] - back
        inside[at[at >= first_word[:-1]]] = False
    return inside


def batches_by_size(texts: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes at most (a longer text stands alone)."""
    sizes = np.asarray(texts.cast(pa.large_binary()).fill_null(b"").buffers()[1] and np.diff(text_buffers(texts)[1]))
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield start, stop
        start = stop
