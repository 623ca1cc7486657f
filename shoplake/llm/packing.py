"""Token sequences for training, packed from whole documents in several context sizes.

Every task tokenizes and packs its own partition, so nothing is shuffled:

1. Documents are cut at full windows of the longest size; what remains goes to
   the shortest size (tier) that holds it.
2. Each window of the longest tier starts with one of its documents, and the
   gap is filled with the longest documents of the shorter tiers that fit.
3. Documents left in shorter tiers fill windows of their own size the same way.
4. A gap that no whole document fits is filled with a piece cut off another.
   Only the longest windows may keep a gap, of less than ``SMALLEST_CUT`` tokens.
5. What is left at the end of a partition goes into windows of smaller powers of
   two, without padding.

Windows of one length form step groups of ``GROUP_TOKENS`` tokens, so every
training step costs the same. Packing depends on the order of the rows: write
the input (or read it from files) before, so that a lost task repeats its work.

A NULL text is an empty document, which has its end token alone.
"""

from __future__ import annotations

import functools
from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.words import EXACT_WORDS, batches_by_size, text_buffers, word_spans

TIERS = (512, 1024, 2048)
END_TOKEN = 1
SMALLEST_CUT = 16
GROUP_TOKENS = 16_384
#: Tokens that a task holds before it packs them.
BUFFER_TOKENS = 2_000_000
BATCH_BYTES = 2 << 20
#: Words and parts of words whose tokens a process keeps, at about 40 and 200 bytes each.
CACHED_WORDS = 800_000
CACHED_PARTS = 100_000
WORDS_AT_ONCE = 2_000
BETWEEN_WORDS = "\0"


class WordTokens:
    """Tokens of many texts, each distinct word tokenized once.

    Right for tokenizers that never join text across white space, as those that
    drop it. Control strings such as ``<|endoftext|>`` have the one token that
    the tokenizer gives them, or with ``control_as_text`` those of ordinary text.
    """

    def __init__(self, definition: str, control_as_text: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = control_as_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [token.content for token in added if not (token.special and control_as_text)]
        if self.tokenizer.normalizer:
            # Some are looked for in the normalized text.
            self.added += [self.tokenizer.normalizer.normalize_str(content) for content in self.added]
        self.parts: dict[str, bytes] = {}
        self._forget()

    def _forget(self) -> None:
        """Known words by code, with the place of their tokens in one table."""
        self.codes = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int32)
        self.sizes = np.empty(0, np.int32)
        self.table = np.empty(0, np.uint32)

    def _tokens(self, words: list[str]) -> tuple[np.ndarray, bytes]:
        """Number of tokens of each word, and all tokens: words are normalized and split as one text, then each distinct part goes to the model."""
        steps = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # Normalizing can add or drop blanks in a word (a non-breaking space becomes one), so another character keeps the words apart.
        written = BETWEEN_WORDS.join(words)
        normalized = steps[0].normalize_str(written) if all(steps) else ""
        normal = normalized.split(BETWEEN_WORDS)
        if not all(steps) or len(normal) != len(words) or any(x in written or x in normalized for x in self.added):
            # The tokenizer lacks a step, a word holds that character or the normalizer drops it, or a word holds an added token.
            ids = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
            return np.array([len(x) for x in ids]), b"".join([np.array(x, dtype=np.uint32).tobytes() for x in ids])
        joined = " ".join(normal)
        ends = np.cumsum([len(w) + 1 for w in normal])
        tokenize, parts = self.tokenizer.model.tokenize, self.parts
        if len(parts) > CACHED_PARTS:
            parts.clear()
        found, starts = [], []
        for part, (start, _) in steps[1].pre_tokenize_str(joined):
            ids = parts.get(part)
            if ids is None:
                ids = parts[part] = b"".join([token.id.to_bytes(4, "little") for token in tokenize(part)])
            found.append(ids)
            starts.append(start)
        upto = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found])]).astype(np.int64)
        return np.diff(upto[np.searchsorted(starts, np.concatenate([[0], ends]))]), b"".join(found)

    def _learn(self, codes: np.ndarray, words: list[str]) -> None:
        learnt = [self._tokens(words[at : at + WORDS_AT_ONCE]) for at in range(0, len(words), WORDS_AT_ONCE)]
        sizes = np.concatenate([s for s, _ in learnt])
        place = np.searchsorted(self.codes, codes)
        self.codes = np.insert(self.codes, place, codes)
        self.starts = np.insert(self.starts, place, len(self.table) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.table = np.concatenate([self.table, np.frombuffer(b"".join([t for _, t in learnt]), dtype=np.uint32)])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The token ids of each text, followed by END_TOKEN."""
        data, starts = text_buffers(texts)
        codes, firsts, ends = word_spans(data, starts, EXACT_WORDS)
        distinct, example, word = np.unique(codes, return_index=True, return_inverse=True)
        if len(self.codes) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(distinct, self.codes, assume_unique=True))
        if len(new):
            raw = data.tobytes()
            spans = zip(firsts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
            self._learn(distinct[new], [raw[a:b].decode() for a, b in spans])
        known = np.searchsorted(self.codes, distinct)[word]
        lengths = self.sizes[known].astype(np.int64)
        upto = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.table[np.repeat(self.starts[known] - upto[:-1], lengths) + np.arange(upto[-1])]
        bounds = upto[np.searchsorted(firsts, starts)]
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield np.append(ids[a:b], np.uint32(END_TOKEN))


@functools.lru_cache(maxsize=1)
def word_tokens(definition: str, control_as_text: bool) -> WordTokens:
    """The tokenizer of this process, which keeps its words from task to task."""
    return WordTokens(definition, control_as_text)


@dataclass(order=True)
class Piece:
    """Tokens ``start`` to ``start + length`` of a document; pieces sort by length."""

    length: int
    row: int
    start: int
    document: object = field(compare=False)
    ids: np.ndarray = field(compare=False)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        rest = self.length - length
        return (
            Piece(length, self.row, self.start, self.document, self.ids),
            Piece(rest, self.row, self.start + length, self.document, self.ids),
        )


class Packer:
    """Packs the pieces of one partition; ``windows`` collects full windows as (size, pieces)."""

    def __init__(self, tiers: tuple[int, ...]) -> None:
        self.tiers = tiers
        self.waiting: list[Piece] = []
        self.tokens = 0
        self.windows: list[tuple[int, list[Piece]]] = []

    def add(self, row: int, document: object, ids: np.ndarray) -> None:
        longest = self.tiers[-1]
        piece = Piece(len(ids), row, 0, document, ids)
        while piece.length >= longest:
            full, piece = piece.cut(longest)
            self.windows.append((longest, [full]))
        if piece.length:
            self.waiting.append(piece)
            self.tokens += piece.length

    def _fill(self, size: int, window: list[Piece], shorter: list[Piece], smallest_cut: int) -> int:
        """Fill the gap of a window from the sorted pieces ``shorter``; the gap that stays is returned."""
        gap = size - sum(p.length for p in window)
        while gap and shorter:
            fits = bisect_right(shorter, gap, key=lambda p: p.length)
            if fits:
                piece = shorter.pop(fits - 1)
            elif gap >= smallest_cut:
                piece, rest = shorter.pop().cut(gap)
                insort(shorter, rest)
            else:
                break
            window.append(piece)
            gap -= piece.length
        return gap

    def pack(self) -> None:
        """Pack what waits; pieces that fill no window go on waiting."""
        shorter = sorted(self.waiting)
        for size, below in zip(reversed(self.tiers), [*reversed(self.tiers[:-1]), 0], strict=True):
            own = shorter[bisect_right(shorter, below, key=lambda p: p.length) :]
            del shorter[len(shorter) - len(own) :]
            cut = SMALLEST_CUT if size == self.tiers[-1] else 1
            while own:
                window = [own.pop()]
                gap = self._fill(size, window, shorter, cut)
                if gap and own:
                    gap = self._fill(size, window, own, cut)
                if gap >= cut:
                    for piece in window:
                        insort(shorter, piece)
                    break
                self.windows.append((size, window))
            for piece in own:
                insort(shorter, piece)
        self.waiting = shorter
        self.tokens = sum(p.length for p in shorter)

    def finish(self) -> None:
        """Put the last pieces into windows of decreasing powers of two."""
        self.pack()
        left = list(self.waiting)
        total = sum(p.length for p in left)
        while total:
            size = min(self.tiers[-1], 1 << (total.bit_length() - 1))
            window: list[Piece] = []
            gap = size
            while gap:
                piece = left.pop()
                if piece.length > gap:
                    piece, rest = piece.cut(gap)
                    left.append(rest)
                window.append(piece)
                gap -= piece.length
            self.windows.append((size, window))
            total -= size
        self.waiting, self.tokens = [], 0


COLUMNS = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, context int, step_group bigint"


def _packed(definition: str, tiers: tuple[int, ...], control_as_text: bool) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokens(definition, control_as_text), Packer(tiers)
        first = TaskContext.get().partitionId() << 32
        sequences, in_tier = 0, dict.fromkeys([1 << i for i in range(tiers[-1].bit_length())], 0)

        def written(kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequences
            rows = []
            for size, window in packer.windows:
                # Step groups are numbered apart for each window length.
                group = first + (in_tier[size] * size // GROUP_TOKENS) * len(in_tier) + size.bit_length() - 1
                in_tier[size] += 1
                offset = 0
                for p in window:
                    ids = p.ids[p.start : p.start + p.length].tobytes()
                    rows.append((p.document, p.start, p.length, ids, len(p.ids), first + sequences, offset, size, group))
                    offset += p.length
                sequences += 1
            packer.windows = []
            columns = list(zip(*rows, strict=True)) or [[]] * 9
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["id", *[c.split()[0] for c in COLUMNS.split(", ")]]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        row, kind = 0, None
        for batch in batches:
            kind = batch.schema.types[0]
            for start, stop in batches_by_size(batch.column(1), BATCH_BYTES):
                ids = batch.column(0).slice(start, stop - start).to_pylist()
                for document, tokens in zip(ids, words.encode(batch.column(1).slice(start, stop - start)), strict=True):
                    packer.add(row, document, tokens)
                    row += 1
                if packer.tokens > BUFFER_TOKENS:
                    packer.pack()
                if packer.windows:
                    yield written(kind)
        packer.finish()
        if packer.windows:
            yield written(kind)

    return pack


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    key: str = "doc_id",
    text: str = "text",
    tiers: tuple[int, ...] = TIERS,
    control_as_text: bool = False,
) -> DataFrame:
    """A row for each piece of a document, with its place in a sequence.

    ``tokenizer`` is the path of a tokenizer definition on the driver, and
    ``tiers`` are increasing powers of two. ``ids`` holds the piece's tokens as
    little-endian unsigned 32-bit numbers, ``start`` its first token in the
    document, ``offset`` in the sequence, and ``context`` the sequence's length.
    With ``control_as_text``, strings such as ``<|endoftext|>`` inside a text
    are tokenized as ordinary text, so that no document can hold a control token.
    """
    if list(tiers) != sorted(set(tiers)) or any(t & (t - 1) for t in tiers):
        raise ValueError("tiers must be increasing powers of two")
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = documents.select(F.col(key), F.col(text).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_packed(definition, tuple(tiers), control_as_text), f"id {kind}, {COLUMNS}").withColumnRenamed("id", key)
