"""Benchmark passages in training documents, found with a positional inverted index.

``build_index`` stores the postings of all training words: one row for each
segment of documents, with the positions of every word in order. Segments are
built and searched independently, so a word that is in every document is just a
longer list in each segment, and the index can be kept for further test sets.

``find_matches`` looks up phrases: every run of ``length`` words of a test item
(a shorter item is one phrase). Equal phrases are searched once, and where an item
matches over and over, as in tables of equal numbers, its overlapping matches are
one range of words. In each segment a phrase starts from the list of
its rarest word. The other lists, again from the rarest, are shifted by the
word's offset in the phrase and intersected with what is left. With ``slop``,
a word may stand that many places away from its offset: a proximity match.

Words are runs of ASCII letters, digits and non-ASCII characters, A-Z read as
a-z. Items or documents without words, and NULL texts, match nothing. Repeated
ids are searched row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.row_ids import free_name, with_row_ids, without_rows
from shoplake.llm.words import ALNUM_WORDS, batches_by_size, word_codes
from shoplake.sources.scratch import materialize

PHRASE_WORDS = 10
SEGMENT_BYTES = 4 << 20
#: Postings of phrases' rarest words that are intersected at once.
POSTINGS_AT_ONCE = 1 << 21
#: Test text that is sent to the tasks at once; a larger test set is searched in several passes.
ITEM_BYTES = 4 << 20

MATCHES = "array<struct<item: string, start: int, words: int>>"
INDEX = "ids binary, first_word binary, terms binary, ends binary, positions binary"


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in batches_by_size(batch.column(1), SEGMENT_BYTES):
            codes, first_word = word_codes(batch.column(1).slice(start, stop - start), ALNUM_WORDS)
            positions = np.argsort(codes, kind="stable").astype(np.int32)
            listed = codes[positions]
            starts = np.flatnonzero(np.concatenate([[True] * bool(len(listed)), listed[1:] != listed[:-1]]))
            ids = pa.ListArray.from_arrays(pa.array([0, stop - start], pa.int32()), batch.column(0).slice(start, stop - start))
            ends = np.append(starts[1:], len(listed)).astype(np.int32) if len(listed) else starts.astype(np.int32)
            parts = [first_word.astype(np.int64), listed[starts], ends, positions]
            yield pa.RecordBatch.from_arrays(
                [ids, *[pa.array([p.tobytes()], pa.binary()) for p in parts]], ["ids", "first_word", "terms", "ends", "positions"]
            )


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The stored index: a row for each segment with its document ids and the postings of all its words."""
    rows = documents.select(F.col(key), F.col(text).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    index = rows.mapInArrow(_segments, INDEX.replace("ids binary", f"ids array<{kind}>"))
    return materialize(index.select(F.monotonically_increasing_id().alias("segment"), "*"))


@dataclass(frozen=True)
class Phrases:
    """The different phrases of some test items: where each stands in ``codes``, and the ``items`` that hold it."""

    names: list[str | None]
    codes: np.ndarray
    start: np.ndarray
    words: np.ndarray
    items: np.ndarray
    first_item: np.ndarray

    @staticmethod
    def of(names: list[str | None], texts: list[str], length: int) -> Phrases:
        codes, first = word_codes(pa.array(texts, pa.string()), ALNUM_WORDS)
        sizes = np.diff(first)
        phrases = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
        item = np.repeat(np.arange(len(names)), phrases)
        start = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(phrases) - phrases, phrases)
        words = np.minimum(sizes, length)[item]
        at = np.minimum(start[:, None] + np.arange(length), max(len(codes) - 1, 0))
        spelled = np.where(np.arange(length) < words[:, None], codes[at] if len(codes) else 0, 0)
        _, one, which = np.unique(np.column_stack([spelled, words.astype(np.uint64)]), axis=0, return_index=True, return_inverse=True)
        held = np.unique(np.stack([which.ravel(), item], axis=1), axis=0)
        return Phrases(names, codes, start[one], words[one], held[:, 1], np.searchsorted(held[:, 0], np.arange(len(one) + 1)))


def _occurrences(phrases: Phrases, length: int, slop: int, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray) -> tuple:
    """Phrase numbers and start positions of all matches in one segment."""
    if not len(terms) or not len(phrases.codes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    rank = np.minimum(np.searchsorted(terms, phrases.codes), len(terms) - 1)
    sizes = np.diff(ends, prepend=0)
    found = np.where(terms[rank] == phrases.codes, sizes[rank], 0)
    at = np.minimum(phrases.start[:, None] + np.arange(length), len(phrases.codes) - 1)
    beyond = np.arange(length) >= phrases.words[:, None]
    listed = np.where(beyond, np.iinfo(np.int64).max, found[at])
    possible = np.flatnonzero(listed.min(axis=1) > 0)
    # One sorted array holds every list: the word's rank in the high half, the position in the low half.
    postings = np.repeat(np.arange(len(terms)), sizes) << 32 | positions
    upto = np.cumsum(listed[possible].min(axis=1))
    parts = np.searchsorted(upto, np.arange(POSTINGS_AT_ONCE, upto[-1] if len(upto) else 0, POSTINGS_AT_ONCE), side="right")
    found = [
        _intersected(phrases, part, listed[part], rank[at[part]], slop, ends, sizes, positions, postings)
        for part in np.split(possible, np.unique(parts))
        if len(part)
    ]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *(f[0] for f in found)]), np.concatenate([none, *(f[1] for f in found)])


def _intersected(
    phrases: Phrases,
    part: np.ndarray,
    listed: np.ndarray,
    ranks: np.ndarray,
    slop: int,
    ends: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    postings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Matches of some phrases: the list of each one's rarest word, less what the other lists rule out."""
    rarest_first = np.argsort(listed, axis=1, kind="stable")
    rows = np.arange(len(part))
    first = ranks[rows, rarest_first[:, 0]]
    counts = sizes[first]
    row = np.repeat(rows, counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = positions[np.repeat(ends[first] - counts, counts) + nth] - np.repeat(rarest_first[:, 0], counts)
    inside = start >= 0
    row, start = row[inside], start[inside]
    for k in range(1, listed.shape[1]):
        offset = rarest_first[row, k]
        wanted = start + offset
        lowest = ranks[row, offset] << 32 | np.maximum(wanted - slop, 0)
        near = postings[np.minimum(np.searchsorted(postings, lowest), len(postings) - 1)]
        fits = (near >= lowest) & (near <= (ranks[row, offset] << 32 | wanted + slop)) | (offset >= phrases.words[part[row]])
        row, start = row[fits], start[fits]
    return part[row], start


def _merged(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ranges of each group, overlapping ones joined."""
    order = np.lexsort((start, group))
    group, start, end = group[order], start[order], end[order]
    # Lifted above those of the groups before, the ends reached so far are one running maximum.
    lift = np.unique(group, return_inverse=True)[1].ravel() * (int(end.max(initial=0)) + 1)
    upto = np.maximum.accumulate(end + lift) - lift
    new = np.ones(len(group), dtype=bool)
    new[1:] = (group[1:] != group[:-1]) | (start[1:] >= upto[:-1])
    last = np.append(new[1:], True)[: len(new)]
    return group[new], start[new], upto[last]


def _ranges(phrases: Phrases, phrase: np.ndarray, start: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Document, item, first word and end of every range of words that an item matches."""
    count, items = max(len(phrases.start), 1), max(len(phrases.names), 1)
    found, first, end = _merged(document * count + phrase, start, start + phrases.words[phrase])
    document, phrase = np.divmod(found, count)
    held = np.diff(phrases.first_item)[phrase]
    nth = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
    item = phrases.items[np.repeat(phrases.first_item[phrase], held) + nth]
    found, first, end = _merged(np.repeat(document, held) * items + item, np.repeat(first, held), np.repeat(end, held))
    return zip(*(x.tolist() for x in (*np.divmod(found, items), first, end)), strict=True)


def _search(phrases: Phrases, length: int, slop: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                segment, ids = batch.column(0)[i].as_py(), batch.column(1)[i].values
                first_word, terms, ends, positions = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), dtype=kind)
                    for c, kind in ((2, np.int64), (3, np.uint64), (4, np.int32), (5, np.int32))
                )
                phrase, start = _occurrences(phrases, length, slop, terms, ends.astype(np.int64), positions.astype(np.int64))
                document = np.searchsorted(first_word, start, side="right") - 1
                whole = start + phrases.words[phrase] <= first_word[document + 1]
                phrase, start, document = phrase[whole], start[whole], document[whole]
                matches: list[list[dict]] = [[] for _ in range(len(ids))]
                for d, item, first, end in _ranges(phrases, phrase, start, document):
                    matches[d].append({"item": phrases.names[item], "start": first - int(first_word[d]), "words": end - first})
                kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("words", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment] * len(ids), pa.int64()),
                        pa.array(range(len(ids)), pa.int32()),
                        ids,
                        pa.array(np.diff(first_word), pa.int64()),
                        pa.array(matches, kind),
                    ],
                    ["segment", "row", "id", "n_words", "matches"],
                )

    return search


def find_matches(
    index: DataFrame,
    items: DataFrame,
    item_key: str = "item_id",
    item_text: str = "text",
    length: int = PHRASE_WORDS,
    slop: int = 0,
) -> DataFrame:
    """``id``, ``n_words`` and ``matches`` of every indexed document.

    A match has the ``item``, the word where it starts and its number of words;
    overlapping matches of an item are one.
    Items without an id are searched too; ``item`` is NULL in their matches.
    """
    tests = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")).where(
        "text IS NOT NULL"
    )
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // ITEM_BYTES))
    kind = index.schema["ids"].dataType.elementType.simpleString()
    schema = f"segment bigint, row int, id {kind}, n_words bigint, matches {MATCHES}"
    found = []
    for n in range(passes):
        part = tests.where(F.expr(f"pmod(xxhash64(item, text), {passes}) = {n}")).collect()
        phrases = Phrases.of([x.item for x in part], [x.text for x in part], length)
        found.append(index.mapInArrow(_search(phrases, length, slop), schema))
    if passes > 1:
        every = reduce(DataFrame.unionByName, found)
        found = [every.groupBy("segment", "row", "id", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches"))]
    return found[0].select("id", "n_words", "matches")


def contamination(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``n_hit`` words inside a match, the ``items`` that match, and ``contaminated``.

    Items without an id count in ``n_hit`` and ``contaminated``, but ``items`` can't name them.
    """
    ranges = "array_sort(transform(matches, m -> struct(m.start AS start, m.start + m.words AS end)))"
    hit = (
        f"aggregate({ranges}, struct(0 AS upto, 0 AS hit), (s, r) -> struct(greatest(s.upto, r.end) AS upto,"
        " s.hit + greatest(0, r.end - greatest(r.start, s.upto)) AS hit), s -> s.hit)"
    )
    return find_matches(build_index(documents, key, text), items).selectExpr(
        f"id AS `{key}`",
        "n_words",
        f"bigint({hit}) AS n_hit",
        "array_sort(array_distinct(array_compact(transform(matches, m -> m.item)))) AS items",
        "size(matches) > 0 AS contaminated",
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` in which no phrase of a test item occurs, with all their columns."""
    row = free_name(documents, "row")
    rows = with_row_ids(documents, key, row)
    return without_rows(rows, contamination(rows, items, row, text).where("contaminated"), row)
