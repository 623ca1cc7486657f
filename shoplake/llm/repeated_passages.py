"""Passages that earlier documents already hold, found with prefix-partitioned suffix trees.

A passage of ``length`` words is repeated if the same words also start in a
document with a smaller key. The words of all repeated passages are removed;
overlapping and adjoining passages form longer, maximal repeats.

Each word is one symbol of 8 bits, and each suffix of a document is read
``length`` symbols deep, with a 64-bit code of the exact words at its leaf.

1. ``prefix_groups`` counts how many suffixes start with each pair of symbols.
   Rare prefixes share a group; frequent ones are lengthened by further symbols
   until the suffixes of a group fit in memory.
2. Only suffixes that can repeat elsewhere enter the trees. Every passage has a
   seed, the smallest code of its six-word runs. Equal passages have equal
   seeds, so a passage whose seed occurs in one batch of documents alone needs
   no tree.
3. The sorted suffixes of a group and the depths to which neighbours agree are
   its subtree. Its internal nodes at full depth are the repeated passages, and
   each node reports its smallest key to the batches below it.
4. Every batch then removes what has an earlier owner, in the batch or outside.

Copies inside one batch enter a tree once, so a passage quoted by a large share
of all documents costs one leaf for each batch. A NULL or blank text has no
words. Rows with a NULL key come after all others and own nothing before them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplake.llm.row_ids import free_name
from shoplake.llm.words import EXACT_WORDS, batches_by_size, full_windows, sequence_codes, text_buffers, word_codes, word_spans

PASSAGE_WORDS = 13
SEED_WORDS = 6
#: Words in a batch of documents, on average.
BATCH_WORDS = 500_000
#: Suffixes in a subtree, on average.
GROUP_SUFFIXES = 1_000_000
COUNT_BYTES = 4 << 20
NO_KEY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PrefixGroups:
    """Group of every two-symbol prefix, and by how many symbols it is lengthened."""

    group: np.ndarray
    longer: np.ndarray
    words: int

    def of(self, paths: np.ndarray) -> np.ndarray:
        """The group of each suffix, given the symbols of its path."""
        prefix = paths[:, 0].astype(np.int64) << 8 | paths[:, 1]
        key, longer = self.group[prefix].astype(np.int64), self.longer[prefix]
        for i in range(int(longer.max(initial=0))):
            key = key << 8 | np.where(longer > i, paths[:, 2 + i], 0)
        return key


def _count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        for start, stop in batches_by_size(batch.column(0), COUNT_BYTES):
            symbols = _symbols(word_codes(batch.column(0).slice(start, stop - start), EXACT_WORDS)[0]).astype(np.int64)
            counts += np.bincount(symbols[:-1] << 8 | symbols[1:], minlength=1 << 16)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(counts[found])], ["prefix", "n"])


def prefix_groups(texts: DataFrame) -> PrefixGroups:
    """Groups of about GROUP_SUFFIXES suffixes, from the prefix counts of the one column of ``texts``.

    At most 65,536 counts reach the driver, whatever the input.
    """
    counted = texts.mapInArrow(_count_prefixes, "prefix bigint, n bigint").groupBy("prefix").agg(F.sum("n")).collect()
    counts = np.zeros(1 << 16, dtype=np.int64)
    for prefix, n in counted:
        counts[prefix] = n
    longer = np.ceil(np.log(np.maximum(counts / GROUP_SUFFIXES, 1)) / np.log(256)).astype(np.int8)
    group = np.cumsum(np.where(longer > 0, GROUP_SUFFIXES, counts)) // GROUP_SUFFIXES
    return PrefixGroups(group.astype(np.int32), longer, int(counts.sum()))


def _symbols(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(56)).astype(np.uint8)


def _keys(table: pa.Table, key: str) -> np.ndarray:
    return table.column(key).cast(pa.int64()).fill_null(NO_KEY).to_numpy()


class _Batch:
    """The words of a batch of documents and its passages."""

    def __init__(self, table: pa.Table, key: str, text: str, length: int) -> None:
        self.texts = pa.concat_arrays(table.column(text).cast(pa.large_string()).chunks) if len(table) else pa.array([], pa.large_string())
        self.data, self.starts = text_buffers(self.texts)
        self.codes, self.first_byte, self.end_byte = word_spans(self.data, self.starts, EXACT_WORDS)
        self.first_word = np.searchsorted(self.first_byte, self.starts)
        self.length = length
        whole = full_windows(self.first_word, length)
        self.at = np.flatnonzero(whole)
        self.passages = sequence_codes(self.codes, length)[self.at]
        self.owner = np.repeat(_keys(table, key), np.diff(self.first_word))[self.at]

    def seeds(self) -> np.ndarray:
        """The smallest code of the short runs inside each passage."""
        size = min(SEED_WORDS, self.length)
        least, width, span = sequence_codes(self.codes, size), 1, self.length - size + 1
        while width < span:
            step = min(width, span - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        return least[self.at]


def _packed(groups: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    """One row for each group, with the bytes of its part of every column."""
    order = np.argsort(groups, kind="stable")
    found, starts = np.unique(groups[order], return_index=True)
    ends = np.append(starts[1:], len(order))[: len(starts)].tolist()
    out = {"group": pa.array(found, pa.int64())}
    for name, values in columns.items():
        values = values[order]
        out[name] = pa.array([_planes(values[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)], pa.binary())
    return out


def _planes(values: np.ndarray) -> bytes:
    """First bytes of all values, then second bytes, and so on: equal bytes lie together and compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes() if len(values) else b""


def _unpacked(column: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    return [np.ascontiguousarray(np.frombuffer(x, dtype=np.uint8).reshape(width, -1).T) for x in column.to_pylist()]


def _numbers(column: pa.ChunkedArray, kind: type = np.uint64) -> list[np.ndarray]:
    return [x.view(kind).ravel() for x in _unpacked(column, 8)]


def _send_seeds(key: str, text: str, length: int, buckets: int) -> Callable:
    def send(group: tuple, table: pa.Table) -> pa.Table:
        seeds = np.unique(_Batch(table, key, text, length).seeds())
        packed = _packed((seeds % np.uint64(buckets)).astype(np.int64), {"seeds": seeds})
        return pa.table({"batch": pa.array([group[0].as_py()] * len(packed["group"]), pa.int64()), **packed})

    return send


def _shared_seeds(table: pa.Table) -> pa.Table:
    """Tell every batch which of its seeds another batch has too."""
    parts = _numbers(table.column("seeds"))
    _, where, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = np.split(counts[where] > 1, np.cumsum([len(p) for p in parts])[:-1])
    seeds = [_planes(p[s]) for p, s in zip(parts, shared, strict=True)]
    return pa.table({"batch": table.column("batch"), "seeds": pa.array(seeds, pa.binary())})


def _send_suffixes(key: str, text: str, length: int, prefixes: PrefixGroups) -> Callable:
    def send(group: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        none = np.empty(0, np.uint64)
        batch = _Batch(table, key, text, length)
        entering = np.flatnonzero(np.isin(batch.seeds(), np.concatenate([none, *_numbers(shared.column("seeds"))])))
        # Of equal passages in this batch, the one with the smallest key enters.
        order = entering[np.lexsort((batch.owner[entering], batch.passages[entering]))]
        codes = batch.passages[order]
        first = np.ones(len(codes), dtype=bool)
        first[1:] = codes[1:] != codes[:-1]
        order = order[first]
        paths = _symbols(batch.codes)[batch.at[order][:, None] + np.arange(length)]
        packed = _packed(prefixes.of(paths), {"paths": paths, "passages": batch.passages[order], "owners": batch.owner[order]})
        return pa.table({"batch": pa.array([group[0].as_py()] * len(packed["group"]), pa.int64()), **packed})

    return send


def _subtree(length: int) -> Callable:
    def owners(table: pa.Table) -> pa.Table:
        """Build the subtree of a prefix group and report earlier owners of its repeated passages."""
        sizes = [len(x) // length for x in table.column("paths").to_pylist()]
        paths = np.concatenate(_unpacked(table.column("paths"), length))
        passages = np.concatenate(_numbers(table.column("passages")))
        keys = np.concatenate(_numbers(table.column("owners"), np.int64))
        leaves = np.hstack([paths, passages.byteswap().view(np.uint8).reshape(-1, 8)])
        order = np.argsort(leaves.view(f"S{length + 8}").ravel(), kind="stable")
        # Neighbours in suffix order that agree to the full depth hang below one internal node.
        agree = (leaves[order[1:]] == leaves[order[:-1]]).all(axis=1)
        nodes = np.flatnonzero(np.concatenate([[True], ~agree]))
        least = np.repeat(np.minimum.reduceat(keys[order], nodes), np.diff([*nodes, len(order)]))
        owner = np.empty_like(keys)
        owner[order] = least
        rows = []
        bounds = np.cumsum([0, *sizes]).tolist()
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            earlier = np.flatnonzero(owner[a:b] < keys[a:b]) + a
            rows.append((_planes(passages[earlier]), _planes(owner[earlier])))
        return pa.table(
            {
                "batch": table.column("batch"),
                "passages": pa.array([r[0] for r in rows], pa.binary()),
                "owners": pa.array([r[1] for r in rows], pa.binary()),
            }
        )

    return owners


def _cut(key: str, text: str, length: int, columns: list[str]) -> Callable:
    def cut(group: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        """Remove from every document the words whose passages have an earlier owner."""
        batch = _Batch(table, key, text, length)
        passages = np.concatenate([batch.passages, *_numbers(known.column("passages"))])
        owners = np.concatenate([batch.owner, *_numbers(known.column("owners"), np.int64)])
        order = np.argsort(passages, kind="stable")
        nodes = np.flatnonzero(np.concatenate([[True] * bool(len(order)), passages[order[1:]] != passages[order[:-1]]]))
        first_owner = np.empty_like(owners)
        if len(order):
            first_owner[order] = np.repeat(np.minimum.reduceat(owners[order], nodes), np.diff([*nodes, len(order)]))
        repeated = batch.at[first_owner[: len(batch.at)] < batch.owner]
        steps = np.zeros(len(batch.codes) + 1, dtype=np.int64)
        np.add.at(steps, repeated, 1)
        np.add.at(steps, repeated + length, -1)
        removed = np.cumsum(steps)[:-1] > 0
        n_words = np.diff(batch.first_word)
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[batch.first_word])
        texts = batch.texts.to_pylist()
        for i in np.flatnonzero(n_removed).tolist():
            a, b = batch.first_word[i], batch.first_word[i + 1]
            end = batch.starts[i + 1]
            edges = np.flatnonzero(np.diff(np.concatenate([[True], removed[a:b], [True]]))) + a
            # Kept runs alternate with removed ones; each keeps the white space up to the next word.
            begins = np.concatenate([batch.first_byte[a:b], [end]])
            runs = [batch.data[begins[x - a] : begins[y - a]].tobytes() for x, y in zip(edges[::2], edges[1::2], strict=True)]
            texts[i] = b"".join(runs).decode()
        out = {c: table.column(c) for c in columns} | {text: pa.array(texts, pa.string())}
        return pa.table(out | {"_n_words": pa.array(n_words, pa.int64()), "_n_removed": pa.array(n_removed, pa.int64())})

    return cut


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """``documents`` without the words of passages that start in a document with a smaller key.

    All rows and columns stay; ``text`` keeps its other words and the white
    space after them, and is unchanged if nothing is removed. ``_n_words`` and
    ``_n_removed`` are added, and replace columns of these names. ``key`` is an integer column.
    """
    session = documents.sparkSession
    documents = documents.drop("_n_words", "_n_removed")
    batch = free_name(documents, "batch")
    prefixes = prefix_groups(documents.select(F.col(text).cast("string")))
    batches = max(1, -(-prefixes.words // BATCH_WORDS))
    rows = documents.withColumn(batch, F.expr(f"pmod(xxhash64(`{key}`, `{text}`), {batches})")).repartition(
        int(session.conf.get("spark.sql.shuffle.partitions")), batch
    )
    by_batch = rows.groupBy(batch)
    seeds = by_batch.applyInArrow(_send_seeds(key, text, length, batches), "batch bigint, group bigint, seeds binary")
    shared = seeds.groupBy("group").applyInArrow(_shared_seeds, "batch bigint, seeds binary")
    suffixes = by_batch.cogroup(shared.groupBy("batch")).applyInArrow(
        _send_suffixes(key, text, length, prefixes), "batch bigint, group bigint, paths binary, passages binary, owners binary"
    )
    owners = suffixes.groupBy("group").applyInArrow(_subtree(length), "batch bigint, passages binary, owners binary")
    schema = StructType(
        [*documents.schema.fields, StructField("_n_words", LongType()), StructField("_n_removed", LongType())]
    )
    return by_batch.cogroup(owners.groupBy("batch")).applyInArrow(_cut(key, text, length, documents.columns), schema)
