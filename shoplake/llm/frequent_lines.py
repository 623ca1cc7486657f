"""Drop lines that very many documents share, such as menus, license lines and cookie notices.

Two lines are the same if they are equal without the white space at both ends,
A-Z read as a-z. Lines are compared by a 64-bit hash (two different lines share
one with a probability of about 2**-64) and travel as packed arrays.

1. Every task hashes the lines of its documents, once.
2. The number of documents of each line is summed up in each task, then in
   shards of the hash range. A shard is stored as a minimal perfect hash with an
   array of fingerprints and one of counts: six bytes a line and a few bits.
3. Documents probe the shards. What a task can tell from its own documents it
   doesn't ask, so a line that is everywhere is asked for a few times by each
   task, and no shard receives all of its occurrences.

Empty lines are never dropped. A NULL text is one empty line, and so is an empty
one. Rows with equal or missing keys are judged row by row, an empty table gives
an empty table, and a text of any length is read whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.perfect_hash import PerfectHash
from shoplake.llm.row_ids import free_name, with_row_ids
from shoplake.sources.scratch import materialize

WHITE_SPACE = b" \t\n\v\f\r"
MIN_DOCUMENTS = 10
#: Lines that a task packs into one row, and distinct lines of a shard, about.
PACK_LINES = 1 << 18
SHARD_LINES = 1 << 20
#: The hash that stands for a line without text.
EMPTY = np.uint64(0)


def line_hashes(text: str | None) -> list[int]:
    """One 64-bit hash for each line of a text, 0 for lines without text."""
    lines = (line.strip(WHITE_SPACE).lower() for line in (text or "").encode().split(b"\n"))
    return [xxhash.xxh3_64_intdigest(line) or 1 if line else 0 for line in lines]


def _pack(ids: list[pa.Array], sizes: list[int], hashes: list[np.ndarray]) -> pa.RecordBatch:
    ids = pa.concat_arrays(ids)
    return pa.RecordBatch.from_arrays(
        [
            pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            pa.array([np.array(sizes, dtype=np.int64).tobytes()], pa.binary()),
            pa.array([np.concatenate(hashes).tobytes()], pa.binary()),
        ],
        ["ids", "sizes", "hashes"],
    )


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the ids, line counts and line hashes of many documents each."""
    ids, sizes, hashes, held = [], [], [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            found = np.array(line_hashes(batch.column(1)[i].as_py()), dtype=np.uint64)
            ids.append(batch.column(0).slice(i, 1))
            sizes.append(len(found))
            hashes.append(found)
            held += len(found)
            if held >= PACK_LINES:
                yield _pack(ids, sizes, hashes)
                ids, sizes, hashes, held = [], [], [], 0
    if ids:
        yield _pack(ids, sizes, hashes)


class _Lines:
    """The lines of one packed row: their hashes, documents and numbers in the document, empty lines left out."""

    def __init__(self, sizes: bytes, hashes: bytes) -> None:
        per_document = np.frombuffer(sizes, dtype=np.int64)
        found = np.frombuffer(hashes, dtype=np.uint64)
        document = np.repeat(np.arange(len(per_document)), per_document)
        number = np.arange(len(found)) - np.repeat(np.cumsum(per_document) - per_document, per_document)
        filled = found != EMPTY
        self.hashes, self.document, self.number = found[filled], document[filled], number[filled]

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes, where each line's hash stands among them, and how many of these documents hold each."""
        distinct, where = np.unique(self.hashes, return_inverse=True)
        order = np.lexsort((self.document, where))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (where[order][1:] != where[order][:-1]) | (self.document[order][1:] != self.document[order][:-1])
        return distinct, where, np.bincount(where[order][new], minlength=len(distinct))


def _joined(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(x, dtype=kind) for x in column.to_pylist())])


def _slices(hashes: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """The part of sorted hashes that belongs to each shard of the hash range."""
    width = (1 << 64) // shards + 1
    bounds = np.searchsorted(hashes, np.array([i * width for i in range(1, shards)], dtype=np.uint64)).tolist()
    for shard, (a, b) in enumerate(zip([0, *bounds], [*bounds, len(hashes)], strict=True)):
        if a < b:
            yield shard, slice(a, b)


def _send_counts(shards: int) -> Callable:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sizes, hashes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                distinct, _, documents = _Lines(sizes, hashes).counted()
                parts = [(s, distinct[a].tobytes(), documents[a].astype(np.uint32).tobytes()) for s, a in _slices(distinct, shards)]
                columns = list(zip(*parts, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()), strict=True)],
                    ["shard", "hashes", "documents"],
                )

    return send


INDEX = "shard int, sizes binary, bits binary, fingerprints binary, documents binary"


def _build_shard(group: tuple, table: pa.Table) -> pa.Table:
    counts = _joined(table.column("documents"), np.uint32)
    distinct, where = np.unique(_joined(table.column("hashes"), np.uint64), return_inverse=True)
    places = PerfectHash.of(distinct)
    order = np.argsort(places.places(distinct))
    total = np.bincount(where, weights=counts)
    columns = {
        "shard": pa.array([group[0].as_py()], pa.int32()),
        "sizes": places.sizes.tobytes(),
        "bits": places.bits,
        "fingerprints": distinct[order].astype(np.uint16).tobytes(),
        "documents": np.minimum(total[order], np.iinfo(np.uint32).max).astype(np.uint32).tobytes(),
    }
    return pa.table({n: c if n == "shard" else pa.array([c], pa.binary()) for n, c in columns.items()})


def document_counts(index: pa.Table, hashes: np.ndarray) -> np.ndarray:
    """In how many documents each hash occurs, by the one shard in ``index``; 0 for an unknown line."""
    sizes, bits, prints, documents = (index.column(c)[0].as_py() for c in ("sizes", "bits", "fingerprints", "documents"))
    place = PerfectHash(np.frombuffer(sizes, dtype=np.int64), bits).places(hashes)
    known = (place >= 0) & (np.frombuffer(prints, dtype=np.uint16)[place] == hashes.astype(np.uint16))
    return np.where(known, np.frombuffer(documents, dtype=np.uint32)[place], 0)


def _send_lines(shards: int, min_documents: int) -> Callable:
    """For each document the lines that are frequent for certain (shard -1), and the ones to ask a shard for."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column(0)[i].values
                lines = _Lines(batch.column(1)[i].as_py(), batch.column(2)[i].as_py())
                distinct, where, documents = lines.counted()
                order = np.argsort(where, kind="stable")
                sure = documents[where[order]] >= min_documents
                asked = order[~sure]
                parts = [(-1, order[sure]), *((s, asked[a]) for s, a in _slices(lines.hashes[asked], shards))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([s for s, _ in parts], pa.int32()),
                        pa.ListArray.from_arrays(
                            pa.array(np.cumsum([0, *(len(at) for _, at in parts)]), pa.int32()),
                            ids.take(pa.array(np.concatenate([lines.document[at] for _, at in parts]))),
                        ),
                        pa.array([lines.number[at].astype(np.int32).tobytes() for _, at in parts], pa.binary()),
                        pa.array([lines.hashes[at].tobytes() for _, at in parts], pa.binary()),
                    ],
                    ["shard", "ids", "numbers", "hashes"],
                )

    return send


def _found(ids: pa.Array, numbers: np.ndarray) -> pa.Table:
    return pa.table({"id": ids, "line": pa.array(numbers, pa.int32())})


def _ask_shard(min_documents: int) -> Callable:
    def ask(lines: pa.Table, index: pa.Table) -> pa.Table:
        ids = lines.column("ids").combine_chunks().flatten()
        numbers, hashes = (_joined(lines.column(c), kind) for c, kind in (("numbers", np.int32), ("hashes", np.uint64)))
        frequent = document_counts(index, hashes) >= min_documents
        return _found(ids.filter(pa.array(frequent)), numbers[frequent])

    return ask


def _sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _found(batch.column(0).flatten(), _joined(batch.column(1), np.int32)).to_batches()


def packed_lines(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Hashes of all lines, stored: rows of ``ids``, ``sizes`` (lines of each document) and ``hashes``."""
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key), F.col(text).cast("string"))
    return materialize(rows.mapInArrow(_hash_lines, f"ids array<{kind}>, sizes binary, hashes binary"))


def line_index(packed: DataFrame, shards: int) -> DataFrame:
    """In how many documents each line occurs: one row for each shard of the hash range (see ``document_counts``)."""
    counts = packed.select("sizes", "hashes").mapInArrow(_send_counts(shards), "shard int, hashes binary, documents binary")
    return counts.groupBy("shard").applyInArrow(_build_shard, INDEX)


def frequent_lines(packed: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``id`` and ``line`` (from 0) of every line that at least ``min_documents`` documents hold."""
    lines = packed.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0
    shards = max(1, lines // 8 // SHARD_LINES)
    kind = packed.schema["ids"].dataType.elementType.simpleString()
    sent = packed.mapInArrow(_send_lines(shards, min_documents), f"shard int, ids array<{kind}>, numbers binary, hashes binary")
    answer = f"id {kind}, line int"
    sure = sent.where("shard = -1").select("ids", "numbers").mapInArrow(_sure, answer)
    asked = sent.where("shard >= 0").groupBy("shard").cogroup(line_index(packed, shards).groupBy("shard"))
    return sure.unionByName(asked.applyInArrow(_ask_shard(min_documents), answer))


def drop_frequent_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """``documents`` without the lines that at least ``min_documents`` of them hold.

    All rows and columns stay. ``n_lines`` and ``n_dropped`` are added, and
    replace columns of these names. The lines kept are joined as they were.
    """
    row, dropped, lines = (free_name(documents, n) for n in ("row", "dropped", "lines"))
    rows = with_row_ids(documents, key, row)
    found = frequent_lines(packed_lines(rows, row, text), min_documents)
    by_row = found.groupBy(F.col("id").alias(row)).agg(F.collect_list("line").alias(dropped))
    split = rows.join(by_row, row, "left").withColumn(lines, F.split(F.coalesce(F.col(text), F.lit("")), "\n"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce(F.col(dropped), F.array().cast("array<int>"))),
        lambda number: F.get(F.col(lines), number),
    )
    return split.withColumns(
        {
            text: F.array_join(kept, "\n"),
            "n_lines": F.size(lines).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(dropped), F.lit(0)).cast("bigint"),
        }
    ).drop(row, dropped, lines)
