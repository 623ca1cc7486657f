"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function numbers the shingles (runs of five words); the ``k`` smallest
numbers of a document are its sketch. The steps:

1. Documents with equal shingle sets form a class; one member stands for it.
2. Inverted lists of the retained values show which sketches overlap. Two
   documents of Jaccard similarity 0.75 share about three quarters of the ``k``
   values. As a pair that shares half of them also shares one of the rarest
   half, only that half of each sketch is looked up: a passage that many
   documents quote brings no candidates.
3. Documents that meet in a list are gathered into candidate groups. Pages made
   from one template meet too, although they are less similar. So the members of
   a large group are looked up again with a much longer sketch. Its estimate is
   closer, so the rarest three tenths do, and those are a page's own words. What
   is still large is cut into blocks, and each pair of blocks is one piece of work.
4. Inside, documents whose rarest quarter of shingles occurs nowhere else are left
   out, which is exact. For the others, the overlap of the two sketches estimates the similarity of every
   pair, and pairs that may reach the threshold are verified on their full
   shingle sets. Pairs that earlier links already connect are skipped, so the
   links written are fewer than the documents.

A document without words is linked with nothing. Rows with a NULL id are kept
and take part in no group. Rows that repeat an id are compared text by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.components import components
from shoplake.llm.row_ids import free_name, with_row_ids, without_rows
from shoplake.llm.words import FOLDED_WORDS, batches_by_size, sequence_codes, word_codes
from shoplake.sources.scratch import materialize

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
#: Values in the sketches by which large candidate groups are looked up again.
LONG_SKETCH = 2048
#: Share of its retained values that a document has in common with one of similarity 0.75: lower for the short
#: sketch, which is less exact. A pair has fewer with a chance of at most 5e-6.
COMMON, LONG_COMMON = 0.5, 0.7
#: Linked if 100 * intersection >= THRESHOLD * union.
THRESHOLD = 75
#: Shingles in a block of a candidate group, on average; a short document counts as LEAST_SHINGLES.
BLOCK_SHINGLES = 1_000_000
LEAST_SHINGLES = 200
#: Text bytes handled at a time inside a task.
BATCH_BYTES = 4 << 20
#: Standard deviations by which an estimate may miss the threshold and still be verified: a true pair is lost with a chance of 2e-6.
MARGIN = 5.0


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted shingle numbers of each text; fewer than five words are one shingle, no words none."""
    for start, stop in batches_by_size(texts, BATCH_BYTES):
        codes, first = word_codes(texts.slice(start, stop - start), FOLDED_WORDS)
        shingles = sequence_codes(codes, SHINGLE_WORDS)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            else:
                yield sequence_codes(codes[a:b], b - a) if b > a else codes[:0]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, xors, sketches = [], [], [], []
        for s in shingle_sets(batch.column(1)):
            sizes.append(len(s))
            sums.append(np.add.reduce(s))
            xors.append(np.bitwise_xor.reduce(s * np.uint64(0x9E3779B97F4A7C15) ^ (s >> np.uint64(29))))
            sketches.append(s[:SKETCH_SIZE].tobytes())
        digests = [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in (sums, xors)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), *digests, pa.array(sketches, pa.binary())],
            ["id", "n_shingles", "digest_a", "digest_b", "sketch"],
        )


SAME_SET = ["n_shingles", "digest_a", "digest_b"]


PACKED = "bucket int, values binary, ids binary, sizes binary"


def _long_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _with_sets(batches):
        sketches = [s.as_py()[: 8 * LONG_SKETCH] for s in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketches, pa.binary())], ["id", "sketch"])


def _scattered(buckets: int, long: bool = False):
    """Retained values of many sketches, packed by bucket: one row for each bucket and batch."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _long_sketches(batches) if long else batches:
            sketches = [np.frombuffer(x, dtype=np.uint64) for x in batch.column(1).to_pylist()]
            if not sketches:
                continue
            sizes = np.array([len(s) for s in sketches])
            values = np.concatenate(sketches)
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64), sizes)
            sizes = np.repeat(sizes.astype(np.uint16), sizes)
            # The smallest hash values are retained, so their high bits say little.
            bucket = (values % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            found, starts = np.unique(bucket[order], return_index=True)
            parts = [np.split(x[order], starts[1:]) for x in (values, ids, sizes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int32()), *[pa.array([x.tobytes() for x in part], pa.binary()) for part in parts]],
                ["bucket", "values", "ids", "sizes"],
            )

    return scatter


def _shared(table: pa.Table) -> pa.Table:
    """Inverted lists of one bucket, without the values that a single sketch retains."""
    values, ids, sizes = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
        for name, kind in (("values", np.uint64), ("ids", np.int64), ("sizes", np.uint16))
    )
    _, where, counts = np.unique(values, return_inverse=True, return_counts=True)
    held_by = counts[where]
    shared = held_by > 1
    return pa.table(
        {
            "id": ids[shared],
            "value": values[shared].view(np.int64),
            "held_by": held_by[shared].astype(np.int64),
            "size": sizes[shared].astype(np.int32),
        }
    )


def _meeting(packed: DataFrame, common: float) -> DataFrame:
    """``id`` and ``group`` of the documents that may have the share ``common`` of their retained values in common with another."""
    shared = packed.groupBy("bucket").applyInArrow(_shared, "id bigint, value bigint, held_by bigint, size int")
    # Values that no other sketch holds are the rarest, so they use up their part of the values to look up.
    rarest = (
        shared.groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("held_by", "value"))).alias("values"), F.min("size").alias("size"))
        .selectExpr("id", f"explode(slice(values, 1, greatest(0, size(values) - int(ceil(size * {common}D)) + 1))) AS held")
        .selectExpr("id", "held.value AS value")
    )
    lists = materialize(rarest)
    leaders = lists.groupBy("value").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    met = components(lists.join(leaders, "value"), "id", "leader")
    return met.selectExpr("node AS id", "component AS group").union(met.select("component", "component").distinct())


def candidate_groups(classes: DataFrame) -> DataFrame:
    """``id`` and ``group`` of the classes whose ``sketch`` may agree enough with another's."""
    buckets = 4 * int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _meeting(classes.select("id", "sketch").mapInArrow(_scattered(buckets), PACKED), COMMON)


def finer_groups(rows: DataFrame) -> DataFrame:
    """Candidate groups of the documents ``id`` and ``text``, by long sketches."""
    buckets = 16 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _meeting(rows.select("id", "text").mapInArrow(_scattered(buckets, long=True), PACKED), LONG_COMMON)


def _in_blocks(groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """The members of ``groups``, dealt to the ``blocks`` of their group."""
    members = groups.join(sizes.select("id", "n_shingles").distinct(), "id")
    blocks = members.groupBy("group").agg(
        F.expr(f"int(ceil(sum(greatest(n_shingles, {LEAST_SHINGLES})) / {BLOCK_SHINGLES}))").alias("blocks")
    )
    placed = members.join(blocks, "group").selectExpr("id", "group", "blocks", "int(pmod(xxhash64(id), blocks)) AS side")
    return materialize(placed.distinct())


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the text, by the shingle set."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        for start, stop in batches_by_size(texts, BATCH_BYTES):
            rows = batch.slice(start, stop - start)
            sets = pa.array([s.tobytes() for s in shingle_sets(rows.column(batch.num_columns - 1))], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], sets], [*batch.schema.names[:-1], "shingles"])


def _with_partners(sets: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Positions of the sets that have one of their rarest members in common with another's.

    Two sets of similarity THRESHOLD and more always do, if each gives all but
    that share of its members, and one more. ``counts`` tells how many sets hold a member.
    """
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    rarest = [np.sort(rank[s])[: len(s) + 1 - -(-THRESHOLD * len(s) // 100)] for s in sets]
    members = np.concatenate(rarest)
    shared = np.bincount(members, minlength=1)[members] > 1
    return np.flatnonzero(np.logical_or.reduceat(shared, np.cumsum([0, *map(len, rarest[:-1])])))


def _links(table: pa.Table) -> pa.Table:
    """Links between the documents of a pair of blocks that connect all those of similarity THRESHOLD and more."""
    ids = table.column("id").to_numpy()
    sides = table.column("side").to_numpy()
    sets = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in table.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    _, numbered = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    full = [numbered[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    partnered = _with_partners(full, np.bincount(numbered))
    if not len(partnered):
        return pa.table({"a": ids[:0], "b": ids[:0]})
    ids, sides, sizes, full = ids[partnered], sides[partnered], sizes[partnered], [full[i] for i in partnered.tolist()]
    # As the numbers keep the order of the hash values, a sketch is the start of a set.
    sketch = np.concatenate([f[:SKETCH_SIZE] for f in full])
    starts = np.concatenate([[0], np.cumsum(np.minimum(sizes, SKETCH_SIZE))[:-1]])
    everything = len(numbered)
    reach = np.array([f[SKETCH_SIZE - 1] if len(f) > SKETCH_SIZE else everything for f in full])
    mark = np.zeros(everything + 1, dtype=np.int32)
    parent = np.arange(len(ids))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    two_blocks = len(np.unique(sides)) > 1
    found = []
    for a in range(len(ids) - 1):
        # Both sketches are complete up to the smaller reach: there, overlap and union are those of the union's sketch.
        mark[full[a][:SKETCH_SIZE]] = 1
        overlap = np.add.reduceat(mark[sketch], starts)[a + 1 :]
        mark[full[a][:SKETCH_SIZE]] = 0
        theirs = np.add.reduceat((sketch <= reach[a]).astype(np.int32), starts)[a + 1 :]
        mine = np.searchsorted(full[a][:SKETCH_SIZE], reach[a + 1 :], side="right")
        union = mine + theirs - overlap
        complete = (reach[a] == everything) & (reach[a + 1 :] == everything)
        slack = np.where(complete, 0, MARGIN * np.sqrt(THRESHOLD * (100 - THRESHOLD) / np.maximum(union, 1)))
        near = 100 * overlap >= (THRESHOLD - slack) * union
        if two_blocks:
            near &= sides[a + 1 :] != sides[a]
        partners = np.flatnonzero(near) + a + 1
        if not len(partners):
            continue
        mark[full[a]] = 1
        for b in partners.tolist():
            ra, rb = root(a), root(b)
            if ra != rb:
                common = int(mark[full[b]].sum())
                if 100 * common >= THRESHOLD * (sizes[a] + sizes[b] - common):
                    parent[rb] = ra
                    found.append((a, b))
        mark[full[a]] = 0
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``documents``.

    ``key`` is an integer column. ``component_id`` is the smallest key that
    links lead to, and ``kept`` marks the document that has it.
    """
    rows = documents.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    sketched = materialize(
        rows.mapInArrow(_sketches, "id bigint, n_shingles bigint, digest_a bigint, digest_b bigint, sketch binary")
    )
    classes = sketched.where("n_shingles > 0 AND id IS NOT NULL").groupBy(*SAME_SET).agg(F.min("id").alias("id"), F.first("sketch").alias("sketch"))
    placed = _in_blocks(candidate_groups(classes), sketched)
    large = placed.where("blocks > 1")
    if not large.isEmpty():
        finer = finer_groups(rows.join(large.select("id"), "id", "left_semi"))
        placed = placed.where("blocks = 1").unionByName(_in_blocks(finer, sketched))
    work = placed.selectExpr("id", "group", "side", "explode(sequence(0, blocks - 1)) AS other").selectExpr(
        "id", "group", "side", "least(side, other) AS low", "greatest(side, other) AS high"
    )
    texts = rows.join(placed.select("id").distinct(), "id", "left_semi")
    sets = texts.select("id", "text").mapInArrow(_with_sets, "id bigint, shingles binary").where("length(shingles) > 0")
    links = sets.join(work, "id").groupBy("group", "low", "high").applyInArrow(_links, "a bigint, b bigint")
    linked = components(links, "a", "b").withColumnRenamed("node", "id")
    named = classes.select(*SAME_SET, "id").join(linked, "id", "left").selectExpr(*SAME_SET, "coalesce(component, id) AS component")
    return (
        sketched.select("id", *SAME_SET)
        .join(named, SAME_SET, "left")
        .selectExpr(f"id AS `{key}`", "n_shingles", "CASE WHEN id IS NOT NULL THEN coalesce(component, id) END AS component_id")
        .selectExpr("*", f"coalesce(`{key}` = component_id, true) AS kept")
    )


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: the one with the smallest key.

    Rows are grouped by their texts alone, also if they share a key or have none.
    """
    row = free_name(documents, "row")
    rows = with_row_ids(documents, key, row)
    return without_rows(rows, near_duplicates(rows, row, text).where("NOT kept"), row)
