"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

The score of two rows is the inner product of their vectors, made whole by
``floor(SCALE * x)``. An anchor's positives are its best rows of the same label.
Its hard negatives for a positive are the best rows of other labels whose score
lies in a window below the positive's.

Most pairs needn't be scored. Every row keeps its angles to a few reference
directions. By the triangle inequality, the angle between an anchor and a row is
at least the difference and at most the sum of their angles to any reference.
Rows that lie close together form a tile, so the angles of a whole tile bound the
cosine, and with the norms the score, of all its rows. Only tiles whose bounds
overlap what an anchor still wants are scored, in exact whole numbers. How much
that saves depends on the data: tight clusters are left out, and vectors spread
evenly over a space of many dimensions are nearly all scored.

Anchors meet rows in blocks of bounded size, so no task holds all of either.

Rows without an id or a label, and vectors that are NULL or hold a component that
is NULL, infinite or no number take no part. Of rows with the same id the least
one (by label, then vector) counts. A shorter vector is continued with zeros. Of
equal scores the smaller id comes first. Scores beyond 64 bits are cut to that range.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.sources.scratch import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least and at most this percentage of the positive.
WINDOW = (50, 95)

REFERENCES = 16
TILE_ROWS = 256
#: Vector components in a block of rows, and in a block of anchors.
BLOCK_VALUES = 1 << 19
ANCHOR_VALUES = 1 << 18
#: Anchors scored against a tile at a time, which bounds the memory for their scores.
SCORED_ANCHORS = 1024

#: More than the rounding errors of an angle, and of a score as a share of both norms.
ANGLE_SLACK, SCORE_SLACK = 1e-6, 1e-9
#: Scores below this are exact as floating-point numbers and leave room for a rank in 64 bits.
EXACT = 2.0**44
NONE = np.iinfo(np.int64).min


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, continued with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _angles(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    lengths = np.maximum(norms[:, None] * np.linalg.norm(references, axis=1), np.finfo(float).tiny)
    return np.arccos(np.clip(vectors @ references.T / lengths, -1, 1))


def _measured(table: pa.Table, references: np.ndarray) -> pa.Table:
    """``table`` with whole vectors, their norms and their angles to the references."""
    vectors = np.floor(SCALE * _matrix(table.column("vector"), references.shape[1]))
    norms = np.linalg.norm(vectors, axis=1)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]) for x in (vectors, _angles(vectors, norms, references))]
    return table.drop_columns("vector").append_column("vector", lists[0]).append_column("norm", pa.array(norms)).append_column("angles", lists[1])


class _Block:
    """Some rows in the order of their ids."""

    def __init__(self, table: pa.Table) -> None:
        self.table = table.sort_by("id")
        self.ids = self.table.column("id").combine_chunks()
        self.labels = self.table.column("label").combine_chunks().dictionary_encode()
        self.norms = self.table.column("norm").to_numpy()
        self.vectors, self.angles = (
            self.table.column(c).combine_chunks().flatten().to_numpy().reshape(len(table), -1) for c in ("vector", "angles")
        )

    def tiles(self) -> Iterator[np.ndarray]:
        """Rows that lie close together: nearest to the same reference and about as far from it."""
        nearest = self.angles.argmin(axis=1)
        order = np.lexsort((self.angles[np.arange(len(nearest)), nearest], nearest))
        for start in range(0, len(order), TILE_ROWS):
            yield order[start : start + TILE_ROWS]


def score_bounds(anchors: _Block, rows: _Block, tile: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest score that any row of the tile can have with each anchor."""
    own = anchors.angles
    low, high = rows.angles[tile].min(axis=0), rows.angles[tile].max(axis=0)
    least = np.maximum(low - own, own - high).max(axis=1) - ANGLE_SLACK
    most = np.minimum(own + high, 2 * np.pi - own - low).min(axis=1) + ANGLE_SLACK
    cosines = np.cos(np.clip(np.stack([most, least]), 0, np.pi))
    scores = cosines[:, :, None] * (anchors.norms[:, None] * np.array([rows.norms[tile].min(), rows.norms[tile].max()]))
    slack = 1 + SCORE_SLACK * anchors.norms * rows.norms[tile].max()
    return scores[0].min(axis=1) - slack, scores[1].max(axis=1) + slack


def _scores(anchors: np.ndarray, rows: np.ndarray, bound: float) -> np.ndarray:
    """Exact inner products of whole vectors; beyond ``EXACT`` with Python's own whole numbers."""
    if bound < EXACT:
        return anchors @ rows.T
    whole = np.frompyfunc(int, 1, 1)
    return whole(anchors) @ whole(rows).T


def _merged(best: np.ndarray, asking: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest keys of each line of ``best`` and of those ``keys`` that belong to it: ``asking`` holds their lines, in rising order."""
    place = np.arange(len(asking)) - np.searchsorted(asking, asking)
    listed = np.full((len(best), place.max(initial=-1) + 1), NONE, dtype=best.dtype)
    listed[asking, place] = keys
    keep, both = best.shape[1], np.concatenate([best, listed], axis=1)
    both = np.sort(both, axis=1) if best.dtype == object else np.partition(both, -keep, axis=1)
    return np.sort(both[:, -keep:], axis=1)


def best_rows(anchors: _Block, rows: _Block, low: np.ndarray, high: np.ndarray, same: bool, keep: int) -> np.ndarray:
    """Rows of ``anchor``, ``window``, ``row`` and ``score``: the best rows in each score window of each anchor.

    ``low`` and ``high`` have one column for each window. ``same`` asks for
    other rows of the anchor's label, otherwise rows of other labels are searched.
    """
    labels = anchors.labels.dictionary.to_pylist()
    known = {label: i for i, label in enumerate(labels)}
    row_labels = np.array([known.get(x, -1) for x in rows.labels.dictionary.to_pylist()], dtype=np.int64)[rows.labels.indices.to_numpy()]
    anchor_labels = anchors.labels.indices.to_numpy()
    row_ids, anchor_ids = (x.ids.to_numpy(zero_copy_only=False) for x in (rows, anchors))
    total = len(row_ids)
    bound = float(anchors.norms.max(initial=0)) * float(rows.norms.max(initial=0))
    kind = np.int64 if bound < EXACT else object
    # A key holds the score and, below it, how far the row stands from the end: the highest key comes first.
    best = np.full((*low.shape, keep), NONE, dtype=kind)
    for tile in rows.tiles():
        least, most = score_bounds(anchors, rows, tile)
        worst = np.where(best[:, :, 0] == NONE, -np.inf, (best[:, :, 0] // total).astype(float))
        needed = np.maximum(low, worst)
        wanted = np.flatnonzero(((most[:, None] >= needed) & (least[:, None] <= high)).any(axis=1))
        lowest, highest = np.where(low <= high, needed, np.inf).min(axis=1), high.max(axis=1)
        for start in range(0, len(wanted), SCORED_ANCHORS):
            some = wanted[start : start + SCORED_ANCHORS]
            scores = _scores(anchors.vectors[some], rows.vectors[tile], bound)
            # Few rows lie in any window and beat the anchor's best so far. Only these are ranked.
            rough = scores.astype(float, copy=False)
            fits = (rough >= lowest[some, None]) & (rough <= highest[some, None])
            asking, column = np.nonzero(fits & ((anchor_labels[some, None] == row_labels[tile]) == same))
            other = row_ids[tile[column]] != anchor_ids[some[asking]]
            asking, column = asking[other], column[other]
            scores = scores[asking, column].astype(kind)
            keys = scores * total + (total - 1 - tile[column])
            for w in range(low.shape[1]):
                fits = (scores >= low[some[asking], w]) & (scores <= high[some[asking], w])
                best[some, w] = _merged(best[some, w], asking[fits], keys[fits])
    anchor, window, _ = np.nonzero(best != NONE)
    keys = best[best != NONE]
    scores = np.clip(keys // total, NONE, np.iinfo(np.int64).max).astype(np.int64)
    return np.stack([anchor, window, (total - 1 - keys % total).astype(np.int64), scores], axis=1)


def _positives(keep: int, references: np.ndarray) -> Callable:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """The best rows of the anchors' own labels in one block."""
        a, r = _Block(_measured(anchors, references)), _Block(_measured(rows, references))
        everything = np.full((len(a.ids), 1), np.inf)
        found = best_rows(a, r, -everything, everything, True, keep)
        return pa.table({"anchor_id": a.ids.take(found[:, 0]), "positive_id": r.ids.take(found[:, 2]), "positive_score": found[:, 3]})

    return find


def _negatives(keep: int, references: np.ndarray) -> Callable:
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """The best rows of other labels in one block, for each positive of each anchor."""
        a, r = _Block(_measured(anchors, references)), _Block(_measured(rows, references))
        positives = a.table.column("positives").combine_chunks()
        offsets, listed = positives.offsets.to_numpy(), positives.flatten()
        low, high = (np.full((len(a.ids), int(np.diff(offsets).max(initial=1))), x, dtype=np.int64) for x in (1, 0))
        held = np.arange(low.shape[1]) < np.diff(offsets)[:, None]
        low[held], high[held] = listed.field("low").to_numpy(), listed.field("high").to_numpy()
        found = best_rows(a, r, low, high, False, keep)
        positive = listed.take(offsets[found[:, 0]] + found[:, 1])
        return pa.table(
            {
                "anchor_id": a.ids.take(found[:, 0]),
                "positive_id": positive.field("positive_id"),
                "positive_score": positive.field("positive_score"),
                "negative_id": r.ids.take(found[:, 2]),
                "negative_score": found[:, 3],
            }
        )

    return find


def _usable(embeddings: DataFrame, anchor: Column, key: str, vector: str, label: str) -> DataFrame:
    # Single-precision vectors stay so until they are compared, at half the bytes.
    number = "float" if embeddings.select(vector).dtypes[0][1] == "array<float>" else "double"
    # NULL if the vector lacks the value but holds a NULL. Unlike a lambda over the components, this is compiled.
    finite = ~reduce(or_, (F.array_contains("vector", F.lit(x).cast(number)) for x in (math.nan, math.inf, -math.inf)))
    rows = embeddings.select(
        F.col(key).alias("id"), F.col(label).alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
        F.col(vector).cast(f"array<{number}>").alias("vector"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    rows = materialize(rows)
    if rows.groupBy("id").count().where("count > 1").isEmpty():
        return rows
    first = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    return materialize(first.select("id", "row.label", "row.anchor", "row.vector"))


def _ranked(found: DataFrame, group: str, score: str, key: str, keep: int) -> DataFrame:
    """The first ``keep`` rows of each group by falling score, then key, with their ``rank``."""
    return found.selectExpr("*", f"row_number() OVER (PARTITION BY {group} ORDER BY {score} DESC, {key}) AS rank").where(f"rank <= {keep}")


def mine_hard_negatives(
    embeddings: DataFrame,
    anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """The hard negatives of every row where ``anchor`` holds, for each of its positives.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    rows = _usable(embeddings, anchor, key, vector, label)
    count, anchors, width = rows.agg(F.count("*"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    width = max(1, width or 0)
    nearby = rows.orderBy(F.xxhash64("id")).limit(REFERENCES).select("vector").collect()
    references = _matrix(pa.array([r.vector for r in nearby] or [[0.0]], pa.list_(pa.float64())), width)
    fields = {f.name: f.dataType.simpleString() for f in rows.schema}
    row_blocks, anchor_blocks = -(-count * width // BLOCK_VALUES) or 1, -(-anchors * width // ANCHOR_VALUES) or 1
    dealt, every = "int(pmod(xxhash64(id), {})) AS {}", "explode(sequence(0, {} - 1)) AS {}"
    searched = rows.selectExpr("*", dealt.format(row_blocks, "part"), every.format(anchor_blocks, "share")).groupBy("part", "share")

    def search(asking: DataFrame, find: Callable, schema: str) -> DataFrame:
        placed = asking.selectExpr(*[f"{c} AS {c}" for c in asking.columns], every.format(row_blocks, "part"), dealt.format(anchor_blocks, "share"))
        return placed.groupBy("part", "share").cogroup(searched).applyInArrow(find, schema)

    asking = rows.where("anchor")
    pairs = f"anchor_id {fields['id']}, positive_id {fields['id']}, positive_score bigint"
    best = _ranked(search(asking, _positives(positives, references), pairs), "anchor_id", "positive_score", "positive_id", positives)
    low, high = window
    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(
            F.struct(
                "positive_id",
                "positive_score",
                F.ceil(F.expr(f"CAST(positive_score AS DECIMAL(19, 0)) * {low} / 100")).cast("bigint").alias("low"),
                F.floor(F.expr(f"CAST(positive_score AS DECIMAL(19, 0)) * {high} / 100")).cast("bigint").alias("high"),
            )
        ).alias("positives")
    )
    found = search(asking.join(wanted, "id"), _negatives(negatives, references), f"{pairs}, negative_id {fields['id']}, negative_score bigint")
    hard = _ranked(found, "anchor_id, positive_id", "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
