"""Hard negatives against scoring every pair, on vectors made up here."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<double>, label string, id string"


def brute_force(rows, is_anchor):
    usable = [r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None]
    usable = [(i, [math.floor(Fraction(x) * hn.SCALE) for x in v], y) for i, v, y in usable if all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, v, y in usable if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2] == label][: hn.POSITIVES]:
            low, high = -minus * hn.WINDOW[0], -minus * hn.WINDOW[1]
            fits = [s for s in scored if s[2] != label and low <= -s[0] * 100 <= high][: hn.NEGATIVES]
            out += [(anchor, positive, k + 1, s[1], -minus, -s[0]) for k, s in enumerate(fits)]
    return sorted(out)


def clustered_rows():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.1 * (i % 4)).tolist(), "abc"[i % 3]) for i in range(400)]
    rows += [(500 + i, rows[7][1], "b") for i in range(120)]  # many equal vectors
    nan, inf = math.nan, math.inf
    rows += [(900, None, "a"), (901, [nan] * 12, "a"), (902, [inf] * 12, "a"), (903, [None] * 12, "a"), (904, rows[0][1], None)]
    return rows + [(905, [], "a"), (910, [1.0], "b"), (915, [0.0] * 12, "c"), (None, rows[0][1], "a")]


@pytest.mark.parametrize("values", [hn.BLOCK_VALUES, 1200])
def test_equals_scoring_every_pair(spark, monkeypatch, values):
    monkeypatch.setattr(hn, "BLOCK_VALUES", values)
    monkeypatch.setattr(hn, "ANCHOR_VALUES", values // 4)
    rows = clustered_rows()
    table = spark.createDataFrame([(*r, "mine") for r in rows], SCHEMA)
    found = hn.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    expected = brute_force(rows, lambda i: i % 5 == 0)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_single_precision_vectors_from_an_input_read_once(spark):
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], y) for i, v, y in clustered_rows()]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    schema = SCHEMA.replace("double", "float")
    table = spark.createDataFrame([(*r, "mine") for r in rows], schema).mapInArrow(counted, schema)
    found = hn.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 5 == 0) != []
    assert read.value == len(rows)


def test_far_tiles_are_not_scored(monkeypatch):
    rng = np.random.default_rng(1)
    centres = np.eye(8)
    vectors = np.floor(256 * (centres[np.arange(800) % 8] + rng.normal(size=(800, 8)) * 0.01))
    norms = np.linalg.norm(vectors, axis=1)
    columns = {"id": range(800), "label": [0] * 800, "norm": norms, "vector": vectors.tolist(), "angles": hn._angles(vectors, norms, centres).tolist()}
    block = hn._Block(hn.pa.table(columns))
    monkeypatch.setattr(hn, "TILE_ROWS", 50)
    scored, exact = [], hn._scores
    monkeypatch.setattr(hn, "_scores", lambda a, b, bound: scored.append(len(a) * len(b)) or exact(a, b, bound))
    low, high = np.full((800, 1), 40_000), np.full((800, 1), 90_000)
    assert len(hn.best_rows(block, block, low, high, True, 3)) == 2400
    assert sum(scored) < 800 * 800 / 4
    for tile in block.tiles():
        least, most = hn.score_bounds(block, block, tile)
        true = block.vectors @ block.vectors[tile].T
        assert (true.min(axis=1) >= least).all() and (true.max(axis=1) <= most).all()


def test_only_rows_that_beat_the_best_so_far_are_ranked(monkeypatch):
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.normal(size=(2000, 8)))
    norms = np.linalg.norm(vectors, axis=1)
    columns = {"id": range(2000), "label": [i % 2 for i in range(2000)], "norm": norms, "vector": vectors.tolist(), "angles": hn._angles(vectors, norms, np.eye(8)).tolist()}
    block = hn._Block(hn.pa.table(columns))
    ranked, merged = [], hn._merged
    monkeypatch.setattr(hn, "SCORED_ANCHORS", 300)
    monkeypatch.setattr(hn, "_merged", lambda best, asking, keys: ranked.append(len(keys)) or merged(best, asking, keys))
    high = np.full((2000, 1), 300_000)
    found = hn.best_rows(block, block, -high, high, False, 3)
    scores = vectors @ vectors.T
    fits = (np.abs(scores) <= 300_000) & (np.arange(2000)[:, None] % 2 != np.arange(2000) % 2)
    assert found[:, 3].reshape(2000, 3).tolist() == np.sort(np.where(fits, scores, -np.inf), axis=1)[:, -3:].tolist()
    assert sum(ranked) < fits.sum() / 3


def test_huge_components_repeated_ids_and_empty_tables(spark):
    rows = [(i, [2.0**20 * (i % 7 + 1), float(i)], "ab"[i % 2]) for i in range(30)]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = hn.mine_hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, lambda i: i % 5 == 0) != []
    beyond = table.withColumn("embedding", F.transform("embedding", lambda x: x * 2.0**40))
    assert hn.mine_hard_negatives(beyond, F.lit(True)).count() == 0
    repeated = table.where("vec_id < 20").union(table.where("vec_id < 9"))
    assert hn.mine_hard_negatives(repeated, F.lit(True)).groupBy("anchor_id", "positive_id", "rank").count().where("count > 1").isEmpty()
    assert hn.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
