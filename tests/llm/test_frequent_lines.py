"""Frequent lines against a plain count, on rows made up here, and the perfect hash behind them."""

import random
import re

import numpy as np
import pytest

from shoplake.llm import frequent_lines as fl
from shoplake.llm.perfect_hash import PerfectHash

WHITE = " \t\n\v\f\r"


def made_up_rows():
    rng = random.Random(5)
    common = ["Accept ALL cookies", "  © Ärger 2020\t", "menu"]
    rows = [None, "", "\n\n", " \t\n x", "menu", "MENU\nmenu\n menu ", "menu\n" * 400, "x" * 300_000 + "\nmenu", "a\r\nmenu\r\n"]
    for i in range(60):
        lines = [f"line {rng.randrange(40)}" for _ in range(rng.randrange(6))] + rng.sample(common, rng.randrange(4)) + [""] * (i % 3)
        rng.shuffle(lines)
        rows.append("\n".join(lines))
    return rows + rows[-5:]


def expected(rows, least):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(WHITE))
    texts = [(t or "").split("\n") for t in rows]
    documents = {}
    for lines in texts:
        for k in {key(x) for x in lines}:
            documents[k] = documents.get(k, 0) + 1
    kept = [[x for x in lines if not key(x) or documents[key(x)] < least] for lines in texts]
    return [("\n".join(k), len(lines), len(lines) - len(k)) for k, lines in zip(kept, texts, strict=True)]


@pytest.mark.parametrize("shard", [fl.SHARD_LINES, 50])
def test_lines_of_many_documents_are_dropped(spark, monkeypatch, shard):
    monkeypatch.setattr(fl, "SHARD_LINES", shard)
    rows = made_up_rows()
    schema = "doc_id bigint, text string, _row string, lines int, n_lines int"
    documents = spark.createDataFrame([(i, t, "mine", 1, 2) for i, t in enumerate(rows)], schema).repartition(3)
    found = fl.drop_frequent_lines(documents)
    assert found.columns == [*documents.columns, "n_dropped"]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found.collect()}
    assert [got[i] for i in range(len(rows))] == expected(rows, fl.MIN_DOCUMENTS)
    assert {r._row for r in found.collect()} == {"mine"}


def test_repeated_and_missing_ids_are_judged_row_by_row(spark):
    rows = [(1, "menu\nown text"), (1, "other"), (None, "menu"), (None, "menu\nkept")]
    found = fl.drop_frequent_lines(spark.createDataFrame(rows, "doc_id int, text string"), min_documents=3)
    assert sorted(map(str, found.collect())) == sorted(
        f"Row(doc_id={i}, text={t!r}, n_lines={n}, n_dropped={d})"
        for i, t, n, d in [(1, "own text", 2, 1), (1, "other", 1, 0), (None, "", 1, 1), (None, "kept", 2, 1)]
    )
    assert fl.drop_frequent_lines(spark.createDataFrame([], "doc_id int, text string")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 70_000])
def test_every_key_has_its_own_place(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, dtype=np.uint64))
    built = PerfectHash.of(keys)
    stored = PerfectHash(built.sizes, built.bits)
    assert sorted(stored.places(keys).tolist()) == list(range(len(keys)))
    assert len(built.bits) <= 8 + len(keys) * 5 / 8 + 16
