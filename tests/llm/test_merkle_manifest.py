"""The dataset manifest against trees built level by level, on records made up here."""

import hashlib

import pytest

from shoplake.llm import merkle_manifest as mm


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + mm.FAN_OUT]) for i in range(0, len(levels[-1]), mm.FAN_OUT)])
    return levels


def siblings(levels, index):
    out = []
    for nodes in levels[:-1]:
        start = index - index % mm.FAN_OUT
        out.append(("".join(nodes[start:index]), "".join(nodes[index + 1 : start + mm.FAN_OUT])))
        index //= mm.FAN_OUT
    return out


@pytest.mark.parametrize("leaves", [1, 2, 15, 16, 17, 256, 257, 4097, 5000])
def test_log_positions_are_those_of_a_postorder_walk(leaves):
    sizes = mm.level_sizes(leaves)
    walked = []

    def walk(level, index):
        if level:
            for child in range(index * mm.FAN_OUT, min((index + 1) * mm.FAN_OUT, sizes[level - 1])):
                walk(level - 1, child)
        walked.append((level, index))

    walk(len(sizes) - 1, 0)
    assert [mm.log_position(leaves, level, index) for level, index in walked] == list(range(sum(sizes)))


@pytest.mark.parametrize("levels", [3, 1])
def test_every_record_is_proved(spark, levels):
    # Builders of one level work in several tiers even for few records.
    groups = {None: 1, "": 17, "é": 300, **{f"s{i}": i for i in range(1, 18)}}
    rows = [(k, g, f"text {k}" if k % 7 else None, "x") for k, g in enumerate(g for g, n in groups.items() for _ in range(n))]
    records = spark.createDataFrame(rows, "key bigint, source string, text string, root string").repartition(5)
    leaves = records.withColumn("leaf", mm.record_digest("key", "source", "text"))
    proved = mm.prove(mm.build_manifest(leaves, "source", "key", "leaf", levels))
    assert proved.columns == ["key", "source", "text", "leaf", "subroot", "root", "proof"]
    got = {r.key: r for r in proved.withColumn("folded", mm.fold("leaf", "proof")).collect()}
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for key, source, text, _ in rows:
        trees.setdefault(source, []).append((key, digest(value(key), value(source), value(text))))
    order = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([d for _, d in trees[g]]) for g in order}
    top = tree([built[g][-1][0] for g in order])
    assert len(got) == len(rows)
    for at, group in enumerate(order):
        for index, (key, leaf) in enumerate(trees[group]):
            row = got[key]
            proof = siblings(built[group], index) + siblings(top, at)
            assert (row.leaf, row.subroot, row.root, row.folded) == (leaf, built[group][-1][0], top[-1][0], top[-1][0])
            assert [tuple(step) for step in row.proof] == proof


def test_altered_records_and_odd_tables(spark):
    rows = [(1, "a", "kept"), (1, "a", "kept"), (None, "a", None), (2, None, "altered")]
    records = spark.createDataFrame(rows, "key int, source string, text string").withColumn("leaf", mm.record_digest("key", "text"))
    proved = mm.prove(mm.build_manifest(records, "source", "key", "leaf"))
    found = proved.withColumn("text", mm.F.upper("text")).withColumn("now", mm.record_digest("key", "text"))
    assert proved.where(mm.fold("leaf", "proof") == mm.F.col("root")).count() == 4
    assert [r.key for r in found.where(mm.fold("now", "proof") == mm.F.col("root")).collect()] == [None]
    assert mm.prove(mm.build_manifest(records.limit(0), "source", "key", "leaf")).count() == 0
