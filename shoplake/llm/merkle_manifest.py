"""A Merkle manifest of a dataset: proof that a record was in it, unchanged.

Every record is a leaf. The leaves of a group (a source, say) form a tree in the
order of their keys: runs of ``FAN_OUT`` consecutive nodes are hashed together
until one is left, the group's root. The roots of all groups form one more tree,
whose root stands for the whole dataset.

Nodes are stored in an append log, each tree in postorder: a node follows its last
child. Builders take aligned blocks of 4,096 leaves, so each completes whole
subtrees and appends them in one piece. Where a node stands follows from the sizes
of the subtrees before it (``log_position``); a proof reads the siblings of a leaf
from these positions, and no tree is walked.

Digests are SHA-256 in lowercase hexadecimal. A NULL group is a group of its own
and comes first. Records with the same group and key are ordered by their
digest, and each gets a proof; an empty table has no leaves, no log and no root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from shoplake.llm.sharding import number_slots
from shoplake.sources.scratch import materialize

FAN_OUT = 16
#: Levels that a builder completes: it takes FAN_OUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3

PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))
LOG = "tree string, level int, block bigint, first bigint, nodes array<string>"


def record_digest(*columns: Column | str) -> Column:
    """Digest of a record: each value as its length in bytes, a colon and its text; ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def level_sizes(leaves: int) -> list[int]:
    """How many nodes each level of a tree has, from the leaves to the root."""
    sizes = [leaves]
    while sizes[-1] > 1:
        sizes.append(-(-sizes[-1] // FAN_OUT))
    return sizes


def log_position(leaves: int, level: int, index: int) -> int:
    """Where the log of a tree holds node ``index`` of ``level``: the number of nodes completed before it."""
    last_leaf = min((index + 1) * FAN_OUT**level, leaves)
    below = sum(-(-last_leaf // FAN_OUT**lower) for lower in range(level))
    above = sum(index // FAN_OUT**up for up in range(1, len(level_sizes(leaves)) - level))
    return below + index + above


def _digest(nodes: Sequence[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _build_block(level: int, block_levels: int) -> Callable:
    def build(group: tuple, nodes: pa.Table, size: pa.Table) -> pa.Table:
        """Log the subtree over one block of neighbouring nodes of ``level``, each node once its children are done."""
        tree, block = (x.as_py() for x in group)
        runs: list[tuple[int, list[str]]] = []
        if len(size) and len(nodes):
            leaves = size.column("leaves")[0].as_py()
            digests = nodes.sort_by("index").column("digest").to_pylist()
            heights = min(block_levels, len(level_sizes(leaves)) - 1 - level)
            start = block * FAN_OUT**block_levels
            open_runs: list[list[str]] = [[] for _ in range(heights + 1)]
            for i, digest in enumerate(digests, start):
                for height in range(heights + 1):
                    if height:
                        if len(open_runs[height - 1]) < FAN_OUT and i + 1 < start + len(digests):
                            break
                        digest = _digest(open_runs[height - 1])
                        open_runs[height - 1] = []
                    open_runs[height].append(digest)
                    # The lowest nodes of an upper block were logged as the tops of the blocks below.
                    if height or not level:
                        at = log_position(leaves, level + height, i // FAN_OUT**height)
                        if not runs or runs[-1][0] + len(runs[-1][1]) != at:
                            runs.append((at, []))
                        runs[-1][1].append(digest)
        return pa.table(
            {
                "tree": pa.array([tree] * len(runs), pa.string()),
                "level": pa.array([level] * len(runs), pa.int32()),
                "block": pa.array([block] * len(runs), pa.int64()),
                "first": pa.array([at for at, _ in runs], pa.int64()),
                "nodes": pa.array([nodes for _, nodes in runs], pa.list_(pa.string())),
            }
        )

    return build


def _blocks(trees: DataFrame, level: int, block_levels: int) -> DataFrame:
    """Every block of nodes of ``level`` in trees that reach above it, with the number of ``leaves`` of its tree."""
    nodes = f"ceil(leaves / {FAN_OUT**level}D)"
    last = f"bigint(({nodes} - 1) div {FAN_OUT**block_levels})"
    return trees.where(f"{level} = 0 OR {nodes} > 1").selectExpr("tree", "leaves", f"explode(sequence(0L, {last})) AS block")


def append_log(leaves: DataFrame, trees: DataFrame, block_levels: int) -> DataFrame:
    """The stored log of all trees over ``leaves`` (``tree``, ``index``, ``digest``); ``trees`` has the ``leaves`` of each.

    A row holds neighbouring ``nodes`` of a tree's log, from the position ``first``.
    """
    largest = trees.agg(F.max("leaves")).first()[0] or 0
    nodes, level, log = leaves, 0, None
    while True:
        blocks = nodes.withColumn("block", F.expr(f"`index` div {FAN_OUT**block_levels}")).groupBy("tree", "block")
        built = blocks.cogroup(_blocks(trees, level, block_levels).groupBy("tree", "block")).applyInArrow(_build_block(level, block_levels), LOG)
        built = materialize(built)
        log = built if log is None else log.unionByName(built)
        level += block_levels
        if largest <= FAN_OUT**level:
            return log
        tops = built.groupBy("tree", "block").agg(F.max_by(F.element_at("nodes", -1), "first").alias("digest"))
        nodes = tops.select("tree", F.col("block").alias("index"), "digest")


def _run(leaves: int, level: int, own: int) -> range:
    """The nodes that are hashed together with node ``own`` of ``level``, itself included."""
    start = own - own % FAN_OUT
    return range(start, min(start + FAN_OUT, level_sizes(leaves)[level]))


def _upper_siblings(block_levels: int) -> Callable:
    """Log positions of the siblings that all leaves of a block share."""

    def list_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, leaves, block in zip(*(batch.column(c).to_pylist() for c in range(3)), strict=True):
                for level in range(block_levels, len(level_sizes(leaves)) - 1):
                    own = block // FAN_OUT ** (level - block_levels)
                    rows += [(tree, block, level, i > own, log_position(leaves, level, i)) for i in _run(leaves, level, own) if i != own]
            kinds = (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.int64())
            columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["tree", "block", "level", "after", "position"]
            )

    return list_positions


def _prove_block(block_levels: int) -> Callable:
    def read_siblings(rows: pa.Table, log: pa.Table) -> pa.Table:
        """Read the siblings of every leaf from its block's part of the log, and add those above the block."""
        context = log.to_pylist()[0]
        leaves, first, nodes = context["leaves"], context["first"], context["nodes"]
        runs: dict[tuple[int, int], list[str]] = {}
        proofs = []
        for index in rows.column("index").to_pylist():
            proof = []
            for level in range(min(block_levels, len(level_sizes(leaves)) - 1)):
                run, at = divmod(index // FAN_OUT**level, FAN_OUT)
                if (level, run) not in runs:
                    runs[level, run] = [nodes[log_position(leaves, level, i) - first] for i in _run(leaves, level, run * FAN_OUT)]
                siblings = runs[level, run]
                proof.append({"before": "".join(siblings[:at]), "after": "".join(siblings[at + 1 :])})
            proofs.append(proof + context["upper"])
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        roots = {c: pa.array([context[c]] * len(rows), pa.string()) for c in ("subroot", "root")}
        return pa.table({"record": rows.column("record"), **roots, "proof": pa.array(proofs, kind)})

    return read_siblings


def _prove(leaves: DataFrame, trees: DataFrame, log: DataFrame, roots: DataFrame, block_levels: int) -> DataFrame:
    """``record``, ``subroot``, ``root`` and ``proof`` of every leaf.

    ``roots`` has, for each ``tree``, its own root as ``subroot``, the ``root`` above it and the siblings between them as ``above``.
    """
    tops = log.where("level = 0").selectExpr("tree", "first + size(nodes) - 1 AS position", "element_at(nodes, -1) AS digest")
    higher = log.where("level > 0").selectExpr("tree", "first", "posexplode(nodes) AS (at, digest)").selectExpr("tree", "first + at", "digest")
    wanted = _blocks(trees, 0, block_levels).mapInArrow(
        _upper_siblings(block_levels), "tree string, block bigint, level int, after boolean, position bigint"
    )
    text = "array_join(transform(filter(nodes, n -> {} n.after), n -> n.digest), '')"
    path = (
        wanted.join(tops.union(higher), ["tree", "position"])
        .groupBy("tree", "block", "level")
        .agg(F.sort_array(F.collect_list(F.struct("position", "after", "digest"))).alias("nodes"))
        .selectExpr("tree", "block", "level", f"struct({text.format('NOT')} AS before, {text.format('')} AS after) AS step")
        .groupBy("tree", "block")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("level", "step"))), lambda s: s["step"]).alias("path"))
    )
    context = (
        log.where("level = 0")
        .join(_blocks(trees, 0, block_levels), ["tree", "block"])
        .join(path, ["tree", "block"], "left")
        .join(roots, "tree")
        .select("tree", "block", "leaves", "first", "nodes", "subroot", "root", F.concat(F.coalesce("path", F.array().cast(PROOF)), "above").alias("upper"))
    )
    rows = leaves.select("tree", F.expr(f"`index` div {FAN_OUT**block_levels}").alias("block"), "index", "record")
    schema = StructType([leaves.schema["record"], *[StructField(c, StringType()) for c in ("subroot", "root")], StructField("proof", PROOF)])
    return rows.groupBy("tree", "block").cogroup(context.groupBy("tree", "block")).applyInArrow(_prove_block(block_levels), schema)


def _numbered(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves with their ``index`` in their ``tree``, in the order of ``key``, and the number of ``leaves`` of each tree."""
    leaves = number_slots(records.orderBy("tree", "key", "digest"), "tree", "index")
    return materialize(leaves), leaves.groupBy(F.col("tree").alias("tree")).agg(F.count("*").alias("leaves"))


def _tree_roots(log: DataFrame) -> DataFrame:
    return log.groupBy("tree").agg(F.max_by(F.element_at("nodes", -1), "first").alias("subroot"))


@dataclass(frozen=True)
class Manifest:
    """The numbered leaves and the log of all groups, and the same for the tree of their roots."""

    leaves: DataFrame
    trees: DataFrame
    log: DataFrame
    root_leaves: DataFrame
    root_trees: DataFrame
    root_log: DataFrame
    block_levels: int


def build_manifest(records: DataFrame, group: str, key: str, digest: str, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Build the trees over ``records``, which hold the ``digest`` of each record (see ``record_digest``)."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves, trees = _numbered(
        records.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("record"))
    )
    log = append_log(leaves, trees, block_levels)
    roots = _tree_roots(log).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("digest"), F.struct("tree").alias("record"))
    root_leaves, root_trees = _numbered(roots)
    return Manifest(leaves, trees, log, root_leaves, root_trees, append_log(root_leaves, root_trees, block_levels), block_levels)


def prove(manifest: Manifest) -> DataFrame:
    """All records with the ``subroot`` of their group, the ``root`` of the dataset and a ``proof``.

    A proof lists, from the leaf upwards, the digests ``before`` and ``after``
    one's own in each run; ``fold`` leads from a record's digest to the root with it.
    Columns of these names are replaced.
    """
    whole = _tree_roots(manifest.root_log).select("tree", "subroot", F.col("subroot").alias("root"), F.array().cast(PROOF).alias("above"))
    groups = _prove(manifest.root_leaves, manifest.root_trees, manifest.root_log, whole, manifest.block_levels)
    roots = _tree_roots(manifest.log).join(groups.select("record.tree", "root", F.col("proof").alias("above")), "tree")
    proved = _prove(manifest.leaves, manifest.trees, manifest.log, roots, manifest.block_levels)
    added = ("subroot", "root", "proof")
    kept = [F.col("record")[c].alias(c) for c in manifest.leaves.schema["record"].dataType.names if c.lower() not in added]
    return proved.select(*kept, *added)


def fold(digest: str, proof: str) -> Column:
    """The root that a record's digest leads to by its proof."""
    return F.expr(f"aggregate(`{proof}`, `{digest}`, (own, step) -> sha2(concat(step.before, own, step.after), 256))")
