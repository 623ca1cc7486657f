"""Fresh, consecutive ids for new rows, computed without a global sort.

Rows flagged for a sequence get ``start + rank`` where ``rank`` is the 1-based
position of their unique integer ``key`` among the flagged rows, in ascending
order. The rank is the sum of three counts, each over a bounded group:

* flagged rows in earlier super-blocks (a window over the super-block totals,
  at most one row per ``width * width`` key values),
* flagged rows in earlier blocks of the same super-block (a window over at
  most ``width`` blocks),
* the row's running position inside its block (a window over at most
  ``width`` rows, since keys are unique integers).

Several sequences over the same rows (for example ids in two tables) are
computed in the same pass. Everything is deterministic, so a task recomputed
after an executor loss gives the same ids.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_WIDTH = 1 << 16


def assign_ids(
    df: DataFrame,
    key: str,
    sequences: Mapping[str, tuple[Column, Column]],
    width: int = BLOCK_WIDTH,
) -> DataFrame:
    """Add one id column per sequence.

    ``sequences`` maps an output column to ``(flag, start)``: rows where
    ``flag`` is true get ``start`` + their rank among flagged rows; other rows
    get NULL. ``key`` must be unique among flagged rows.
    """
    names = list(sequences)
    seq = range(len(names))
    flags = [F.coalesce(sequences[n][0], F.lit(False)).cast("bigint").alias(f"_f{i}") for i, n in enumerate(names)]
    keyed = df.select("*", F.expr(f"CAST(floor(`{key}` / {int(width)}) AS BIGINT) AS _block"), *flags)
    blocks = (
        keyed.groupBy("_block")
        .agg(*[F.expr(f"sum(_f{i}) AS _n{i}") for i in seq])
        .selectExpr("*", f"CAST(floor(_block / {int(width)}) AS BIGINT) AS _super")
    )
    earlier = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    supers = (
        blocks.groupBy("_super")
        .agg(*[F.expr(f"sum(_n{i}) AS _s{i}") for i in seq])
        .selectExpr("_super", *[f"coalesce(sum(_s{i}) OVER (ORDER BY _super {earlier}), 0) AS _so{i}" for i in seq])
    )
    offsets = (
        blocks.selectExpr(
            "_block",
            "_super",
            *[f"coalesce(sum(_n{i}) OVER (PARTITION BY _super ORDER BY _block {earlier}), 0) AS _bo{i}" for i in seq],
        )
        .join(supers, "_super")
        .selectExpr("_block", *[f"_so{i} + _bo{i} AS _o{i}" for i in seq])
    )
    running = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    positioned = keyed.selectExpr(
        "*", *[f"sum(_f{i}) OVER (PARTITION BY _block ORDER BY `{key}` {running}) AS _p{i}" for i in seq]
    ).join(offsets, "_block")
    ids = [
        F.when(F.col(f"_f{i}") == 1, (sequences[n][1] + F.col(f"_o{i}") + F.col(f"_p{i}")).cast("bigint")).alias(n)
        for i, n in enumerate(names)
    ]
    return positioned.select(*df.columns, *ids)
