"""Load a corrected attribute sheet back into the attribute-value tables.

The sheet shows one value for each product and attribute; the tables hold it as a
default row or as a row of the store. A corrected value is written to the store's own row, so
that defaults and other stores keep theirs, and only values that changed are written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.config import PRODUCT_ENTITY_TYPE, SHEET_CODES, STORE_VIEW
from shoplake.operators.eav import attribute_ids
from shoplake.operators.ids import assign_ids
from shoplake.operators.sheet import multi_store_attribute_sheet
from shoplake.sources.scratch import materialize
from shoplake.sources.tables import VALUE_TABLES, ShopTables

UPDATE, INSERT = "update", "insert"


def sheet_by_id(t: ShopTables, codes: Sequence[str] = SHEET_CODES, store_id: int = STORE_VIEW) -> DataFrame:
    """The attribute sheet of one store view, keyed by ``entity_id``."""
    return multi_store_attribute_sheet(t, codes, (store_id,)).drop("store_id")


def _changed_values(t: ShopTables, corrected: DataFrame, attributes: dict[str, int], store_id: int) -> DataFrame:
    """``entity_id``, ``attribute_id``, ``attribute_code``, ``old`` and ``new`` of values of one type that differ."""
    codes = list(attributes)
    now = sheet_by_id(t, SHEET_CODES, store_id).select("entity_id", *[F.col(c).alias(f"_old_{c}") for c in codes])
    values = F.array(
        *[
            F.struct(F.lit(a).cast("bigint").alias("attribute_id"), F.lit(c).alias("attribute_code"), F.col(f"_old_{c}").alias("old"), F.col(c).cast(now.schema[f"_old_{c}"].dataType).alias("new"))
            for c, a in attributes.items()
        ]
    )
    return now.join(corrected.select("entity_id", *codes), "entity_id").select("entity_id", F.inline(values)).where("NOT old <=> new")


def import_sheet(t: ShopTables, corrected: DataFrame, store_id: int = STORE_VIEW) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write the changed values of ``corrected`` (``entity_id`` and the sheet's columns) to one store's rows.

    Returns what was written, and the value tables with it. A value goes to the store's row
    with the highest ``value_id``, or to a new row above all ids of its table.
    Products that the sheet lacks are left alone.
    """
    found = attribute_ids(t["eav_attribute"], SHEET_CODES, PRODUCT_ENTITY_TYPE)
    written, tables = None, {}
    for backend in sorted({kind for _, kind in found.values()}):
        attributes = {c: found[c][0] for c in SHEET_CODES if c in found and found[c][1] == backend}
        rows = t[VALUE_TABLES[backend]]
        own = (
            rows.where((F.col("store_id") == store_id) & F.col("attribute_id").isin(list(attributes.values())))
            .groupBy("entity_id", "attribute_id")
            .agg(F.max("value_id").alias("held_id"))
        )
        ids = list(attributes.values())
        place = F.array_position(F.array(*[F.lit(a).cast("bigint") for a in ids]), F.col("attribute_id"))
        changed = _changed_values(t, corrected, attributes, store_id).join(own, ["entity_id", "attribute_id"], "left")
        last = F.coalesce(rows.select(F.max("value_id")).scalar(), F.lit(0))
        # One whole number for each product and attribute puts new rows in order.
        keyed = materialize(changed.select("*", (F.col("entity_id") * len(ids) + place).alias("_key"), last.alias("_last")))
        numbered = assign_ids(keyed, "_key", {"new_id": (F.col("held_id").isNull(), F.col("_last"))})
        values = materialize(numbered.withColumn("value_id", F.coalesce("held_id", "new_id")))
        replaced = rows.join(values.where("held_id IS NOT NULL").select("value_id", "new", F.lit(True).alias("_hit")), "value_id", "left").withColumn(
            "value", F.when(F.col("_hit"), F.col("new")).otherwise(F.col("value"))
        )
        added = values.where("held_id IS NULL").select(
            "value_id", F.lit(PRODUCT_ENTITY_TYPE).alias("entity_type_id"), "attribute_id", F.lit(store_id).alias("store_id"), "entity_id", F.col("new").alias("value")
        )
        tables[VALUE_TABLES[backend]] = replaced.select(rows.columns).unionByName(added)
        report = values.select(
            "entity_id",
            "attribute_code",
            F.when(F.col("held_id").isNull(), INSERT).otherwise(UPDATE).alias("action"),
            "value_id",
            F.col("old").cast("string").alias("old_value"),
            F.col("new").cast("string").alias("new_value"),
        )
        written = report if written is None else written.unionByName(report)
    return written, tables
