"""Entity-attribute-value resolution.

Product attributes live in four long tables, one per value type, with one row
per (entity, attribute, store). Store 0 holds the default and a store view's
row overrides it *when the row exists*, even if its value is NULL. Of rows
sharing entity, attribute and store, the one with the highest ``value_id``
counts.

Every resolver here is a single grouped aggregate per value table, keyed on
``entity_id``: each scope is carried as ``max(struct(value_id, value))``, which
keeps the newest row of the scope and tells a missing row (NULL struct) from a
NULL value (struct with a NULL field). The outputs of all value tables are hash
partitioned on ``entity_id``, so joining them to the product table needs no
further shuffle of the value side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.config import DEFAULT_STORE, PRODUCT_ENTITY_TYPE


def attribute_lookup(
    eav_attribute: DataFrame, codes: Sequence[str], entity_type_id: int = PRODUCT_ENTITY_TYPE
) -> DataFrame:
    """One row per requested code that exists for the entity type: code, id and value table.

    Codes compare exactly, case included; a code of another entity type never matches.
    """
    return eav_attribute.where(
        (F.col("entity_type_id") == F.lit(entity_type_id)) & F.col("attribute_code").isin(list(codes))
    ).select("attribute_code", "attribute_id", "backend_type")


def attribute_ids(
    eav_attribute: DataFrame, codes: Sequence[str], entity_type_id: int = PRODUCT_ENTITY_TYPE
) -> dict[str, tuple[int, str]]:
    """Map each found code to ``(attribute_id, backend_type)``.

    One row per requested code comes back (grouped on the JVM), so the
    result is bounded by the number of codes. It is fetched to the driver and
    the ids become literal filters that reach the Parquet scans of the value
    tables. A code defined twice for the entity type is ambiguous and raises.
    """
    rows = (
        attribute_lookup(eav_attribute, codes, entity_type_id)
        .groupBy("attribute_code")
        .agg(
            F.count(F.lit(1)).alias("definitions"),
            F.min("attribute_id").alias("attribute_id"),
            F.min("backend_type").alias("backend_type"),
        )
        .collect()
    )
    found: dict[str, tuple[int, str]] = {}
    for row in rows:
        if row.definitions > 1:
            raise ValueError(f"attribute code {row.attribute_code!r} is defined more than once")
        found[row.attribute_code] = (int(row.attribute_id), row.backend_type)
    return found


def _scope(attribute_id: int, store_id: int) -> str:
    """Newest row of one attribute in one store, as struct(value_id, value); NULL if none."""
    return (
        f"max(CASE WHEN attribute_id = {int(attribute_id)} AND store_id = {int(store_id)} "
        "THEN struct(value_id, value) END)"
    )


def resolve_scoped(
    values: DataFrame,
    attributes: Mapping[str, int],
    stores: Sequence[int] = (1,),
    default_store: int = DEFAULT_STORE,
) -> DataFrame:
    """Pivot attribute values into one column per attribute, resolved per store view.

    Returns ``entity_id``, and for every store S in ``stores`` and attribute
    name N: ``N__S`` (the value for store S), ``N__S_found`` (store S or the
    default has a row) and ``N__S_own`` (store S itself has a row); plus
    ``N__default_found``. One row per entity having any row of the attributes
    in the default store or one of ``stores``.

    Expressions are written as SQL text so each projection is one call to the
    JVM, however many attributes and stores it covers.
    """
    ids = sorted(set(attributes.values()))
    scopes = sorted({default_store, *stores})
    rows = values.where(F.col("attribute_id").isin(ids) & F.col("store_id").isin(scopes))
    aggregates = []
    for name, attribute_id in attributes.items():
        aggregates.append(F.expr(f"{_scope(attribute_id, default_store)} AS `{name}__d`"))
        for store in stores:
            if store != default_store:
                aggregates.append(F.expr(f"{_scope(attribute_id, store)} AS `{name}__s{store}`"))
    grouped = rows.groupBy("entity_id").agg(*aggregates)
    out = ["entity_id"]
    for name in attributes:
        default = f"`{name}__d`"
        out.append(f"{default} IS NOT NULL AS `{name}__default_found`")
        for store in stores:
            own = default if store == default_store else f"`{name}__s{store}`"
            out += [
                f"CASE WHEN {own} IS NOT NULL THEN {own}.value ELSE {default}.value END AS `{name}__{store}`",
                f"({own} IS NOT NULL OR {default} IS NOT NULL) AS `{name}__{store}_found`",
                f"{own} IS NOT NULL AS `{name}__{store}_own`",
            ]
    return grouped.selectExpr(*out)


def resolve_store(
    values: DataFrame,
    attributes: Mapping[str, int],
    store_id: int = 1,
    default_store: int = DEFAULT_STORE,
) -> DataFrame:
    """``resolve_scoped`` for a single store view, with plain column names.

    Returns ``entity_id`` and, per attribute name N: ``N``, ``N_found``,
    ``N_own`` and ``N_default_found``.
    """
    wide = resolve_scoped(values, attributes, (store_id,), default_store)
    out = ["entity_id"]
    for name in attributes:
        out += [
            f"`{name}__{store_id}` AS `{name}`",
            f"`{name}__{store_id}_found` AS `{name}_found`",
            f"`{name}__{store_id}_own` AS `{name}_own`",
            f"`{name}__default_found` AS `{name}_default_found`",
        ]
    return wide.selectExpr(*out)


def scoped_values(values: DataFrame, store_id: int = 1, default_store: int = DEFAULT_STORE) -> DataFrame:
    """Every (entity, attribute) value of one value table resolved for a store view.

    One row per (entity_id, attribute_id) having a row in the default store or
    in ``store_id``; ``source_store`` tells which scope supplied the value.
    """
    rows = values.where(F.col("store_id").isin(default_store, store_id))
    own = F.max(F.when(F.col("store_id") == F.lit(store_id), F.struct("value_id", "value")))
    default = F.max(F.when(F.col("store_id") == F.lit(default_store), F.struct("value_id", "value")))
    grouped = rows.groupBy("entity_id", "attribute_id").agg(own.alias("own"), default.alias("dflt"))
    return grouped.select(
        "entity_id",
        "attribute_id",
        F.when(F.col("own").isNotNull(), F.col("own.value")).otherwise(F.col("dflt.value")).alias("value"),
        F.when(F.col("own").isNotNull(), F.lit(store_id))
        .otherwise(F.lit(default_store))
        .cast("int")
        .alias("source_store"),
    )


def by_backend(found: Mapping[str, tuple[int, str]], codes: Iterable[str]) -> dict[str, dict[str, int]]:
    """Group requested codes by value table: ``{backend_type: {code: attribute_id}}``."""
    groups: dict[str, dict[str, int]] = {}
    for code in codes:
        attribute_id, backend = found[code]
        groups.setdefault(backend, {})[code] = attribute_id
    return groups
