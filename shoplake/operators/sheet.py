"""Attribute sheets: attribute values pivoted into typed columns per product.

Attribute ids are looked up by code in the attribute dictionary, so the same
code works in any shop whatever id it was given. The requested codes are
grouped by value table and each value table is pivoted by one aggregate
(``resolve_scoped``); the pivots are joined to the product table on
``entity_id``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.config import DEFAULT_STORE, PRODUCT_ENTITY_TYPE, SHEET_CODES
from shoplake.functions import decimal_text
from shoplake.operators.eav import attribute_ids, by_backend, resolve_scoped, resolve_store
from shoplake.sources.tables import VALUE_TABLES, ShopTables

# Spark type of the value column of each value table.
VALUE_TYPES = {"varchar": "string", "text": "string", "decimal": "decimal(12,4)", "int": "int"}

# Value table of the codes that are not text, for columns whose code the dictionary lacks.
CODE_BACKENDS = {
    "price": "decimal",
    "special_price": "decimal",
    "cost": "decimal",
    "weight": "decimal",
    "status": "int",
    "visibility": "int",
    "tax_class_id": "int",
}


def _null_column(code: str, found: Mapping[str, tuple[int, str]]) -> Column:
    """An all-NULL column of the type that the code's values have."""
    backend = found[code][1] if code in found else CODE_BACKENDS.get(code, "varchar")
    return F.lit(None).cast(VALUE_TYPES.get(backend, "string")).alias(code)


def attribute_sheet(
    t: ShopTables,
    codes: Sequence[str] = SHEET_CODES,
    store_id: int = 1,
    default_store: int = DEFAULT_STORE,
    entity_type_id: int = PRODUCT_ENTITY_TYPE,
) -> DataFrame:
    """SKU and store-resolved values of each product having a default row of every code.

    A default row that holds NULL still counts. If a code is not in the
    dictionary the result is empty. No status filter, no order.
    """
    codes = tuple(codes)
    found = attribute_ids(t["eav_attribute"], codes, entity_type_id)
    products = t["catalog_product_entity"].select("entity_id", "sku")
    if len(found) < len(codes):
        return products.where(F.lit(False)).select("sku", *[_null_column(c, found) for c in codes])
    sheet = products
    for backend, attributes in by_backend(found, codes).items():
        pivot = resolve_store(t[VALUE_TABLES[backend]], attributes, store_id, default_store)
        has_defaults = [F.col(f"{name}_default_found") for name in attributes]
        complete = has_defaults[0]
        for flag in has_defaults[1:]:
            complete = complete & flag
        sheet = sheet.join(pivot.where(complete).select("entity_id", *attributes), "entity_id")
    return sheet.select("sku", *codes)


def attribute_sheet_literal(
    t: ShopTables,
    codes: Sequence[str] = SHEET_CODES,
    store_id: int = 1,
    default_store: int = DEFAULT_STORE,
    entity_type_id: int = PRODUCT_ENTITY_TYPE,
) -> DataFrame:
    """The sheet as the shop's SQL query computes it, every column as text.

    The first code (the name) resolves normally. For each other code, a store
    row of that attribute makes the column show the store's *name* row value
    (NULL without one); otherwise the attribute's default. Decimals keep four
    decimals.
    """
    codes = tuple(codes)
    name_code = codes[0]
    found = attribute_ids(t["eav_attribute"], codes, entity_type_id)
    products = t["catalog_product_entity"].select("entity_id", "sku")
    if len(found) < len(codes):
        return products.where(F.lit(False)).select("sku", *[F.lit(None).cast("string").alias(c) for c in codes])
    sheet = products
    for backend, attributes in by_backend(found, codes).items():
        pivot = resolve_store(t[VALUE_TABLES[backend]], attributes, store_id, default_store)
        complete = F.lit(True)
        for name in attributes:
            complete = complete & F.col(f"{name}_default_found")
        keep = ["entity_id"]
        for name in attributes:
            keep += [name, f"{name}_own"]
        sheet = sheet.join(pivot.where(complete).select(*keep), "entity_id")
    store_name = F.when(F.col(f"{name_code}_own"), F.col(name_code))
    out = [F.col("sku"), F.col(name_code).cast("string").alias(name_code)]
    for code in codes[1:]:
        value = F.col(code)
        text = decimal_text(value) if found[code][1] == "decimal" else value.cast("string")
        out.append(F.when(F.col(f"{code}_own"), store_name).otherwise(text).alias(code))
    return sheet.select(*out)


def multi_store_attribute_sheet(
    t: ShopTables,
    codes: Sequence[str] = SHEET_CODES,
    stores: Sequence[int] = (1, 2, 3),
    default_store: int = DEFAULT_STORE,
    entity_type_id: int = PRODUCT_ENTITY_TYPE,
) -> DataFrame:
    """The attribute sheet of several store views at once: one row per product and store."""
    codes, stores = tuple(codes), tuple(stores)
    found = attribute_ids(t["eav_attribute"], codes, entity_type_id)
    products = t["catalog_product_entity"].select("entity_id", "sku")
    if len(found) < len(codes):
        return products.where(F.lit(False)).select(
            "entity_id", F.lit(None).cast("int").alias("store_id"), "sku",
            *[_null_column(c, found) for c in codes],
        )
    sheet = products
    for backend, attributes in by_backend(found, codes).items():
        pivot = resolve_scoped(t[VALUE_TABLES[backend]], attributes, stores, default_store)
        complete = F.lit(True)
        for name in attributes:
            complete = complete & F.col(f"{name}__default_found")
        keep = ["entity_id"] + [f"{name}__{s}" for name in attributes for s in stores]
        sheet = sheet.join(pivot.where(complete).select(*keep), "entity_id")
    per_store = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).cast("int").alias("store_id"), *[F.col(f"{c}__{s}").alias(c) for c in codes])
                for s in stores
            ]
        )
    ).alias("scope")
    return sheet.select("entity_id", "sku", per_store).select(
        "entity_id", "scope.store_id", "sku", *[F.col(f"scope.{c}").alias(c) for c in codes]
    )


# Attributes of the flat catalog, by column, in column order.
FLAT_CODES = (
    "name",
    "url_key",
    "meta_title",
    "description",
    "short_description",
    "price",
    "special_price",
    "cost",
    "weight",
    "status",
    "visibility",
    "tax_class_id",
)


def flat_product_catalog(
    t: ShopTables,
    codes: Sequence[str] = FLAT_CODES,
    store_id: int = 1,
    default_store: int = DEFAULT_STORE,
    entity_type_id: int = PRODUCT_ENTITY_TYPE,
) -> DataFrame:
    """Every product as one typed row for a store view; no default row required."""
    codes = tuple(codes)
    found = attribute_ids(t["eav_attribute"], codes, entity_type_id)
    flat = t["catalog_product_entity"].select("entity_id", "sku", "type_id", "created_at")
    present = [c for c in codes if c in found and found[c][1] in VALUE_TABLES]
    for backend, attributes in by_backend(found, present).items():
        pivot = resolve_store(t[VALUE_TABLES[backend]], attributes, store_id, default_store)
        flat = flat.join(pivot.select("entity_id", *attributes), "entity_id", "left")
    columns = []
    for code in codes:
        if code in present:
            columns.append(F.col(code))
        else:
            columns.append(_null_column(code, found))
    return flat.select("entity_id", "sku", "type_id", "created_at", *columns)


def products_missing_defaults(
    t: ShopTables,
    codes: Sequence[str] = SHEET_CODES,
    default_store: int = DEFAULT_STORE,
    entity_type_id: int = PRODUCT_ENTITY_TYPE,
) -> DataFrame:
    """Products lacking a default row for at least one code; ``missing`` lists them in order."""
    codes = tuple(codes)
    found = attribute_ids(t["eav_attribute"], codes, entity_type_id)
    products = t["catalog_product_entity"].select("entity_id", "sku")
    present = [c for c in codes if c in found and found[c][1] in VALUE_TABLES]
    for backend, attributes in by_backend(found, present).items():
        ids = sorted(set(attributes.values()))
        flags = (
            t[VALUE_TABLES[backend]]
            .where(F.col("attribute_id").isin(ids) & (F.col("store_id") == F.lit(default_store)))
            .groupBy("entity_id")
            .agg(*[F.bool_or(F.col("attribute_id") == F.lit(a)).alias(f"{c}__has") for c, a in attributes.items()])
        )
        products = products.join(flags, "entity_id", "left")
    gaps = [
        F.when(~F.coalesce(F.col(f"{c}__has"), F.lit(False)), F.lit(c)) if c in present else F.lit(c)
        for c in codes
    ]
    missing = F.concat_ws(",", *gaps)
    return products.select("entity_id", "sku", missing.alias("missing")).where(F.col("missing") != F.lit(""))
