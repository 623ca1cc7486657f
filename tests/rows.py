"""Build small shop tables from dictionaries; missing columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shoplake.sources.tables import ShopTables, schema_of
from shoplake.sources.tables import SCHEMAS

TS = dt.datetime(2020, 3, 5, 0, 7)


def frame(spark, table, rows):
    schema = schema_of(table)
    data = []
    for row in rows:
        values = []
        for f in schema.fields:
            v = row.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            values.append(v)
        data.append(tuple(values))
    return spark.createDataFrame(data, schema)


def tables(spark, **rows):
    """ShopTables over made-up rows; every shop table not given is empty."""
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return ShopTables(spark, None, **frames)


def write_tables(spark, folder, **rows):
    """Write made-up shop tables as ``<folder>/<name>.parquet``."""
    for name in SCHEMAS:
        frame(spark, name, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    return folder


# A small attribute dictionary: product codes for entity type 4, a category decoy.
EAV = [
    {"attribute_id": 71, "entity_type_id": 4, "attribute_code": "name", "backend_type": "varchar"},
    {"attribute_id": 72, "entity_type_id": 4, "attribute_code": "description", "backend_type": "text"},
    {"attribute_id": 75, "entity_type_id": 4, "attribute_code": "price", "backend_type": "decimal"},
    {"attribute_id": 76, "entity_type_id": 4, "attribute_code": "special_price", "backend_type": "decimal"},
    {"attribute_id": 80, "entity_type_id": 4, "attribute_code": "weight", "backend_type": "decimal"},
    {"attribute_id": 96, "entity_type_id": 4, "attribute_code": "status", "backend_type": "int"},
    {"attribute_id": 102, "entity_type_id": 4, "attribute_code": "visibility", "backend_type": "int"},
    {"attribute_id": 41, "entity_type_id": 3, "attribute_code": "name", "backend_type": "varchar"},
]

_next_value_id = [1000]


def value(entity_id, attribute_id, store_id, v, value_id=None):
    if value_id is None:
        _next_value_id[0] += 1
        value_id = _next_value_id[0]
    return {"value_id": value_id, "entity_type_id": 4, "attribute_id": attribute_id, "store_id": store_id,
            "entity_id": entity_id, "value": v}
