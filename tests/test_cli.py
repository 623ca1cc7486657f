"""The command line runs a job on a table folder and writes a new output folder."""

import glob
import os

import pytest
from conftest import data_root

from shoplake.__main__ import jobs, main


def test_every_plan_job_is_offered():
    offered = jobs()
    for name in ("attribute_sheet", "product_feed", "repair_line_items", "coupon_report", "duplicate_skus"):
        assert name in offered


def test_sheet_is_written_with_labels(spark, scratch):
    out = os.path.join(scratch, "sheet")
    main(["attribute_sheet", "--tables", os.path.join(data_root(), "sf0.001"), "--out", out])
    first = sorted(glob.glob(os.path.join(out, "part-*.csv")))[0]
    with open(first) as handle:
        assert handle.readline().strip() == "sku,name,description,price,special price"


def test_nested_columns_need_parquet(spark, scratch):
    tables = os.path.join(data_root(), "sf0.001")
    with pytest.raises(ValueError):
        main(["duplicate_skus", "--tables", tables, "--out", os.path.join(scratch, "csv")])
    main(["duplicate_skus", "--tables", tables, "--out", os.path.join(scratch, "pq"), "--format", "parquet"])
    assert spark.read.parquet(os.path.join(scratch, "pq")).columns == ["sku", "products", "entity_ids"]


def test_publish_repair_from_the_command_line(spark, scratch, capsys):
    from test_line_store import _shop

    from shoplake.sources.line_store import committed_runs

    tables = _shop(spark, os.path.join(scratch, "tables"))
    root = os.path.join(scratch, "repairs")
    main(["publish_repair", "--tables", tables, "--out", root])
    assert "2 cart and 2 order child lines" in capsys.readouterr().out
    main(["publish_repair", "--tables", tables, "--out", root])
    assert "0 cart and 0 order child lines" in capsys.readouterr().out
    assert len(committed_runs(spark, root)) == 2


def test_reset_writes_changed_tables_or_nothing(spark, scratch):
    from rows import write_tables

    # Made-up scope rows: the built-in store was moved to id 7.
    stores = [{"store_id": 7, "code": "Admin"}, {"store_id": 1, "code": "en"}]
    tables, out = write_tables(spark, os.path.join(scratch, "tables"), core_store=stores), os.path.join(scratch, "reset")
    main(["reset_reserved_ids", "--tables", tables, "--out", out])
    rows = spark.read.parquet(f"{out}/core_store.parquet").select("store_id", "code").collect()
    assert sorted(map(tuple, rows)) == [(0, "Admin"), (1, "en")]
    assert spark.read.csv(f"{out}/report", header=True).count() == 2
    clash = write_tables(spark, os.path.join(scratch, "clash"), core_store=[*stores, {"store_id": 0, "code": "de"}])
    with pytest.raises(ValueError):
        main(["reset_reserved_ids", "--tables", clash, "--out", os.path.join(scratch, "refused")])
    assert not os.path.exists(os.path.join(scratch, "refused"))


def test_purge_writes_empty_tables(spark, scratch):
    from shoplake.operators.maintenance import LOG_TABLES

    for name in LOG_TABLES:
        spark.range(2).write.parquet(f"{scratch}/tables/{name}.parquet")
    main(["purge_log_tables", "--tables", f"{scratch}/tables", "--out", f"{scratch}/purged"])
    emptied = spark.read.parquet(f"{scratch}/purged/log_url.parquet")
    assert emptied.columns == ["id"] and emptied.count() == 0
    removed = spark.read.csv(f"{scratch}/purged/report", header=True).collect()
    assert len(removed) == 16 and {r.rows_removed for r in removed} == {"2"}
