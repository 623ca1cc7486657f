"""Run one job from the command line and write its result to a new folder.

    python -m shoplake product_feed --tables /data/shop --out /data/exports/feed
    spark-submit --py-files shoplake.zip shoplake/__main__.py attribute_sheet --tables ... --out ...
    python -m shoplake publish_repair --tables /data/shop --out /data/repairs --orders 100000123 WEB-77
    python -m shoplake orphan_order_lines --tables /data/shop --out /data/reports/orphans --repairs /data/repairs
    python -m shoplake reset_reserved_ids --tables /data/shop --out /data/reset

Jobs are the public functions of ``shoplake.plans`` that take
``(spark, tables_dir)``. The feed, the attribute sheet and the coupon report
are written with their display labels; other results keep their column names.
``publish_repair`` repairs all orders, or those numbered in ``--orders`` (typed
as people type them; ambiguous and unknown numbers are printed), and publishes
a new run under the repairs root given as ``--out`` (see
``shoplake.sources.line_store``). Line jobs given that root as ``--repairs``
read the repaired tables. Jobs that change tables (``reset_reserved_ids``,
``purge_log_tables``) write the changed tables into the output folder, and
their report into its subfolder ``report``. The output folder of a job must not
exist yet.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from shoplake.operators.order_numbers import FOUND, find_orders
from shoplake.plans import attributes, catalog, lines, maintenance
from shoplake.sources.line_store import publish_repair
from shoplake.sources.sinks import export_report, write_attribute_sheet, write_feed, write_feed_by_store
from shoplake.sources.tables import read_table

MODULES = (attributes, catalog, lines, maintenance)

PUBLISH_REPAIR = "publish_repair"

# Jobs written with their display labels.
LABELLED_WRITERS: dict[str, Callable[[DataFrame, str, str], None]] = {
    "product_feed": write_feed,
    "product_feed_url_key": write_feed,
    "product_feed_literal": write_feed,
    "product_feed_by_store": write_feed_by_store,
    "attribute_sheet": write_attribute_sheet,
    "attribute_sheet_literal": write_attribute_sheet,
    "coupon_report": maintenance.write_coupon_report,
}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plans modules whose only required arguments are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "tables_dir"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def write_result(job: str, df: DataFrame, out: str, fmt: str) -> None:
    """Write a job's result to ``out``; CSV cannot hold array, map or struct columns."""
    if job in LABELLED_WRITERS:
        LABELLED_WRITERS[job](df, out, fmt)
        return
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    if fmt == "csv" and nested:
        raise ValueError(f"{job} has nested columns ({', '.join(nested)}); write it with --format parquet")
    export_report(df, out, fmt=fmt)


def main(argv: Sequence[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m shoplake", description="Run a shop job on Spark.")
    parser.add_argument("job", choices=sorted([*available, PUBLISH_REPAIR]))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for each shop table")
    parser.add_argument("--out", required=True, help="new output folder (repairs root for publish_repair)")
    parser.add_argument("--format", default="csv", choices=("csv", "parquet"))
    parser.add_argument("--repairs", help="root of published repairs whose lines a line job shall read")
    parser.add_argument("--orders", nargs="+", help="customer-facing numbers of the orders that publish_repair repairs")
    args = parser.parse_args(argv)
    takes = inspect.signature(available[args.job]).parameters if args.job in available else {}
    if args.repairs and "repairs_root" not in takes:
        parser.error(f"{args.job} does not read repaired line tables")
    if args.orders and args.job != PUBLISH_REPAIR:
        parser.error("--orders belongs to publish_repair")
    spark = SparkSession.builder.appName(f"shoplake-{args.job}").getOrCreate()
    if args.job == PUBLISH_REPAIR:
        orders = None
        if args.orders:
            typed = spark.createDataFrame([(n,) for n in args.orders], "number string")
            found = find_orders(read_table(spark, args.tables, "sales_flat_order"), typed)
            for row in found.where(F.col("status") != FOUND).collect():
                print(f"{row.number}: {row.status}, not repaired")
            orders = found.where(F.col("status") == FOUND)
        run = publish_repair(spark, args.tables, args.out, orders=orders)
        print(f"published {run.path}: {run.quote_children} cart and {run.order_children} order child lines")
        return
    options, out = {}, args.out
    if args.repairs:
        options["repairs_root"] = args.repairs
    if "out_dir" in takes:
        options["out_dir"], out = args.out, f"{args.out.rstrip('/')}/report"
    write_result(args.job, available[args.job](spark, args.tables, **options), out, args.format)


if __name__ == "__main__":
    main()
