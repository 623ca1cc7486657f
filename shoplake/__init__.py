"""shoplake: shop catalog and order jobs as Spark DataFrame plans.

The package turns the entity-attribute-value product tables of an online
shop into typed columns with per-store overrides, builds the product feed and
the attribute sheet, finds and repairs configurable cart and order lines that
lost their child line across all orders at once, and runs the maintenance
jobs (coupon report, reserved-id reset, log purge).

Layout:
    sources/    fixed table schemas, readers and writers
    functions/  scalar Column helpers (price text, display dates, sku folding)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs and reports, each callable as (spark, tables_dir)
    streaming/  incremental orphan-line tracking with Structured Streaming
"""

__version__ = "0.1.0"
