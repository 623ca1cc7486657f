"""End-to-end jobs and reports of the shop.

Every public function here takes ``(spark, tables_dir)`` plus optional
parameters and returns a lazy DataFrame; the tables are read from
``<tables_dir>/<name>.parquet`` with their fixed schemas.
"""
