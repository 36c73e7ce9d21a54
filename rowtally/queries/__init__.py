"""Prebuilt jobs for a hospital migration that also serve as usage examples.

Each query takes a SparkSession and the directory containing the migration's Parquet tables (see `tables`).
Queries that write data take an optional `output` path, which defaults to a new directory under
`spark.checkpoint.dir`. Where a query can be expressed in plain SQL, an adjacent constant holds the DuckDB
equivalent, and the tests compare their results.
"""
