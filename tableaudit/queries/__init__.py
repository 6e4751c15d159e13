"""Predefined queries over a directory of Parquet tables: a retail star schema and its metadata.

Each query takes a SparkSession and that directory, `sf_dir`, and returns a DataFrame. The input is never modified;
queries that write output use a new directory under `spark.checkpoint.dir`. Each module has a matching `_sql` module
with equivalent DuckDB SQL, which the tests use as a reference.
"""
