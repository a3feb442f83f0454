"""End-to-end jobs over a folder of tables.

Each public function takes ``(spark, data_dir)`` — ``data_dir`` being a folder
holding one Parquet table per name — reads what it needs, runs the operators
and returns the result DataFrame.  Jobs that store results write under the
session's shared checkpoint folder unless given an output location.  A SQL
constant beside a job states the same result for DuckDB over views named like
the tables, and the tests compare the two.
"""
