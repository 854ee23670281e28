"""Predefined queries over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries are thin wrappers that call the operators and jobs with typical parameters. Any output is written to a new
directory under `spark.checkpoint.dir`. Where a result can be expressed in SQL, the companion `<module>_sql.py` holds
an equivalent DuckDB query, and the tests compare the two.
"""
