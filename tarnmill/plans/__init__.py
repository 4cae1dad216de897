"""Data pipeline jobs, with one package per domain.

In each package, the job modules take and return DataFrames, stages and tables. `queries` binds
them to the input tables in a source directory, as functions of `(spark, sf_dir)`. `duckdb_sql`
provides the equivalent reference SQL that the tests validate them against.
"""
