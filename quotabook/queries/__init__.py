"""Every report and job as a function that takes a SparkSession and a table directory and returns one DataFrame.

The directory is a store or a plain set of `<table>.parquet` exports, and is never modified: a job
runs against a fork of it, and the query returns what the job wrote there. Each module has a companion
`_sql` module with reference implementations in plain DuckDB SQL, which the tests compare the queries against.
"""
