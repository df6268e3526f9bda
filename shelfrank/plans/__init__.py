"""Built-in queries: functions that take a SparkSession and a directory of Parquet tables.

Where a result can be specified exactly, a `<QUERY_NAME>_SQL` constant holds the reference query in
DuckDB SQL. The tests check each query's result against its reference SQL.
"""
