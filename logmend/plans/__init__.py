"""Jobs: compositions of operators over a folder of Parquet tables.

Each public function here takes ``(spark, tables_dir)`` and returns a
DataFrame; the SQL constants beside them state the same results in plain
SQL over the tables, for testing.
"""
