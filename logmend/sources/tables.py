"""Read the Parquet tables a job works on, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logmend.schema import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of ``tables_dir`` with its declared schema.

    Declaring the schema skips inference, pins the column types the operators
    expect (zone-less timestamps, 64-bit ids), and still lets Catalyst prune
    columns and push filters into the Parquet reader.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_events")


def order_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_cases")


def process_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "process_steps")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def check_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "check_rules")
