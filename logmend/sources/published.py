"""Sets of tables that readers always see in one matching version.

``publish`` writes all tables of a version below a folder of their own and then adds one row
to a small list.  Readers follow the newest row of the list, so they see the earlier version
until the last table is complete, and never a mix.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmend.session import path_exists

VERSIONS = "versions"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version below ``root``, or None."""
    if not path_exists(spark, f"{root}/{VERSIONS}"):
        return None
    newest = spark.read.parquet(f"{root}/{VERSIONS}").orderBy(F.desc("published"), "folder").first()
    return newest and f"{root}/{newest.folder}"


def publish(tables: dict[str, DataFrame], root: str) -> str:
    """Write ``tables`` by name as the new version below ``root``; returns its folder."""
    folder = f"version-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{root}/{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    entry = spark.createDataFrame([(time.time_ns(), folder)], "published long, folder string")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/{VERSIONS}")
    return f"{root}/{folder}"


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the newest version below ``root``."""
    folder = current_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"nothing published below {root}")
    return spark.read.parquet(f"{folder}/{name}")
