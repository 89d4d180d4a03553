"""Reading the Parquet tables a job works on.

Every table lives in ``<root>/<name>.parquet``.  Jobs read them with
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan, and can also register them as temporary views so that SQL text (and
``spark.table``) resolves them by name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def register_tables(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Register tables as temporary views, so SQL and ``spark.table`` see them."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)


def catalog_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table by its catalog name, after (re)registering the folder's copy under it."""
    register_tables(spark, root, [name])
    return spark.table(name)
