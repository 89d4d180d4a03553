"""Stored tables of current records that take deliveries without being rewritten as a whole.

Records are dealt to parts by a hash of their key.  A delivery rewrites only the parts that
its keys fall into, each into a new folder, and one log entry then makes these folders
current together.  Readers never see half a delivery, and one that failed can be repeated.
Only one writer may work on a table at a time.  Replaced folders stay, for readers that
still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.dedup import merge_latest

# Size of a new table's parts, and the fewest it gets.
ROWS_PER_PART = 2_000_000
FEWEST_PARTS = 8

_LOG = "version long, parts int, part int, folder string"


def current_parts(spark: SparkSession, path: str) -> tuple[int, int | None, dict[int, str]]:
    """Number of deliveries so far, number of parts (None for a new table), and the current folder of each filled part."""
    try:
        log = spark.read.schema(_LOG).parquet(f"{path}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None, {}
    newest = log.groupBy("part").agg(F.max("version").alias("version"), F.max("parts").alias("parts"),
                                     F.max_by("folder", "version").alias("folder")).collect()
    if not newest:
        return 0, None, {}
    return max(r["version"] for r in newest) + 1, newest[0]["parts"], {r["part"]: r["folder"] for r in newest}


def _read(spark: SparkSession, path: str, folders: list[str], schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    return reader.parquet(*[f"{path}/{folder}" for folder in folders]) if folders else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current records; a table without deliveries is empty."""
    return _read(spark, path, list(current_parts(spark, path)[2].values()), schema)


def upsert(spark: SparkSession, path: str, deliveries: DataFrame, schema: str, key: str, version: str) -> None:
    """Merge ``deliveries`` into the table; of each ``key`` the greatest ``version`` stays."""
    number, parts, folders = current_parts(spark, path)
    if parts is None:
        parts = max(FEWEST_PARTS, -(-deliveries.count() // ROWS_PER_PART))
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    touched = [r["part"] for r in deliveries.select(part.alias("part")).distinct().collect()]
    if not touched:
        return
    current = _read(spark, path, [folders[p] for p in touched if p in folders], schema)
    merged = merge_latest(current, deliveries, key, version).withColumn("part", part)
    folder = f"rows/{uuid.uuid4().hex}"
    merged.hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/{folder}")
    entries = [(number, parts, p, f"{folder}/part={p}") for p in touched]
    spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
