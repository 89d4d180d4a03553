"""Versioned snapshot tables written by ``foreachBatch``.

A snapshot table is a folder with one Parquet snapshot per micro-batch
(``v=<batch_id>``) and a commit log of batch ids.  A batch writes its
snapshot (overwriting any partial attempt of the same batch), then logs its
id; readers take the newest logged snapshot.  Streaming replays an
unfinished batch with the same id and the same data after a restart, and a
batch always builds on the newest snapshot *older* than itself, so a replay
rewrites the same result: no loss and no double application.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _log(path: str) -> str:
    return f"{path.rstrip('/')}/_commits"


def snapshot_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/v={int(batch_id)}"


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Newest committed batch id (below ``before`` if given), or None."""
    try:
        log = spark.read.parquet(_log(path))
    except AnalysisException:
        return None
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    row = log.agg(F.max("batch_id")).first()
    return None if row[0] is None else int(row[0])


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed snapshot (below ``before``), or an empty table of ``schema``."""
    version = latest_version(spark, path, before)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(path, version))


def commit(spark: SparkSession, path: str, batch_id: int, data: DataFrame) -> None:
    """Write ``data`` as the snapshot of ``batch_id`` and log the batch."""
    data.write.mode("overwrite").parquet(snapshot_path(path, batch_id))
    spark.createDataFrame([(int(batch_id),)], "batch_id bigint").coalesce(1).write.mode("append").parquet(_log(path))
