"""The number of partitions that hold the state of a stream."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def state_partitions(spark: SparkSession, count: int | None = None) -> Iterator[None]:
    """Streams that start for the first time in here keep their state in ``count`` partitions, by default one for each core.

    Each batch opens and saves every partition of the state, even those without new rows, so a number
    meant for large shuffles makes small batches slow.  A restarted stream keeps its first number.
    """
    before = spark.conf.get(_PARTITIONS)
    spark.conf.set(_PARTITIONS, str(count or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS, before)
