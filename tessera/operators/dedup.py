"""Keeping the current version of each keyed record.

Deliveries of a record arrive several times: exact re-deliveries and edited
versions with a later version timestamp.  The current row per key is the one
with the greatest version timestamp.  It is computed as one aggregation per
key (``max_by`` over the row), which Spark evaluates partially on the map side,
so a key delivered many times does not grow one task.  The output is
hash-partitioned by the key, which later per-record work reuses without
another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version`` (ties are copies)."""
    others = [c for c in df.columns if c != key]
    latest = df.groupBy(key).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in others])


def merge_latest(current: DataFrame, deliveries: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``deliveries`` into ``current`` by ``key``; an older version never wins.

    The result does not depend on the order of the deliveries or on how they
    are batched, since it is the latest version over everything seen.
    """
    return latest_by_key(current.unionByName(deliveries.select(*current.columns)), key, version)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated copies of a record, keeping one row per ``key``."""
    return df.dropDuplicates([key])
