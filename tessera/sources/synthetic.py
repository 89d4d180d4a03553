"""Seeded synthetic regression samples.

Row ``i`` draws its features uniformly from ``[0, 100)`` and its noise
uniformly from ``[0, 5)``; the label is ``x . w + noise`` (noise mean 2.5,
not 0).  Every draw is a hash of ``(seed, i, j)``, so a row depends only on the
seed and its id -- not on partitioning -- and the same seed gives the same
table on any cluster.  Rows are generated by ``spark.range``, so the table is
produced in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MANTISSA = 1 << 53


def uniform(seed: int, row: Column, draw: int) -> Column:
    """A uniform double in [0, 1) determined by ``(seed, row, draw)``."""
    h = F.xxhash64(F.lit(int(seed)), row, F.lit(int(draw)))
    return F.pmod(h, F.lit(_MANTISSA)).cast("double") / F.lit(float(_MANTISSA))


def regression_samples(spark: SparkSession, rows: int, weights, seed: int = 0,
                       feature_range: float = 100.0, noise_range: float = 5.0,
                       partitions: int | None = None) -> DataFrame:
    """``(sample_id, features, target)`` for ``rows`` samples."""
    ids = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    sid = F.col("id")
    d = len(weights)
    xs = [uniform(seed, sid, j) * F.lit(feature_range) for j in range(d)]
    noise = uniform(seed, sid, d) * F.lit(noise_range)
    df = ids.select(sid.alias("sample_id"), F.array(*xs).alias("features"), noise.alias("_e"))
    target = None
    for j, w in enumerate(weights):
        term = F.col("features")[j] * F.lit(float(w))
        target = term if target is None else target + term
    target = F.col("_e") if target is None else target + F.col("_e")
    return df.select("sample_id", "features", target.alias("target"))
