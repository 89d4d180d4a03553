"""Least-squares weights kept up to date as training samples arrive.

The weights depend on the samples only through their moments, which merge over micro-batches.  Each batch therefore costs one pass over
its own samples.  Repeated copies are dropped by streaming de-duplication, whose state
lives in the checkpoint; moments and weights are versioned snapshots, so a batch that is
replayed after a failure counts once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import regression as L
from tessera.streaming import snapshots
from tessera.streaming.state import state_partitions

MOMENT_SCHEMA = "n bigint, triangle array<double>"
WEIGHT_SCHEMA = "index int, weight double"


def start_fitting(spark: SparkSession, source: str, schema, output: str, checkpoint: str, dim: int, where: str = "true",
                  key: str = "sample_id", features: str = "features", label: str = "target",
                  files_per_batch: int = 1, partitions: int | None = None) -> StreamingQuery:
    """Fit the samples of ``source`` that meet the SQL condition ``where``; :func:`current_weights` reads the result.

    Samples without ``dim`` finite features and a finite label are left out.  The keys seen so far
    are kept in ``partitions`` parts, by default one for each core.
    """
    samples = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source).where(where)
    usable = L.usable(samples, features, label, dim).select(key, features, label).dropDuplicates([key])

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = snapshots.read_latest(session, f"{output}/moments", MOMENT_SCHEMA, before=batch_id).first()
        m = L.moments(batch, features, label, dim)
        if before is not None:
            m = L.Moments(before["n"], np.reshape(before["triangle"], m.triangle.shape)).merge(m)
        row = (m.n, m.triangle.ravel().tolist())
        snapshots.commit(session, f"{output}/moments", batch_id, session.createDataFrame([row], MOMENT_SCHEMA))
        weights = [(i, float(w)) for i, w in enumerate(L.least_squares(m))] if m.n else []
        snapshots.commit(session, f"{output}/weights", batch_id, session.createDataFrame(weights, WEIGHT_SCHEMA))

    writer = usable.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    with state_partitions(spark, partitions):
        return writer.start()


def current_weights(spark: SparkSession, output: str) -> DataFrame:
    """``(index, weight)`` over all samples so far."""
    return snapshots.read_latest(spark, f"{output}/weights", WEIGHT_SCHEMA)
