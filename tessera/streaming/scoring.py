"""Append-only streaming jobs: scoring samples and hashing vectors as they arrive.

Both write to a Parquet file sink, whose commit log makes every micro-batch
appear exactly once, and keep their progress in a checkpoint, so a stopped
job resumes where it left off.  Scoring drops repeated copies of a sample
with streaming de-duplication on ``sample_id`` (its state lives in the
checkpoint too), so a copy arriving in a later batch is not scored again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.vectors import is_valid
from tessera.operators.lsh import RandomHyperplaneLSHModel
from tessera.operators.regression import prediction
from tessera.streaming.state import state_partitions


def _file_stream(spark: SparkSession, source: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def start_scoring(spark: SparkSession, source: str, schema, weights, output: str, checkpoint: str,
                  key: str = "sample_id", features: str = "features",
                  files_per_batch: int = 1, partitions: int | None = None) -> StreamingQuery:
    """Append ``(key, prediction)`` for every new distinct ``key`` in ``source``.

    The keys seen so far are kept in ``partitions`` parts, by default one for each core.
    """
    stream = _file_stream(spark, source, schema, files_per_batch).dropDuplicates([key])
    scored = stream.select(key, prediction(features, weights).alias("prediction"))
    writer = (scored.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    with state_partitions(spark, partitions):
        return writer.start()


def start_hashing(spark: SparkSession, source: str, schema, planes, output: str, checkpoint: str,
                  key: str = "vec_id", vec: str = "vec", dim: int | None = None,
                  files_per_batch: int = 1) -> StreamingQuery:
    """Append ``(key, signature)`` for every usable vector in ``source``."""
    dim = dim or len(planes[0])
    model = RandomHyperplaneLSHModel(planes)
    stream = _file_stream(spark, source, schema, files_per_batch).where(is_valid(vec, dim))
    hashed = stream.select(key, model.hash_column(vec).alias("signature"))
    return (hashed.writeStream.format("parquet").option("path", output)
            .option("checkpointLocation", checkpoint).outputMode("append").start())
