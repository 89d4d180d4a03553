"""Stored word counts per month that answer for any span of months.

A month's summary holds the words in more than one of ``RARE`` of its documents and
always its most widespread ones.  Leaving out a word's months in which it is rarer
lowers its count over a span by less than one ``RARE``th of the span's documents,
however many months are joined.  A summary therefore has a bounded size: ``RARE`` times
the average number of different words of a document, however many documents there are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.text import VOCABULARY_SIZE, doc_frequency
from tessera.session import checkpointed

RARE = 2000


def write_summaries(documents: DataFrame, path: str, month: str = "month", words_col: str = "words",
                    k: int = VOCABULARY_SIZE, rare: int = RARE) -> None:
    """Store ``(word, doc_count)`` by ``month``, replacing stored summaries of the same months only.

    Spans can be asked for their ``k`` most widespread words at most.  Documents without a
    month belong to no summary.
    """
    documents = documents.where(F.col(month).isNotNull())
    counts = checkpointed(doc_frequency(documents, words_col, (month,)))
    sizes = documents.groupBy(month).agg(F.count(F.lit(1)).alias("documents"))
    common = (counts.join(F.broadcast(sizes), month)  # one row a month
              .where(F.col("doc_count") * rare > F.col("documents")).select(month, "word", "doc_count"))
    order = Window.partitionBy(month).orderBy(F.desc("doc_count"), "word")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(month, "word", "doc_count")
    (common.union(top).distinct().withColumnRenamed(month, "month").repartition("month")
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("month").parquet(path))


def widespread_words(spark: SparkSession, path: str, first: date, last: date, k: int = VOCABULARY_SIZE) -> DataFrame:
    """``(first_month, last_month, word, doc_count_est)``: the top words of a span, reading its summaries only."""
    stored = spark.read.schema("word string, doc_count bigint, month date").parquet(path)
    top = (stored.where(F.col("month").between(F.lit(first), F.lit(last))).groupBy("word")
           .agg(F.sum("doc_count").alias("doc_count_est")).orderBy(F.desc("doc_count_est"), "word").limit(k))
    return top.select(F.lit(first).alias("first_month"), F.lit(last).alias("last_month"), "word", "doc_count_est")
