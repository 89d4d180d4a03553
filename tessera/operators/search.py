"""Phrase search over a stored inverted index.

The index has a row for each word of each document, with the word's share of the document.
It is stored by a hash of the word, and within such a part by word, so that a search opens
only the parts of its own words and skips the other words there.  A word that many
documents have spreads over several files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import words

PARTS = 32
WORDS_PER_TASK = 1_000_000  # bounds the memory of a task, however many documents there are
DECIMALS = 9  # scores that agree in so many decimals are ties


def _part(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def write_index(documents: DataFrame, id_col: str, path: str, words_col: str = "words") -> None:
    """Store the index of documents, given as arrays of words, in a new folder.

    Documents without words count for the rarity of words.
    """
    total = documents.agg(F.sum(F.size(words_col))).first()[0] or 0
    tasks = max(1, -(-total // WORDS_PER_TASK))
    found = documents.repartition(tasks, id_col).select(id_col, F.size(words_col).alias("_size"), F.explode(words_col).alias("word"))
    postings = found.groupBy(id_col, "_size", "word").agg(F.count(F.lit(1)).alias("_times")).select(
        _part("word").alias("part"), "word", id_col, (F.col("_times") / F.col("_size")).alias("tf"))
    order = ["part", "word", id_col]
    postings.repartitionByRange(tasks, *order).sortWithinPartitions(*order).write.partitionBy("part").parquet(f"{path}/postings")
    documents.agg(F.count(F.lit(1)).alias("documents")).write.parquet(f"{path}/size")


def read_postings(spark: SparkSession, path: str, wanted: Sequence[str]) -> DataFrame:
    """``word``, document and ``tf`` for some words; only their part of the index is read."""
    parts = spark.createDataFrame([(word,) for word in wanted], "word string").select(_part("word")).distinct().collect()
    return (spark.read.parquet(f"{path}/postings")
            .where(F.col("part").isin([row[0] for row in parts]) & F.col("word").isin(list(wanted))).drop("part"))


def search_index(spark: SparkSession, path: str, id_col: str, phrases: Sequence[str], k: int = 10) -> DataFrame:
    """``phrase``, ``rank``, document and ``score``: the ``k`` best documents for each phrase.

    The score adds up tf * idf of the phrase's words, with idf = log10(documents / documents
    with the word).  Documents that score 0 are left out, and ties go by document.
    """
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(words("phrase")).alias("word"))
    postings = read_postings(spark, path, sorted({row["word"] for row in asked.collect()}))
    documents = spark.read.parquet(f"{path}/size").first()[0]
    idf = postings.groupBy("word").agg(F.log10(F.lit(float(documents)) / F.count(F.lit(1))).alias("idf"))
    scores = (postings.join(idf, "word").join(asked, "word").groupBy("phrase", id_col)
              .agg(F.sum(F.col("tf") * F.col("idf")).alias("score")).where("score > 0"))
    order = Window.partitionBy("phrase").orderBy(F.round("score", DECIMALS).desc(), id_col)
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("phrase", "rank", id_col, "score")
