"""Streaming upsert of review deliveries, with word counts, hotel figures and TF-IDF kept current.

Deliveries are read as a file stream.  Each micro-batch compares the newest
delivery of its reviews with their current versions in the table and applies it
only when it is newer, so re-deliveries and late older versions never replace a
newer row, whatever the batch boundaries.  The table is the only state: a batch
looks at what earlier batches applied, so a restarted or repeated batch finds the same.
All of it is joins and aggregates over whole batches; of the table, only keys, times,
hotels and ratings are read, and texts where word counts are kept.

Applied versions are appended to the current-reviews table, one folder per
micro-batch (rewritten whole if the batch is replayed after a failure); the
current row of a review is its newest applied version.  Optionally each
batch also

* updates word document counts: an applied version adds its distinct words
  and withdraws those of the version it replaces; words
  whose count drops to 0 vanish.  The counts table is as large as the
  vocabulary of the corpus and is kept as versioned snapshots;
* updates reviews and ratings per hotel in the same way;
* republishes the TF-IDF weights of all current reviews.  The vocabulary comes from
  the document counts, which are kept for it, so words are only counted in new versions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import words
from tessera.operators import text as T
from tessera.operators.dedup import latest_by_key
from tessera.streaming import snapshots

KEY = "review_id"
VERSION = "ingested_at"
REVIEW_COLUMNS = ["review_id", "hotel_id", "rating", "review", "posted_at", "ingested_at"]
REVIEW_SCHEMA = ("review_id bigint, hotel_id bigint, rating int, review string, "
                 "posted_at timestamp, ingested_at timestamp")
TIMES = ("posted_at", "ingested_at")
# What is stored of the version that an applied one replaces.
REPLACED = ["ingested_at", "hotel_id", "rating"]
REPLACED_SCHEMA = "_old_ingested_at timestamp, _old_hotel_id bigint, _old_rating int"
COUNT_SCHEMA = "word string, doc_count bigint"
HOTEL_SCHEMA = "hotel_id bigint, reviews bigint, ratings bigint, stars bigint"
TFIDF_SCHEMA = "review_id bigint, word string, tf_idf double"


def applied_before(spark: SparkSession, table: str, batch_id: int | None = None) -> DataFrame:
    """Every version that batches (those before ``batch_id`` if given) have applied."""
    try:
        applied = spark.read.schema(REVIEW_SCHEMA + ", batch bigint").parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], REVIEW_SCHEMA)
    return (applied if batch_id is None else applied.where(F.col("batch") < batch_id)).select(*REVIEW_COLUMNS)


def newer_versions(deliveries: DataFrame, applied: DataFrame) -> DataFrame:
    """The newest delivery of each review that beats its version in ``applied``, with
    time, hotel and rating of the version it replaces as ``_old_...``.

    Both sides meet in one aggregation per review, so texts are shuffled once.
    """
    content = [c for c in REVIEW_COLUMNS if c != KEY]
    new = deliveries.select(KEY, F.struct(*content).alias("_new"), F.lit(True).alias("_delivered"))
    old = applied.select(KEY, F.struct(*REPLACED).alias("_old"))
    newest = (new.unionByName(old, allowMissingColumns=True).groupBy(KEY)
              .agg(F.max_by("_new", F.col("_new")[VERSION]).alias("_new"),
                   F.max_by("_old", F.col("_old")[VERSION]).alias("_old"), F.max("_delivered").alias("_delivered")))
    newer = F.col("_old")[VERSION].isNull() | (F.col("_new")[VERSION] > F.col("_old")[VERSION])
    return newest.where(F.col("_delivered") & newer).select(
        KEY, *[F.col("_new")[c].alias(c) for c in content], *[F.col("_old")[c].alias(f"_old_{c}") for c in REPLACED])


def _distinct_words(reviews: DataFrame, delta: int) -> DataFrame:
    return reviews.select(F.explode(F.array_distinct(words("review"))).alias("word"), F.lit(delta).alias("delta"))


def _batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch={int(batch_id)}"


def _hotel_figures(applied: DataFrame, hotel: str, rating: str, sign: int) -> DataFrame:
    """What applied versions add to (or, with ``sign`` -1, withdraw from) the figures of their hotels."""
    return applied.where(F.col(hotel).isNotNull()).select(
        F.col(hotel).alias("hotel_id"), F.lit(sign).alias("reviews"),
        (F.col(rating).isNotNull().cast("int") * sign).alias("ratings"),
        (F.coalesce(rating, F.lit(0)) * sign).alias("stars"))


def batch_writer(table: str, doc_counts: str | None = None, tfidf: str | None = None, hotels: str | None = None):
    """``foreachBatch`` function applying one micro-batch of deliveries."""
    if tfidf is not None and doc_counts is None:
        doc_counts = f"{tfidf.rstrip('/')}/doc_counts"

    def process(deliveries: DataFrame, batch_id: int) -> None:
        spark = deliveries.sparkSession
        before = applied_before(spark, table, batch_id)
        newer_versions(deliveries, before).write.mode("overwrite").parquet(_batch_folder(table, batch_id))
        applied = spark.read.schema(f"{REVIEW_SCHEMA}, {REPLACED_SCHEMA}").parquet(_batch_folder(table, batch_id))
        if doc_counts is not None:
            counts = snapshots.read_latest(spark, doc_counts, COUNT_SCHEMA, before=batch_id)
            replaced = applied.where(F.col(f"_old_{VERSION}").isNotNull()).select(F.col(KEY).alias("_key"), f"_old_{VERSION}")
            same = F.col(KEY).eqNullSafe(F.col("_key")) & (F.col(VERSION) == F.col(f"_old_{VERSION}"))
            merged = (counts.select("word", F.col("doc_count").alias("delta"))
                      .unionByName(_distinct_words(applied, 1))
                      .unionByName(_distinct_words(before.join(replaced, same, "left_semi"), -1))
                      .groupBy("word").agg(F.sum("delta").cast("bigint").alias("doc_count"))
                      .where(F.col("doc_count") > 0))
            snapshots.commit(spark, doc_counts, batch_id, merged)
        if hotels is not None:
            figures = (snapshots.read_latest(spark, hotels, HOTEL_SCHEMA, before=batch_id)
                       .unionByName(_hotel_figures(applied, "hotel_id", "rating", 1))
                       .unionByName(_hotel_figures(applied, "_old_hotel_id", "_old_rating", -1)))
            sums = [F.sum(c).alias(c) for c in ("reviews", "ratings", "stars")]
            snapshots.commit(spark, hotels, batch_id, figures.groupBy("hotel_id").agg(*sums).where("reviews > 0"))
        if tfidf is not None:
            texts = applied_before(spark, table, batch_id + 1).select(KEY, VERSION, "review")
            docs = T.document_words(latest_by_key(texts, KEY, VERSION), KEY, "review")
            counts = snapshots.read_latest(spark, doc_counts, COUNT_SCHEMA, before=batch_id + 1)
            vocab = T.Vocabulary.from_counts(counts, texts.select(KEY).distinct().count())
            snapshots.commit(spark, tfidf, batch_id, T.tfidf_long(docs, KEY, vocab))
    return process


def start(spark: SparkSession, source: str, table: str, checkpoint: str,
          doc_counts: str | None = None, tfidf: str | None = None,
          files_per_batch: int = 1, hotels: str | None = None) -> StreamingQuery:
    """Stream the Parquet deliveries in ``source`` into the current-reviews table.

    ``doc_counts``, ``tfidf`` and ``hotels`` are folders of further tables to keep current.
    """
    stream = (spark.readStream.schema(REVIEW_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    return (stream.writeStream.foreachBatch(batch_writer(table, doc_counts, tfidf, hotels))
            .option("checkpointLocation", checkpoint).start())


def current_reviews(spark: SparkSession, table: str) -> DataFrame:
    """Current row per review: its newest applied version."""
    return latest_by_key(applied_before(spark, table), KEY, VERSION)


def current_doc_counts(spark: SparkSession, doc_counts: str) -> DataFrame:
    return snapshots.read_latest(spark, doc_counts, COUNT_SCHEMA)


def current_hotel_counts(spark: SparkSession, hotels: str) -> DataFrame:
    """``(hotel_id, reviews, mean_rating)``; the mean is null where no review has a rating."""
    figures = snapshots.read_latest(spark, hotels, HOTEL_SCHEMA)
    mean = F.when(F.col("ratings") > 0, F.col("stars") / F.col("ratings"))
    return figures.select("hotel_id", "reviews", mean.alias("mean_rating"))


def current_tfidf(spark: SparkSession, tfidf: str) -> DataFrame:
    return snapshots.read_latest(spark, tfidf, TFIDF_SCHEMA)
