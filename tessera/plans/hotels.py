"""Jobs that sum up the reviews of each hotel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import utc_month
from tessera.operators import text as T
from tessera.plans.reviews import _CURRENT_WORDS_CTE, KEY, VERSION, current_words
from tessera.session import checkpointed
from tessera.sources.tables import read_table


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """``(month, hotel_id, reviews, mean_rating)``: each hotel as it stood at the end of each month with deliveries.

    A review version counts from its month until the month of the next one.  So each version
    adds itself to its hotel and takes the version before it away, and running totals of
    these changes give every month without repeating the reviews.
    """
    deliveries = (read_table(spark, root, "reviews").where(F.col(VERSION).isNotNull())
                  .select(KEY, "hotel_id", "rating", VERSION, utc_month(VERSION).alias("month")))
    months = sorted(r["month"] for r in deliveries.select("month").distinct().collect())  # twelve a year
    versions = deliveries.groupBy(KEY, "month").agg(F.max_by(F.struct("hotel_id", "rating"), F.col(VERSION)).alias("now"))
    versions = versions.withColumn("before", F.lag("now").over(Window.partitionBy(KEY).orderBy("month")))

    def change(version: str, sign: int) -> Column:
        rated = F.col(f"{version}.rating").isNotNull().cast("long")
        return F.struct(F.col(f"{version}.hotel_id").alias("hotel_id"), F.lit(sign).alias("reviews"), (rated * sign).alias("rated"),
                        (F.coalesce(F.col(f"{version}.rating"), F.lit(0)).cast("long") * sign).alias("stars"))

    changes = F.when(F.col("before").isNull(), F.array(change("now", 1))).otherwise(F.array(change("now", 1), change("before", -1)))
    monthly = (versions.select("month", F.explode(changes).alias("c")).groupBy("c.hotel_id", "month")
               .agg(*[F.sum(f"c.{name}").alias(name) for name in ("reviews", "rated", "stars")]))
    by_month = Window.partitionBy("hotel_id").orderBy("month")
    totals = monthly.select("hotel_id", F.col("month").alias("since"), F.lead("month").over(by_month).alias("until"),
                            *[F.sum(name).over(by_month).alias(name) for name in ("reviews", "rated", "stars")])
    calendar = F.array(*[F.lit(m) for m in months]).cast("array<date>")
    lasting = F.filter(calendar, lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (totals.where(F.col("reviews") > 0)
            .select(F.explode(lasting).alias("month"), "hotel_id", "reviews",
                    F.when(F.col("rated") > 0, F.col("stars") / F.col("rated")).alias("mean_rating")))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _length(vector: str) -> Column:
    return F.sqrt(_total(F.transform(vector, lambda x: x * x)))


def typical_reviews(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """``(hotel_id, rank, review_id, similarity)``: the reviews closest to the average wording of their hotel.

    A hotel's profile sums its reviews' TF-IDF vectors, each scaled to length 1.  Profiles are
    summed before they are exchanged, and only the best ``k`` reviews a task move to the ranking.
    """
    docs = current_words(spark, root, keep=("hotel_id",))
    vocab = T.Vocabulary.from_words(docs)
    vectors = T.tfidf_vectors(docs.select(F.struct("hotel_id", KEY).alias("id"), "words"), "id", vocab)
    vectors = checkpointed(vectors.select("id.hotel_id", f"id.{KEY}", "weights", _length("weights").alias("length")))
    vectors = vectors.where(F.col("length") > 0)
    sums = [F.sum(F.col("weights")[i] / F.col("length")) for i in range(vocab.size)]
    profiles = vectors.groupBy(F.col("hotel_id").alias("hotel")).agg(F.array(*sums).alias("profile"))
    profiles = profiles.withColumn("profile_length", _length("profile"))
    product = _total(F.zip_with("weights", "profile", lambda x, y: x * y))
    close = (vectors.join(profiles, F.col("hotel_id").eqNullSafe(F.col("hotel")))
             .select("hotel_id", KEY, (product / (F.col("length") * F.col("profile_length"))).alias("similarity")))
    order = Window.partitionBy("hotel_id").orderBy(F.round("similarity", 9).desc(), KEY)
    return (close.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("hotel_id", "rank", KEY, "similarity"))


# -- equivalent SQL (DuckDB dialect), used by the tests to check the jobs above --

RATING_HISTORY_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS month FROM reviews),
known AS (
  SELECT month, review_id, hotel_id, rating
  FROM months JOIN reviews ON CAST(date_trunc('month', ingested_at) AS DATE) <= month
  QUALIFY row_number() OVER (PARTITION BY month, review_id ORDER BY ingested_at DESC) = 1
)
SELECT month, hotel_id, count(*) AS reviews, avg(rating) AS mean_rating FROM known GROUP BY month, hotel_id
"""

TYPICAL_REVIEWS_SQL = _CURRENT_WORDS_CTE + """
, length AS (SELECT review_id, sqrt(sum(tf_idf * tf_idf)) AS length FROM tfidf GROUP BY review_id HAVING sum(tf_idf * tf_idf) > 0),
scaled AS (SELECT cur.hotel_id, review_id, word, tf_idf / length AS x FROM tfidf JOIN length USING (review_id) JOIN cur USING (review_id)),
profile AS (SELECT hotel_id, word, sum(x) AS x FROM scaled GROUP BY hotel_id, word),
size AS (SELECT hotel_id, sqrt(sum(x * x)) AS size FROM profile GROUP BY hotel_id),
close AS (
  SELECT s.hotel_id, s.review_id, sum(s.x * p.x) / any_value(size) AS similarity
  FROM scaled s JOIN profile p ON s.hotel_id = p.hotel_id AND s.word = p.word JOIN size ON size.hotel_id = s.hotel_id
  GROUP BY s.hotel_id, s.review_id
)
SELECT hotel_id, row_number() OVER (PARTITION BY hotel_id ORDER BY round(similarity, 9) DESC, review_id) AS rank, review_id, similarity
FROM close QUALIFY rank <= 3
"""
