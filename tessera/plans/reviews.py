"""Jobs over hotel review deliveries: current reviews, TF-IDF and word statistics.

Every job first merges the deliveries into one current row per review
(greatest ``ingested_at``), then tokenizes the text.  That merge is the only
shuffle of the raw text.  Jobs that need the documents several times (N, the
vocabulary and the weights) checkpoint the tokenized documents to the shared
folder once and reuse them; later exchanges move only word counts.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.time import utc_month
from tessera.functions.vectors import any_equal
from tessera.operators import text as T
from tessera.operators.lsh import RandomHyperplaneLSH, RandomHyperplaneLSHModel
from tessera.operators.period_counts import widespread_words, write_summaries
from tessera.operators.regression import LinearRegression
from tessera.operators.search import search_index, write_index
from tessera.operators.similarity import sparse_self_join
from tessera.operators.dedup import latest_by_key
from tessera.session import checkpointed, scratch_path
from tessera.sources import keyed_table
from tessera.sources.csv import load_csv, read_csv, write_csv
from tessera.sources.tables import read_table

KEY = "review_id"
VERSION = "ingested_at"
REVIEW_COLUMNS = ["review_id", "hotel_id", "rating", "review", "posted_at", "ingested_at"]
REVIEW_SCHEMA = ("review_id bigint, hotel_id bigint, rating int, review string, "
                 "posted_at timestamp, ingested_at timestamp")


def current_reviews_frame(deliveries: DataFrame) -> DataFrame:
    """Current row per review among ``deliveries`` (lazy)."""
    return latest_by_key(deliveries, KEY, VERSION)


def current_words(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(review_id, words, *keep)`` of the current reviews, checkpointed once."""
    deliveries = read_table(spark, root, "reviews").select(KEY, VERSION, "review", *keep)
    current = current_reviews_frame(deliveries)
    return checkpointed(T.document_words(current, KEY, "review", keep=keep))


def corpus(spark: SparkSession, root: str) -> tuple[DataFrame, T.Vocabulary]:
    docs = current_words(spark, root)
    return docs, T.Vocabulary.from_words(docs)


# -- jobs -------------------------------------------------------------------

def upsert_reviews(spark: SparkSession, deliveries: DataFrame, table: str) -> DataFrame:
    """Merge deliveries into the stored current-reviews table and return its new state.

    An older version never replaces a newer one, in whatever order deliveries come.
    Only the parts of the table that hold delivered reviews are rewritten.
    """
    keyed_table.upsert(spark, table, deliveries, REVIEW_SCHEMA, KEY, VERSION)
    return keyed_table.read_table(spark, table, REVIEW_SCHEMA)


def latest_versions(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current-reviews table: every delivery upserted by review_id, newest version kept.

    ``table`` is the folder of the stored table; without it, a new table is made.
    """
    return upsert_reviews(spark, read_table(spark, root, "reviews"), table or scratch_path(spark, "current_reviews"))


def tokenize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, tokens)``: tokens of each current review, empty tokens kept."""
    deliveries = read_table(spark, root, "reviews").select(KEY, VERSION, "review")
    return T.tokenized(current_reviews_frame(deliveries), KEY, "review")


def doc_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc_count)`` over the current reviews."""
    deliveries = read_table(spark, root, "reviews").select(KEY, VERSION, "review")
    docs = T.document_words(current_reviews_frame(deliveries), KEY, "review")
    return T.doc_frequency(docs)


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc_count, rank)``: the 100 most widespread words."""
    deliveries = read_table(spark, root, "reviews").select(KEY, VERSION, "review")
    docs = T.document_words(current_reviews_frame(deliveries), KEY, "review")
    return T.ranked_words(T.doc_frequency(docs)).select("word", "doc_count", "rank")


def idf(spark: SparkSession, root: str) -> DataFrame:
    """``(word, idf)`` for the vocabulary, idf = log10(N / doc_count)."""
    n_docs = read_table(spark, root, "reviews").select(KEY).distinct().count()
    return vocabulary(spark, root).select("word", F.log10(F.lit(float(n_docs)) / F.col("doc_count")).alias("idf"))


def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, word, tf)`` relative to each review's vocabulary tokens."""
    docs, vocab = corpus(spark, root)
    return T.term_frequency(docs, KEY, vocab)


def tfidf_long(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, word, tf_idf)``."""
    docs, vocab = corpus(spark, root)
    return T.tfidf_long(docs, KEY, vocab)


def tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, weights)``: 100 weights in vocabulary rank order."""
    docs, vocab = corpus(spark, root)
    return T.tfidf_vectors(docs, KEY, vocab)


def tfidf_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One row per review with a vocabulary word, one double column per word."""
    docs, vocab = corpus(spark, root)
    return T.tfidf_matrix(T.tfidf_vectors(docs, KEY, vocab), KEY, vocab)


def top_terms(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, rank, word, tf_idf)``: five heaviest words per review."""
    docs, vocab = corpus(spark, root)
    return T.top_terms(T.tfidf_long(docs, KEY, vocab), KEY, 5)


def words_by_rating(spark: SparkSession, root: str) -> DataFrame:
    """``(rating, rank, word, doc_count)``: 20 most widespread words per star rating."""
    deliveries = read_table(spark, root, "reviews").select(KEY, VERSION, "review", "rating")
    docs = T.document_words(current_reviews_frame(deliveries), KEY, "review", keep=("rating",))
    return T.top_words_by_group(docs, "rating", 20)


def hotel_review_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(hotel_id, reviews, mean_rating)`` over current reviews."""
    deliveries = read_table(spark, root, "reviews").select(KEY, VERSION, "hotel_id", "rating")
    current = current_reviews_frame(deliveries)
    return current.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("reviews"),
                                           F.avg("rating").alias("mean_rating"))


def duplicate_texts(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, group_id, group_size)`` for reviews whose token lists coincide."""
    return T.duplicate_groups(current_words(spark, root), KEY)


def near_duplicates(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """``(review_id_a, review_id_b, distance)``: reviews with nearly the same TF-IDF profile.

    Pairs must share the bit of at least one of the saved ``review_terms_8``
    planes and be closer than ``threshold``.  Close pairs come from the exact
    prefix-filtered join for sparse non-negative vectors, so no hash bucket
    is expanded into all its pairs.
    """
    docs, vocab = corpus(spark, root)
    vectors = T.tfidf_vectors(docs, KEY, vocab)
    planes = [[float(v) for v in r["plane"]] for r in
              read_table(spark, root, "lsh_planes").where(F.col("model_id") == "review_terms_8")
              .dropDuplicates(["table_id"]).orderBy("table_id").collect()]
    model = RandomHyperplaneLSHModel(planes)
    model = model.copy({model.inputCol: "weights", model.outputCol: "_sig"})
    hashed = checkpointed(model.transform(vectors))
    # Words in fewer reviews first: the vocabulary already knows each word's document count.
    rarest_first = sorted(range(len(vocab.words)), key=lambda i: (vocab.doc_counts[i], i))
    rarest_first += range(len(vocab.words), vocab.size)
    pairs = sparse_self_join(hashed, KEY, "weights", vocab.size, threshold, carry=("_sig",),
                             order=rarest_first)
    hit = pairs.where(any_equal("_sig_a", "_sig_b", len(planes)))
    return hit.select(F.col("id_a").alias("review_id_a"), F.col("id_b").alias("review_id_b"), "distance")


def vocabulary_approx(spark: SparkSession, root: str) -> DataFrame:
    """``(word, doc_count_est)``: approximate 100 most widespread words."""
    deliveries = read_table(spark, root, "reviews").select(KEY, VERSION, "review")
    return T.approximate_vocabulary(T.document_words(current_reviews_frame(deliveries), KEY, "review"))


def hash_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, signature)``: reviews hashed by their vocabulary word counts, on eight seed-0 planes."""
    docs, vocab = corpus(spark, root)
    counts = T.word_count_vectors(docs, KEY, vocab).select(KEY, array_to_vector("counts").alias("counts"))
    if not vocab.words:  # no planes can be fitted
        return counts.select(KEY, F.array().cast("array<int>").alias("signature"))
    lsh = RandomHyperplaneLSH(inputCol="counts", outputCol="signature", numHashTables=8, seed=0)
    return lsh.fit(counts).transform(counts).select(KEY, "signature")


def csv_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF after exporting current reviews to a headered CSV and reading it back.

    The export (:mod:`tessera.sources.csv`) keeps texts whole -- newlines,
    tabs, quotes, blanks, and null apart from empty; reading uses the header,
    type inference and multi-line records.
    """
    deliveries = read_table(spark, root, "reviews").select(KEY, VERSION, "review")
    current = current_reviews_frame(deliveries).select(KEY, F.col("review").alias("Review"))
    path = scratch_path(spark, "reviews_csv")
    write_csv(current, path)
    read = read_csv(spark, path)
    docs = read.select(F.col(KEY).cast("bigint").alias(KEY), F.col("Review").cast("string").alias("Review"))
    words = checkpointed(T.document_words(docs, KEY, "Review"))
    vocab = T.Vocabulary.from_words(words)
    return T.tfidf_long(words, KEY, vocab)


def rating_model(spark: SparkSession, root: str) -> DataFrame:
    """``(review_id, prediction)``: star ratings learnt from the TF-IDF vectors of rated reviews, for all reviews with a vector.

    The weights are those of least squares without an intercept; the predictions aren't clipped to the scale.
    """
    docs = current_words(spark, root, keep=("rating",))
    vectors = T.tfidf_vectors(docs, KEY, T.Vocabulary.from_words(docs)).withColumn("features", array_to_vector("weights"))
    vectors = checkpointed(vectors.join(docs.select(KEY, "rating"), KEY))
    if vectors.where("rating is not null").isEmpty():
        return vectors.select(KEY, F.lit(0.0).alias("prediction"))
    model = LinearRegression(labelCol="rating", solver="exact").fit(vectors)
    return model.transform(vectors).select(KEY, "prediction")


PHRASES = ("Quiet room", "airport taxi", "late check-out", "crème brûlée")


def search(spark: SparkSession, root: str, phrases: tuple[str, ...] = PHRASES, k: int = 10) -> DataFrame:
    """``(phrase, rank, review_id, score)``: the reviews that match each phrase best, from a stored index of all words."""
    path = scratch_path(spark, "review_index")
    write_index(current_words(spark, root), KEY, path)
    return search_index(spark, path, KEY, phrases, k)


SPANS = ((date(2018, 1, 1), date(2018, 12, 1)), (date(2019, 7, 1), date(2021, 6, 1)),
         (date(2022, 3, 1), date(2022, 3, 1)), (date(2018, 1, 1), date(2025, 12, 1)))


def period_words(spark: SparkSession, root: str, spans: tuple[tuple[date, date], ...] = SPANS) -> DataFrame:
    """``(first_month, last_month, word, doc_count_est)``: the most widespread words of spans of months.

    The texts are read once, for the monthly summaries that answer every span.
    """
    docs = current_words(spark, root, keep=("posted_at",)).withColumn("month", utc_month("posted_at"))
    path = scratch_path(spark, "monthly_words")
    write_summaries(docs, path)
    return reduce(DataFrame.union, [widespread_words(spark, path, first, last) for first, last in spans])


DELIVERY_SCHEMA = StructType().add(KEY, "long").add("hotel_id", "long").add("rating", "integer").add("review", "string")


def load_delivery(spark: SparkSession, path: str) -> DataFrame:
    """``(review_id, error, hotel_id, rating, review)``: the records of a CSV delivery, damaged ones with their error only."""
    clean, quarantine = scratch_path(spark, "clean_reviews"), scratch_path(spark, "quarantined_reviews")
    load_csv(spark, path, DELIVERY_SCHEMA, clean, quarantine)
    good = spark.read.parquet(clean).withColumn("error", F.lit(None).cast("string"))
    return good.unionByName(spark.read.parquet(quarantine).select(KEY, "error"), allowMissingColumns=True).select(
        KEY, "error", "hotel_id", "rating", "review")


# -- equivalent SQL (DuckDB dialect), used by the tests to check the jobs above --

CURRENT_REVIEWS_SQL = """
SELECT review_id, hotel_id, rating, review, posted_at, ingested_at
FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
"""

_CURRENT_WORDS_CTE = f"""
WITH cur AS ({CURRENT_REVIEWS_SQL}),
toks AS (
  SELECT review_id, rating,
         string_split(regexp_replace(lower(review), '[^a-z0-9 ]', '', 'g'), ' ') AS tokens
  FROM cur
),
dw AS (
  SELECT DISTINCT review_id, rating, w AS word
  FROM (SELECT review_id, rating, unnest(tokens) AS w FROM toks)
  WHERE w <> ''
),
df AS (SELECT word, count(*) AS doc_count FROM dw GROUP BY word),
n AS (SELECT count(*) AS n FROM cur),
vocab AS (
  SELECT word, doc_count, CAST(row_number() OVER (ORDER BY doc_count DESC, word) AS INTEGER) AS rank
  FROM df ORDER BY doc_count DESC, word LIMIT 100
),
hits AS (
  SELECT review_id, w AS word FROM (SELECT review_id, unnest(tokens) AS w FROM toks)
  WHERE w IN (SELECT word FROM vocab)
),
tf AS (
  SELECT review_id, word,
         count(*) / sum(count(*)) OVER (PARTITION BY review_id) AS tf
  FROM hits GROUP BY review_id, word
),
tfidf AS (
  SELECT tf.review_id, tf.word, tf.tf * log10((SELECT n FROM n) / vocab.doc_count) AS tf_idf
  FROM tf JOIN vocab USING (word)
)
"""

TOKENIZE_SQL = """
WITH cur AS (""" + CURRENT_REVIEWS_SQL + """)
SELECT review_id, string_split(regexp_replace(lower(review), '[^a-z0-9 ]', '', 'g'), ' ') AS tokens
FROM cur
"""

DOC_FREQUENCY_SQL = _CURRENT_WORDS_CTE + "SELECT word, doc_count FROM df"

VOCABULARY_SQL = _CURRENT_WORDS_CTE + "SELECT word, doc_count, rank FROM vocab"

IDF_SQL = _CURRENT_WORDS_CTE + "SELECT word, log10((SELECT n FROM n) / doc_count) AS idf FROM vocab"

TERM_FREQUENCY_SQL = _CURRENT_WORDS_CTE + "SELECT review_id, word, tf FROM tf"

TFIDF_LONG_SQL = _CURRENT_WORDS_CTE + "SELECT review_id, word, tf_idf FROM tfidf"

TOP_TERMS_SQL = _CURRENT_WORDS_CTE + """
SELECT review_id, rank, word, tf_idf FROM (
  SELECT review_id, word, tf_idf,
         CAST(row_number() OVER (PARTITION BY review_id ORDER BY tf_idf DESC, word) AS INTEGER) AS rank
  FROM tfidf) WHERE rank <= 5
"""

WORDS_BY_RATING_SQL = _CURRENT_WORDS_CTE + """
SELECT rating, rank, word, doc_count FROM (
  SELECT rating, word, count(*) AS doc_count,
         CAST(row_number() OVER (PARTITION BY rating ORDER BY count(*) DESC, word) AS INTEGER) AS rank
  FROM dw GROUP BY rating, word) WHERE rank <= 20
"""

HOTEL_REVIEW_COUNTS_SQL = """
WITH cur AS (""" + CURRENT_REVIEWS_SQL + """)
SELECT hotel_id, count(*) AS reviews, avg(rating) AS mean_rating FROM cur GROUP BY hotel_id
"""

DUPLICATE_TEXTS_SQL = """
WITH cur AS (""" + CURRENT_REVIEWS_SQL + """),
k AS (
  SELECT review_id,
         array_to_string(list_filter(string_split(regexp_replace(lower(review), '[^a-z0-9 ]', '', 'g'), ' '),
                                     lambda x: x <> ''), ' ') AS t
  FROM cur WHERE review IS NOT NULL
),
g AS (SELECT t, min(review_id) AS group_id, count(*) AS group_size FROM k WHERE t <> '' GROUP BY t HAVING count(*) >= 2)
SELECT k.review_id, g.group_id, g.group_size FROM k JOIN g USING (t)
"""

NEAR_DUPLICATES_SQL = _CURRENT_WORDS_CTE + """
, ranked AS (SELECT t.review_id, t.word, t.tf_idf, v.rank FROM tfidf t JOIN vocab v USING (word)),
nrm AS (SELECT review_id, sqrt(sum(tf_idf * tf_idf)) AS nv FROM ranked GROUP BY review_id),
planes AS (SELECT DISTINCT table_id, plane FROM lsh_planes WHERE model_id = 'review_terms_8'),
bits AS (
  SELECT r.review_id, p.table_id, CASE WHEN sum(r.tf_idf * p.plane[r.rank]) >= 0 THEN 1 ELSE -1 END AS bit
  FROM ranked r, planes p GROUP BY r.review_id, p.table_id
),
dots AS (
  SELECT a.review_id AS review_id_a, b.review_id AS review_id_b, sum(a.tf_idf * b.tf_idf) AS d
  FROM ranked a JOIN ranked b ON a.word = b.word AND a.review_id < b.review_id
  GROUP BY a.review_id, b.review_id
),
close AS (
  SELECT review_id_a, review_id_b, greatest(0.0, 1 - d / (na.nv * nb.nv)) AS distance
  FROM dots JOIN nrm na ON na.review_id = review_id_a JOIN nrm nb ON nb.review_id = review_id_b
  WHERE 1 - d / (na.nv * nb.nv) < 0.1
)
SELECT c.review_id_a, c.review_id_b, c.distance FROM close c
WHERE EXISTS (SELECT 1 FROM bits ba JOIN bits bb ON ba.table_id = bb.table_id AND ba.bit = bb.bit
              WHERE ba.review_id = c.review_id_a AND bb.review_id = c.review_id_b)
"""

SEARCH_SQL = """
WITH cur AS (""" + CURRENT_REVIEWS_SQL + """),
phrases AS (SELECT unnest(['Quiet room', 'airport taxi', 'late check-out', 'crème brûlée']) AS phrase),
asked AS (
  SELECT phrase, unnest(string_split(regexp_replace(lower(phrase), '[^a-z0-9 ]', '', 'g'), ' ')) AS word FROM phrases
),
found AS (
  SELECT review_id, unnest(string_split(regexp_replace(lower(review), '[^a-z0-9 ]', '', 'g'), ' ')) AS word FROM cur
),
tf AS (
  SELECT review_id, word, count(*) / sum(count(*)) OVER (PARTITION BY review_id) AS tf
  FROM found WHERE word <> '' GROUP BY review_id, word
),
idf AS (SELECT word, log10((SELECT count(*) FROM cur) / count(*)) AS idf FROM tf GROUP BY word),
scores AS (
  SELECT phrase, review_id, sum(tf * idf) AS score FROM asked JOIN tf USING (word) JOIN idf USING (word)
  GROUP BY phrase, review_id HAVING sum(tf * idf) > 0
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, review_id) AS INTEGER) AS rank,
       review_id, score
FROM scores QUALIFY rank <= 10
"""
