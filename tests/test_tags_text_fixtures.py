"""Hand-computed cases for tag analytics and TF-IDF, built from small rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tessera.operators import text as T
from tessera.operators.dedup import latest_by_key, merge_latest

# Made-up catalog rows for the test.
ARTISTS = [
    ("A", "Rock; pop", 10, 100),
    ("A", "rock", 30, 100),
    ("B", "ROCK; rock; ", 20, 100),
    ("C", "", 50, 5),
    ("D", None, 99, None),
    ("E", "jazz;blues", None, 7),
]
ARTIST_SCHEMA = "artist string, tags string, listeners bigint, scrobbles bigint"


@pytest.fixture(scope="module")
def artists(spark):
    return spark.createDataFrame(ARTISTS, ARTIST_SCHEMA)


# Made-up review texts for the test.
DOCS = [
    (1, "Good, good hotel!"),
    (2, "good room"),
    (3, "Bad  hotel"),
    (4, "!!!"),
    (5, None),
    (6, "good\nroom good"),
]


def test_tfidf_fixture_values(spark):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string")
    words = T.document_words(docs, "doc_id", "text")
    vocab = T.Vocabulary.from_words(words, k=2)
    assert vocab.words == ("good", "hotel") and vocab.doc_counts == (3, 2) and vocab.n_docs == 6
    got = {(r["doc_id"], r["word"]): round(r["tf_idf"], 6) for r in T.tfidf_long(words, "doc_id", vocab).collect()}
    assert got == {(1, "good"): 0.200687, (1, "hotel"): 0.15904, (2, "good"): 0.30103,
                   (3, "hotel"): 0.477121, (6, "good"): 0.30103}


def test_tokenize_keeps_empty_tokens_and_null(spark):
    docs = spark.createDataFrame([(1, "a  b"), (2, ""), (3, None), (4, "Check-in café")], "id bigint, t string")
    got = {r["id"]: r["tokens"] for r in T.tokenized(docs, "id", "t").collect()}
    assert got == {1: ["a", "", "b"], 2: [""], 3: None, 4: ["checkin", "caf"]}


def test_tf_sums_to_one_per_document(spark, sf001):
    from tessera.plans import reviews
    tf = reviews.term_frequency(spark, sf001)
    sums = tf.groupBy("review_id").agg(F.sum("tf").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)


def test_latest_version_wins_regardless_of_batches(spark):
    rows = [(1, "old", 1), (1, "new", 3), (1, "mid", 2), (2, "x", 5), (2, "x", 5)]
    df = spark.createDataFrame(rows, "id bigint, body string, at int")
    once = {r["id"]: r["body"] for r in latest_by_key(df, "id", "at").collect()}
    first = latest_by_key(df.where("at >= 3"), "id", "at")
    later = merge_latest(first, df.where("at < 3"), "id", "at")
    assert once == {1: "new", 2: "x"}
    assert {r["id"]: r["body"] for r in later.collect()} == once


def test_vocabulary_ties_break_by_word(spark):
    docs = spark.createDataFrame([(1, "b a"), (2, "c a"), (3, "c b")], "id bigint, t string")
    words = T.document_words(docs, "id", "t")
    assert T.Vocabulary.from_words(words, k=2).words == ("a", "b")


def test_csv_round_trip_keeps_texts_whole(spark, tmp_path):
    from tessera.sources.csv import read_csv, write_csv
    # Made-up review texts for the test, chosen to break naive CSV handling.
    texts = ['plain', 'say "hi"', 'line one\nline two', '\ttabbed\t', '  padded  ', '', None,
             'comma, inside', 'back\\slash"', '\r\nwindows\r\n', '""']
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, Review string")
    path = str(tmp_path / "export")
    write_csv(df.repartition(3), path)
    back = {r["id"]: r["Review"] for r in read_csv(spark, path).collect()}
    assert back == dict(enumerate(texts))


def test_approximate_vocabulary_reads_every_document(spark):
    # Made-up documents for the test: word "w0" in every document, "w1" in every other one, the rest once.
    rows = [(i, f"w0 w1 x{i}" if i % 2 == 0 else f"w0 x{i} x{i}") for i in range(400)]
    words = T.document_words(spark.createDataFrame(rows, "id bigint, t string").repartition(7), "id", "t")
    assert [tuple(r) for r in T.approximate_vocabulary(words, k=2).collect()] == [("w0", 400), ("w1", 200)]
    assert T.approximate_vocabulary(words.limit(0)).count() == 0


def test_dense_weights_equal_the_long_ones(spark):
    # Made-up documents for the test.
    texts = ["sea view sea", "view", "?!", None, "pool " * 3000 + "sea"]
    words = T.document_words(spark.createDataFrame(list(enumerate(texts)), "id bigint, t string"), "id", "t")
    vocab = T.Vocabulary.from_words(words, 2)
    assert vocab.words == ("sea", "view")
    counts = {r["id"]: r["counts"] for r in T.word_count_vectors(words, "id", vocab).collect()}
    assert counts == {0: [2, 1], 1: [0, 1], 4: [1, 0]}
    long = {(r["id"], r["word"]): r["tf_idf"] for r in T.tfidf_long(words, "id", vocab).collect()}
    for row in T.tfidf_vectors(words, "id", vocab).collect():
        assert row["weights"] == pytest.approx([long.get((row["id"], w), 0.0) for w in vocab.words])
    nothing = words.limit(0)
    assert T.tfidf_vectors(nothing, "id", T.Vocabulary.from_words(nothing)).count() == 0


def test_stored_reviews_keep_the_newer_version(spark, tmp_path):
    from tessera.plans.reviews import REVIEW_SCHEMA, upsert_reviews
    # Made-up deliveries for the test: the older version comes in a later call.
    table, first, second = str(tmp_path / "current"), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    upsert_reviews(spark, spark.createDataFrame([(1, 1, 5, "new", first, second)], REVIEW_SCHEMA), table)
    late = spark.createDataFrame([(1, 1, 2, "old", first, first), (2, 1, None, "other", first, first)], REVIEW_SCHEMA)
    stored = upsert_reviews(spark, late, table)
    assert {r["review_id"]: r["review"] for r in stored.collect()} == {1: "new", 2: "other"}
