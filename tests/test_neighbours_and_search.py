"""Nearest neighbours and phrase search on small tables made up for the tests, against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import neighbours, search
from tessera.plans import reviews


def nearest(queries, items, k):
    """Neighbours by the definition, as ``{key: [(neighbour, rounded distance)]}``."""
    out = {}
    for key in {q for q, _ in queries}:
        best = {}
        for query, x in queries:
            for item, y in items:
                if query == key:
                    distance = max(0.0, 1 - float(np.dot(x, y)) / (np.linalg.norm(x) * np.linalg.norm(y)))
                    best[item] = min(best.get(item, 2), round(distance, 9))
        out[key] = sorted(((d, item) for item, d in best.items()))[:k]
    return out


def test_neighbours_equal_brute_force_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ITEMS_PER_CELL", 8)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 32)
    rng = np.random.default_rng(6)
    middles = rng.normal(size=(12, 6))
    vectors = middles[rng.integers(0, 12, 420)] + 0.2 * rng.normal(size=(420, 6))
    vectors[::3] = vectors[0]  # a third of all rows are copies
    rows = [(f"k{i % 300:03d}", [float(x) for x in v]) for i, v in enumerate(vectors)]
    items, queries = rows[:260], rows[200:] + [("scaled", [1000 * x for x in rows[1][1]])]
    schema = "key string, vec array<double>"
    out = neighbours.nearest_neighbours(spark.createDataFrame(queries, schema).repartition(3), spark.createDataFrame(items, schema), "key", "vec", 6, 5)
    got = {}
    for r in out.orderBy("key", "rank").collect():
        got.setdefault(r.key, []).append((round(r.distance, 9), r.neighbour))
        assert r.rank == len(got[r.key])
    assert got == nearest(queries, items, 5)
    empty = spark.createDataFrame([], schema)
    some = spark.createDataFrame(items[:3], schema)
    assert neighbours.nearest_neighbours(some, empty, "key", "vec", 6, 5).count() == 0
    assert neighbours.nearest_neighbours(empty, some, "key", "vec", 6, 5).count() == 0


def test_search_ranks_by_tf_idf_and_reads_only_its_words(spark, tmp_path):
    texts = {1: "red red boat", 2: "red house", 3: "", 4: None, 5: "boat boat boat boat", 6: "blue sky", 7: "blue sky"}
    docs = spark.createDataFrame(list(texts.items()), "id long, text string").select("id", F.split("text", " ").alias("words"))
    docs = docs.select("id", F.array_remove("words", "").alias("words"))
    path = str(tmp_path / "index")
    search.write_index(docs, "id", path)
    rows = search.search_index(spark, path, "id", ["Red boat!", "sky", "nothing", "sky"], k=2).collect()
    got = {(r.phrase, r["rank"]): (r.id, r.score) for r in rows}
    rare = math.log10(7 / 2)
    assert got == {("Red boat!", 1): (1, pytest.approx(rare)), ("Red boat!", 2): (5, pytest.approx(rare)),
                   ("sky", 1): (6, pytest.approx(rare / 2)), ("sky", 2): (7, pytest.approx(rare / 2))}
    plan = search.read_postings(spark, path, ["sky"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "EqualTo(word,sky)" in plan


@pytest.fixture
def few_words(spark, tmp_path):
    """A folder with reviews that have six different words, and the saved planes."""
    texts = ["good clean room", "bad room", "good good staff", "bad loud", "", "good clean room", None]
    rows = [(i, 1, [5, 1, None, 2, 3, 5, 4][i], text) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "review_id long, hotel_id long, rating int, review string")
    table.withColumns({"posted_at": F.lit("2020-01-01").cast("timestamp"), "ingested_at": F.lit("2020-01-02").cast("timestamp")}).write.parquet(
        str(tmp_path / "reviews.parquet"))
    planes = spark.range(8).select(F.lit("review_terms_8").alias("model_id"), F.col("id").cast("int").alias("table_id"),
                                   F.array_repeat(F.lit(1.0), 100).alias("plane"))
    planes.write.parquet(str(tmp_path / "lsh_planes.parquet"))
    return str(tmp_path)


def test_small_vocabularies_give_vectors_of_full_length(spark, few_words):
    vectors = {r.review_id: r.weights for r in reviews.tfidf_vectors(spark, few_words).collect()}
    assert set(vectors) == {0, 1, 2, 3, 5} and all(len(v) == 100 and not any(v[6:]) for v in vectors.values())
    assert [(r.review_id_a, r.review_id_b) for r in reviews.near_duplicates(spark, few_words).collect()] == [(0, 5)]
    assert all(len(r.signature) == 8 for r in reviews.hash_word_counts(spark, few_words).collect())


def test_ratings_follow_the_least_squares_fit(spark, few_words):
    vectors = {r.review_id: r.weights for r in reviews.tfidf_vectors(spark, few_words).collect()}
    ratings = {0: 5, 1: 1, 3: 2, 5: 5}
    weights = np.linalg.lstsq(np.array([vectors[i] for i in ratings]), np.array(list(ratings.values())), rcond=None)[0]
    got = {r.review_id: r.prediction for r in reviews.rating_model(spark, few_words).collect()}
    assert got == {i: pytest.approx(float(np.dot(v, weights))) for i, v in vectors.items()}


def test_tasks_of_the_index_stay_small_however_many_words_there_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "WORDS_PER_TASK", 50)
    docs = spark.range(40).select("id", F.expr("transform(sequence(1, 10), n -> concat('w', (id + n) % 20))").alias("words")).coalesce(1)
    search.write_index(docs, "id", str(tmp_path / "index"))
    postings = spark.read.parquet(str(tmp_path / "index" / "postings"))
    tasks = postings.select(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).groupBy("task").count().collect()
    assert sum(r["count"] for r in tasks) == 400 and max(r["count"] for r in tasks) <= 150
