"""Plan shape and partitioning properties of the jobs."""

import pytest

from tessera.plans import artists, regression, reviews, vectors

from helpers import canonical, spark_rows


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [reviews.tfidf_long, reviews.top_terms, reviews.words_by_rating, artists.tag_top_artists,
        artists.tag_cooccurrence, artists.tag_similarity, regression.predict, vectors.nearest,
        vectors.exact_nearest, vectors.multibit_join, vectors.similar_artist_names]


@pytest.mark.parametrize("job", [artists.tag_top_artists, reviews.words_by_rating, vectors.exact_nearest],
                         ids=["tag_top_artists", "words_by_rating", "exact_nearest"])
def test_per_group_top_k_is_limited_before_the_exchange(spark, sf001, job):
    assert "WindowGroupLimit" in _plan(job(spark, sf001))


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = _plan(artists.tag_top_artists(spark, sf001))
    assert "ReadSchema: struct<artist_lastfm:string,tags_lastfm:string,listeners_lastfm:bigint>" in plan
    assert "PushedFilters: [IsNotNull(artist_lastfm)]" in plan
    plan = _plan(reviews.hotel_review_counts(spark, sf001))
    assert "review:" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("job", [reviews.tfidf_long, artists.tag_cooccurrence, vectors.exact_similarity_join,
                                 regression.holdout],
                         ids=["tfidf_long", "tag_cooccurrence", "exact_similarity_join", "holdout"])
def test_results_do_not_depend_on_partitioning(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = job(spark, sf001)
        cols = list(a.columns)
        rows_a = canonical(spark_rows(a), cols, 9)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        rows_b = canonical(spark_rows(job(spark, sf001)), cols, 9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows_a == rows_b and rows_a


def test_nearest_recall_agrees_with_the_searches(spark, sf001):
    exact, hashed, probed = {}, {}, {}
    for target, job in ((exact, vectors.exact_nearest), (hashed, vectors.nearest), (probed, vectors.nearest_multiprobe)):
        for r in job(spark, sf001).collect():
            target.setdefault(r["query_id"], set()).add(r["vec_id"])
    rows = {r["query_id"]: r for r in vectors.nearest_recall(spark, sf001).collect()}
    assert set(rows) == set(exact)
    for qid, truth in exact.items():
        r = rows[qid]
        assert r["exact"] == len(truth)
        assert r["hashed_found"] == len(truth & hashed.get(qid, set()))
        assert r["multiprobe_found"] == len(truth & probed.get(qid, set()))
        assert r["hashed_recall"] == r["hashed_found"] / r["exact"]
