"""Streaming jobs over small made-up deliveries, stopped and restarted midway."""

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans.reviews import REVIEW_SCHEMA, current_reviews_frame
from tessera.operators import text as T
from tessera.streaming import reviews as stream_reviews
from tessera.streaming import fitting, scoring


def _ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


# Made-up review deliveries for the test: re-deliveries, an edit, a late older version.
BATCHES = [
    [(1, 10, 5, "Great pool", _ts(1), _ts(1, 1)), (2, 10, 3, "ok room", _ts(1), _ts(1, 2))],
    [(1, 10, 4, "Great pool, noisy bar", _ts(1), _ts(2)), (2, 10, 3, "ok room", _ts(1), _ts(1, 2))],
    [(3, 11, None, None, _ts(2), _ts(3)), (1, 10, 5, "Great pool", _ts(1), _ts(1, 1))],
    [(4, 12, 1, "noisy room", _ts(3), _ts(4)), (2, 10, 2, "ok room, bad bar", _ts(1), _ts(5))],
]


def _land(spark, folder, rows):
    spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_review_stream_survives_restart(spark, tmp_path):
    source, table, counts = str(tmp_path / "in"), str(tmp_path / "current"), str(tmp_path / "counts")
    tfidf, checkpoint = str(tmp_path / "tfidf"), str(tmp_path / "checkpoint")
    for rows in BATCHES[:2]:
        _land(spark, source, rows)
    query = stream_reviews.start(spark, source, table, checkpoint, counts, tfidf)
    query.processAllAvailable()
    query.stop()
    for rows in BATCHES[2:]:
        _land(spark, source, rows)
    query = stream_reviews.start(spark, source, table, checkpoint, counts, tfidf)
    query.processAllAvailable()
    query.stop()

    everything = spark.createDataFrame([r for b in BATCHES for r in b], REVIEW_SCHEMA)
    expected = {r["review_id"]: r["review"] for r in current_reviews_frame(everything).collect()}
    got = {r["review_id"]: r["review"] for r in stream_reviews.current_reviews(spark, table).collect()}
    assert got == expected == {1: "Great pool, noisy bar", 2: "ok room, bad bar", 3: None, 4: "noisy room"}

    words = T.document_words(current_reviews_frame(everything), "review_id", "review")
    exp_counts = {r["word"]: r["doc_count"] for r in T.doc_frequency(words).collect()}
    got_counts = {r["word"]: r["doc_count"] for r in stream_reviews.current_doc_counts(spark, counts).collect()}
    assert got_counts == exp_counts

    vocab = T.Vocabulary.from_words(words)
    exp_w = {(r["review_id"], r["word"]): round(r["tf_idf"], 12) for r in T.tfidf_long(words, "review_id", vocab).collect()}
    got_w = {(r["review_id"], r["word"]): round(r["tf_idf"], 12)
             for r in stream_reviews.current_tfidf(spark, tfidf).collect()}
    assert got_w == exp_w


def test_scoring_stream_scores_each_sample_once(spark, tmp_path):
    schema = "sample_id bigint, features array<double>, target double"
    source, out, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    batches = [[(1, [1.0, 2.0, 3.0], 1.0), (2, None, 1.0)], [(1, [1.0, 2.0, 3.0], 1.0), (3, [1.0], 0.0)]]
    spark.createDataFrame(batches[0], schema).coalesce(1).write.mode("append").parquet(source)
    q = scoring.start_scoring(spark, source, schema, [2.0, 0.5, -0.6], out, checkpoint)
    q.processAllAvailable()
    q.stop()
    spark.createDataFrame(batches[1], schema).coalesce(1).write.mode("append").parquet(source)
    q = scoring.start_scoring(spark, source, schema, [2.0, 0.5, -0.6], out, checkpoint)
    q.processAllAvailable()
    q.stop()
    rows = spark.read.parquet(out).orderBy("sample_id").collect()
    assert [r["sample_id"] for r in rows] == [1, 2, 3]
    assert abs(rows[0]["prediction"] - (2.0 + 1.0 - 1.8)) < 1e-12
    assert rows[1]["prediction"] is None and rows[2]["prediction"] is None
    assert spark.read.parquet(out).agg(F.count("*")).first()[0] == 3


def test_review_stream_keeps_times_of_a_repeated_hour(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up versions of a review, an hour apart: both are half past one on local clocks.
        early, late = (dt.datetime(2023, 11, 5, hour, 30, tzinfo=dt.timezone.utc) for hour in (5, 6))
        source, table = str(tmp_path / "in"), str(tmp_path / "current")
        for text, time in (("new", late), ("old", early)):
            rows = spark.createDataFrame([(1, 10, 5, text, int(early.timestamp()), int(time.timestamp()))],
                                         REVIEW_SCHEMA.replace("timestamp", "bigint"))
            rows = rows.withColumns({c: F.timestamp_seconds(c) for c in stream_reviews.TIMES})
            rows.coalesce(1).write.mode("append").parquet(source)
        query = stream_reviews.start(spark, source, table, str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
        seconds = [F.unix_seconds(c) for c in stream_reviews.TIMES]
        assert [tuple(r) for r in stream_reviews.current_reviews(spark, table).select("review", *seconds).collect()] == [
            ("new", int(early.timestamp()), int(late.timestamp()))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _apply(spark, writer):
    """All made-up deliveries in two batches, the second one repeated as after a failure."""
    halves = [spark.createDataFrame([r for b in part for r in b], REVIEW_SCHEMA) for part in (BATCHES[:2], BATCHES[2:])]
    for batch_id in (0, 1, 1):
        writer(halves[batch_id], batch_id)


def test_batches_are_applied_as_a_whole(spark, tmp_path):
    table = str(tmp_path / "current")
    _apply(spark, stream_reviews.batch_writer(table))
    assert {r["review_id"]: r["review"] for r in stream_reviews.current_reviews(spark, table).collect()} == {
        1: "Great pool, noisy bar", 2: "ok room, bad bar", 3: None, 4: "noisy room"}
    everything = stream_reviews.applied_before(spark, table)
    newer = stream_reviews.newer_versions(everything, everything)
    assert newer.count() == 0
    assert "Python" not in newer._jdf.queryExecution().executedPlan().toString()  # no work review by review


def test_batches_withdraw_the_words_of_replaced_versions(spark, tmp_path):
    counts = str(tmp_path / "counts")
    _apply(spark, stream_reviews.batch_writer(str(tmp_path / "current"), counts))
    assert {r["word"]: r["doc_count"] for r in stream_reviews.current_doc_counts(spark, counts).collect()} == {
        "great": 1, "pool": 1, "noisy": 2, "bar": 2, "ok": 1, "room": 2, "bad": 1}


def test_batches_withdraw_replaced_ratings(spark, tmp_path):
    hotels = str(tmp_path / "hotels")
    _apply(spark, stream_reviews.batch_writer(str(tmp_path / "current"), hotels=hotels))
    assert sorted(map(tuple, stream_reviews.current_hotel_counts(spark, hotels).collect())) == [(10, 2, 3.0), (11, 1, None), (12, 1, 1.0)]


def test_published_weights_come_from_the_counts_kept_batch_by_batch(spark, tmp_path):
    weights = str(tmp_path / "weights")
    _apply(spark, stream_reviews.batch_writer(str(tmp_path / "current"), tfidf=weights))
    current = stream_reviews.current_reviews(spark, str(tmp_path / "current"))
    docs = T.document_words(current, "review_id", "review")
    expected = T.tfidf_long(docs, "review_id", T.Vocabulary.from_words(docs))
    assert sorted(map(tuple, stream_reviews.current_tfidf(spark, weights).collect())) == sorted(map(tuple, expected.collect()))
    counts = stream_reviews.current_doc_counts(spark, f"{weights}/doc_counts")
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, T.doc_frequency(docs).collect()))


def test_a_batch_shuffles_its_texts_once(spark):
    newer = stream_reviews.newer_versions(*[spark.createDataFrame(rows, REVIEW_SCHEMA) for rows in BATCHES[:2]])
    assert newer._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_the_state_of_a_stream_has_a_partition_for_each_core(spark, tmp_path):
    schema = "sample_id bigint, features array<double>, target double"
    source, setting = str(tmp_path / "in"), "spark.sql.shuffle.partitions"
    spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1.0)], schema).coalesce(1).write.parquet(source)
    before, cores = spark.conf.get(setting), spark.sparkContext.defaultParallelism
    spark.conf.set(setting, str(cores + 3))
    try:
        for name, partitions in (("default", None), ("two", 2)):
            starts = (scoring.start_scoring(spark, source, schema, [2.0, 0.5, -0.6], str(tmp_path / name), str(tmp_path / f"{name}-scored"),
                                            partitions=partitions),
                      fitting.start_fitting(spark, source, schema, str(tmp_path / f"{name}-fit"), str(tmp_path / f"{name}-fitted"), 3,
                                            partitions=partitions))
            for query in starts:
                query.processAllAvailable()
                states = query.recentProgress[0]["stateOperators"]
                query.stop()
                assert [s["numShufflePartitions"] for s in states] == [partitions or cores]
        assert spark.conf.get(setting) == str(cores + 3)
    finally:
        spark.conf.set(setting, before)
