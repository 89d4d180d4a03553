"""Monthly summaries, CSV deliveries, fits by month, robust fits and typos on tables made up for the tests."""

from collections import Counter
from datetime import date, datetime, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import period_counts
from tessera.operators.robust_regression import huber_weights
from tessera.operators.typos import one_character_apart
from tessera.plans import regression, reviews
from tessera.sources.csv import load_csv


def test_summaries_answer_spans_within_their_bound(spark, tmp_path):
    rng = np.random.default_rng(1)
    docs = [(date(2020, int(m), 1), [f"w{w}" for w in rng.zipf(1.3, 12) if w < 5000]) for m in rng.integers(1, 7, 3000)]
    rows = spark.createDataFrame(docs, "month date, words array<string>").repartition(5)
    path, k, rare = str(tmp_path / "summaries"), 20, 50
    period_counts.write_summaries(rows, path, k=k, rare=rare)
    stored = spark.read.parquet(path).count()
    assert stored < len({(m, w) for m, words in docs for w in words}) / 5  # rare words are left out
    for first, last in ((1, 6), (2, 4), (3, 3)):
        inside = [set(words) for m, words in docs if first <= m.month <= last]
        true = Counter(w for words in inside for w in words)
        found = period_counts.widespread_words(spark, path, date(2020, first, 1), date(2020, last, 1), k).collect()
        assert len({r["word"] for r in found}) == k
        least = sorted(true.values(), reverse=True)[k - 1] - len(inside) / rare
        for r in found:
            assert 0 <= true[r["word"]] - r["doc_count_est"] <= len(inside) / rare
            assert true[r["word"]] >= least


def test_summaries_keep_all_words_of_small_vocabularies_and_replace_single_months(spark, tmp_path):
    path = str(tmp_path / "summaries")
    write = lambda docs: period_counts.write_summaries(spark.createDataFrame(docs, "month date, words array<string>"), path, rare=1)
    write([(date(2020, 1, 1), ["a", "a", "b"]), (date(2020, 2, 1), ["a"]), (None, ["z"]), (date(2020, 2, 1), None)])
    write([(date(2020, 2, 1), ["c"])])
    found = period_counts.widespread_words(spark, path, date(2020, 1, 1), date(2020, 2, 1)).collect()
    assert {r["word"]: r["doc_count_est"] for r in found} == {"a": 1, "b": 1, "c": 1}
    assert period_counts.widespread_words(spark, path, date(2021, 1, 1), date(2021, 2, 1)).count() == 0


def test_period_words_cover_the_wanted_spans(spark, sf001):
    rows = reviews.period_words(spark, sf001).collect()
    assert set(Counter((r["first_month"], r["last_month"]) for r in rows).values()) == {100}


def test_csv_records_are_loaded_or_quarantined_whole(spark, tmp_path):
    # Deliberately damaged records.
    (tmp_path / "in").mkdir()
    records = ['1,2,5,"two\nlines, ""quoted"""', '2,2,,""', '3,2,five,fine', '4,2,5', '5,2,5,"a\nb",x', ',,,', '7,2,1.5,"c\nd"']
    (tmp_path / "in" / "a.csv").write_text("Review_id,hotel_id,rating,Text\n" + "\n".join(records) + "\n")
    schema = spark.createDataFrame([], "text string, review_id long, hotel_id long, rating int").schema
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    load_csv(spark, str(tmp_path / "in"), schema, clean, quarantine)
    good = [tuple(r) for r in spark.read.parquet(clean).collect()]
    assert sorted(good, key=str) == sorted([('two\nlines, "quoted"', 1, 2, 5), (None, 2, 2, None), (None, None, None, None)], key=str)
    bad = {r["review_id"]: (r["error"], r["record"]) for r in spark.read.parquet(quarantine).collect()}
    assert bad == {3: ("type", records[2]), 4: ("fields", records[3]), 5: ("fields", records[4]), 7: ("type", records[6])}


def _samples(spark, path, rows):
    schema = "sample_id long, features array<double>, target double, split string, recorded_at timestamp"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/samples.parquet")
    return str(path)


def test_backtest_fits_earlier_months_only(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(400):
        x = rng.uniform(0, 100, 2)
        x = [*x, x[0] + x[1]]  # dependent features: the smallest weights are wanted
        at = datetime(2019 + i % 2, 1 + int(rng.integers(12)), 28, 23, 30, tzinfo=timezone.utc)
        rows.append((i, [float(v) for v in x], float(x[0] - x[1] + rng.uniform(0, 5)), "train" if i % 3 else "validation", at))
    found = regression.backtest(spark, _samples(spark, tmp_path, rows + rows[:50])).collect()
    months = sorted({(r[4].year, r[4].month) for r in rows if r[3] == "validation"})
    expected = []
    for month in months:
        train = [r for r in rows if r[3] == "train" and (r[4].year, r[4].month) < month]
        tested = [r for r in rows if r[3] == "validation" and (r[4].year, r[4].month) == month]
        if train:
            w = np.linalg.lstsq(np.array([r[1] for r in train]), np.array([r[2] for r in train]), rcond=1e-10)[0]
            errors = np.array([r[2] for r in tested]) - np.array([r[1] for r in tested]) @ w
            expected.append((date(*month, 1), len(train), len(tested), np.mean(errors ** 2), w))
    assert [tuple(r)[:3] for r in found] == [e[:3] for e in expected]
    for r, e in zip(found, expected):
        assert r["mse"] == pytest.approx(e[3], rel=1e-8) and r["weights"] == pytest.approx(e[4], abs=1e-8)


def _frame(spark, x, y):
    return spark.createDataFrame([([float(v) for v in a], float(b)) for a, b in zip(x, y)], "x array<double>, y double").repartition(4)


def test_robust_fit_is_the_minimum_and_ignores_how_gross_an_error_is(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 100, (600, 3))
    y = x @ [1.5, 0.3, -0.7] + rng.uniform(0, 5, 600)
    y[:90] += 1000
    w = np.array(huber_weights(_frame(spark, x, y), "x", "y", 3, 5.0))
    slope = np.clip(y - x @ w, -5, 5) @ x / 600
    assert np.abs(slope).max() < 1e-5  # zero at the minimum of a convex loss
    y[:90] *= 50
    assert np.abs(x @ (np.array(huber_weights(_frame(spark, x, y), "x", "y", 3, 5.0)) - w)).max() < 1e-6


def test_robust_fit_picks_the_smallest_of_several_best_weights(spark):
    # Any weight from 5 to 95 is as good for two samples; copies of a feature share its weight.
    assert huber_weights(_frame(spark, [[1], [1]], [0, 100]), "x", "y", 1, 5.0) == pytest.approx([5.0], abs=1e-6)
    assert huber_weights(_frame(spark, [[1, 1], [2, 2]], [2, 4]), "x", "y", 2, 5.0) == pytest.approx([1.0, 1.0], abs=1e-6)
    assert huber_weights(_frame(spark, [[0, 0]], [3]), "x", "y", 2, 5.0) == [0.0, 0.0]
    assert huber_weights(_frame(spark, [[0, 0]], [3]).where(F.lit(False)), "x", "y", 2, 5.0) == [0.0, 0.0]


def test_typos_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = sorted({"".join(rng.choice(list("abé😀"), rng.integers(1, 6))) for _ in range(250)})

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))
    found = one_character_apart(spark.createDataFrame([(t,) for t in texts], "name string"), "name").collect()
    assert sorted(tuple(r) for r in found) == [p for p in combinations(texts, 2) if near(*p)]
