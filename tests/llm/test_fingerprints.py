"""Fingerprints against the weighted similarity that they estimate, on texts made up for the tests."""

from collections import Counter

import pytest

from tessera.llm.fingerprints import fingerprint_texts, likeness, weighted_terms


def test_words_weigh_all_their_characters(spark):
    texts = ["ab c ab", "x" * 100_000 + " é" * 3, "", None, " \n "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", weighted_terms("text").alias("terms"))
    found = {r["id"]: sorted(t["weight"] for t in r["terms"] or []) for r in rows.collect()}
    assert found == {0: [1, 4], 1: [3, 100_000], 2: [], 3: [], 4: []}


def test_likeness_estimates_the_weighted_similarity(spark):
    common, long = [f"w{i}" for i in range(60)], "y" * 2000
    pairs = [(common, common), (common + [long], common), (common + [long], common[:5] + [long]), (common[:30], common[15:45])]

    def similarity(a, b):
        a, b = (Counter({w: n * len(w) for w, n in Counter(words).items()}) for words in (a, b))
        return sum((a & b).values()) / sum((a | b).values())
    rows = [(i, side, " ".join(words)) for i, pair in enumerate(pairs) for side, words in enumerate(pair)]
    prints = fingerprint_texts(spark.createDataFrame(rows, "id int, side int, text string"), samples=128)
    a, b = (prints.where(f"side = {side}").select("id", prints.fingerprint.alias(f"f{side}")) for side in (0, 1))
    joined = a.join(b, "id")
    for r in joined.select("id", likeness(joined.f0, joined.f1).alias("likeness")).collect():
        assert r["likeness"] == pytest.approx(similarity(*pairs[r["id"]]), abs=0.17)  # four standard errors
