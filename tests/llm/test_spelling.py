"""Spelling variants, on words made up for the tests, against brute force."""

import random

from tessera.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, times):
    rows = {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form = best if best is not None and counts[best] >= times * n else None
        rows[word] = (n, len(others), form, counts.get(form))
    for word in rows:
        root = word
        while rows[root][2]:
            root = rows[root][2]
        rows[word] += (root,)
    return rows


def test_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)
    rng = random.Random(5)
    counts = {"".join(rng.choices("abé", k=rng.randint(3, 8))): 3 * 4 ** rng.randint(0, 4) for _ in range(400)}
    texts = [(i, f"{word.upper() if word.isascii() else word}, " * n, "x") for i, (word, n) in enumerate(counts.items())]
    docs = spark.createDataFrame(texts + [(None, None, "x"), (1, "", None), (2, "12 ... ab", "x")], "doc_id long, text string, word string")
    out = spelling.spelling_variants(docs.repartition(4), shortest=3, least=3, times=4).collect()
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in out}
    assert len(out) == len(got) and got == brute_force(counts, 4)
    assert sum(row[4] not in (word, row[2]) for word, row in got.items()) > 5  # chains of forms occur


def test_texts_without_words_give_no_rows(spark):
    docs = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    assert [(r.word, r.n) for r in spelling.count_words(docs, shortest=3).orderBy("word").collect()] == [("one", 1), ("two", 1)]
