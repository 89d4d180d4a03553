"""Property tests: column expressions against plain-Python definitions on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.text import split_tags, tokenize

# Letters, digits, punctuation, blanks and a few accented letters and symbols.
ALPHABET = "abcXYZ019 ;,.-'!?\t\néÉçØ€😀"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=25)


def python_tokens(text):
    return None if text is None else re.sub("[^a-z0-9 ]", "", text.lower()).split(" ")


def python_tags(text):
    return None if text is None else text.lower().split("; ")


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_tokenize_matches_definition(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")
    got = {r["id"]: r["k"] for r in df.select("id", tokenize("t").alias("k")).collect()}
    assert got == {i: python_tokens(v) for i, v in enumerate(values)}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts)
def test_split_tags_matches_definition(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, t string")
    got = {r["id"]: r["k"] for r in df.select("id", split_tags("t").alias("k")).collect()}
    assert got == {i: python_tags(v) for i, v in enumerate(values)}


WORDS = st.sampled_from(["a", "b", "c", "dd", "Ee", "f-g", "h!", ""])
tag_strings = st.lists(st.one_of(st.none(), st.lists(WORDS, max_size=6).map("; ".join)), min_size=1, max_size=20)
doc_texts = st.lists(st.one_of(st.none(), st.lists(WORDS, max_size=8).map(" ".join)), min_size=1, max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=doc_texts)
def test_tfidf_matches_brute_force(spark, values):
    import math
    from tessera.operators import text as T
    docs = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, t string")
    words = T.document_words(docs, "id", "t")
    vocab = T.Vocabulary.from_words(words, k=3)
    toks = {i: [w for w in (python_tokens(v) or []) if w] for i, v in enumerate(values)}
    df = {}
    for ws in toks.values():
        for w in set(ws):
            df[w] = df.get(w, 0) + 1
    top = sorted(df, key=lambda w: (-df[w], w))[:3]
    assert list(vocab.words) == top and vocab.n_docs == len(values)
    expect = {}
    for i, ws in toks.items():
        hits = [w for w in ws if w in top]
        for w in set(hits):
            expect[(i, w)] = round(hits.count(w) / len(hits) * math.log10(len(values) / df[w]), 9)
    got = {(r["id"], r["word"]): round(r["tf_idf"], 9) for r in T.tfidf_long(words, "id", vocab).collect()}
    assert got == expect


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), dim=st.integers(2, 12), threshold=st.floats(0.005, 0.4),
       per_cell=st.integers(2, 60), leaf_rows=st.integers(10, 200))
def test_cell_join_is_exact(spark, seed, dim, threshold, per_cell, leaf_rows):
    import numpy as np
    from tessera.operators.similarity import self_join
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(5, dim))
    # Made-up clustered vectors for the test, with an exact copy and a zero vector.
    vecs = [centers[i % 5] + rng.normal(scale=0.1, size=dim) for i in range(150)]
    vecs += [vecs[0].copy(), np.zeros(dim)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, vec array<double>")
    got = {(r["id_a"], r["id_b"]) for r in
           self_join(df, "id", "vec", dim, threshold, per_cell=per_cell, max_centers=8, leaf_rows=leaf_rows).collect()}
    expect = set()
    for i in range(len(vecs)):
        for j in range(i + 1, len(vecs)):
            na, nb = np.linalg.norm(vecs[i]), np.linalg.norm(vecs[j])
            d = 1.0 if na == 0 or nb == 0 else 1 - vecs[i] @ vecs[j] / (na * nb)
            if d < threshold - 1e-12:
                expect.add((i, j))
            elif d < threshold + 1e-12:
                got.discard((i, j))
    assert got == expect


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), threshold=st.floats(0.02, 0.5))
def test_sparse_join_is_exact(spark, seed, threshold):
    import numpy as np
    from tessera.operators.similarity import sparse_self_join
    rng = np.random.default_rng(seed)
    base = [np.where(rng.random(12) < 0.4, rng.random(12), 0.0) for _ in range(40)]
    # Made-up non-negative weights for the test: near copies of earlier rows and a zero row.
    vecs = base + [v * 1.05 + np.where(rng.random(12) < 0.1, 0.02, 0.0) for v in base[:20]] + [np.zeros(12)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id bigint, vec array<double>")
    got = {(r["id_a"], r["id_b"]) for r in sparse_self_join(df, "id", "vec", 12, threshold).collect()}
    expect = set()
    for i in range(len(vecs)):
        for j in range(i + 1, len(vecs)):
            na, nb = np.linalg.norm(vecs[i]), np.linalg.norm(vecs[j])
            d = 1.0 if na == 0 or nb == 0 else 1 - vecs[i] @ vecs[j] / (na * nb)
            if d < threshold - 1e-12:
                expect.add((i, j))
            elif d < threshold + 1e-12:
                got.discard((i, j))
    assert got == expect


def test_joins_of_typos_send_no_table_to_the_driver(spark):
    from tessera.operators.typos import one_character_apart
    # Invented names, few enough to be broadcast if nothing keeps Spark from it.
    names = spark.createDataFrame([("abba",), ("abb",), ("abbe",), ("queen",)], "name string")
    pairs = one_character_apart(names, "name")
    assert {tuple(r) for r in pairs.collect()} == {("abb", "abba"), ("abb", "abbe"), ("abba", "abbe")}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
