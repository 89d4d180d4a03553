"""Hashing and similarity: worked examples, edge cases and brute-force checks."""


import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
import pytest

from tessera.functions.vectors import cosine_distance, signature
from tessera.operators import similarity as S

PLANES = [[1, 1, 1, -1], [1, -1, -1, 1], [-1, 1, -1, 1]]
U = [6.0, 3.0, 5.0, 4.0]
V = [1.0, 4.0, 2.0, 3.0]
Z = [0.0, 0.0, 0.0, 0.0]
M = [-6.0, -3.0, -5.0, -4.0]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame([(1, U), (2, V), (3, Z), (4, M)], "id bigint, vec array<double>")


def test_signatures_and_agreement(small):
    sig = {r["id"]: r["s"] for r in small.select("id", signature("vec", PLANES).alias("s")).collect()}
    assert sig[1] == [1, 1, -1] and sig[2] == [1, -1, 1] and sig[3] == [1, 1, 1] and sig[4] == [-1, -1, 1]
    agree = sum(a == b for a, b in zip(sig[1], sig[2])) / 3
    assert agree == pytest.approx(0.3333, abs=1e-4)


def test_cosine_distance_edge_cases(spark):
    df = spark.createDataFrame([(U, V), (Z, U), (Z, Z), (U, M)], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(cosine_distance("a", "b", 4)).collect()]
    assert got[0] == pytest.approx(0.2125, abs=1e-4)
    assert got[1:] == [1.0, 1.0, 2.0]


def _brute_pairs(vectors, threshold):
    out = {}
    for i, (ia, a) in enumerate(vectors):
        for ib, b in vectors[i + 1:]:
            na, nb = np.linalg.norm(a), np.linalg.norm(b)
            d = 1.0 if na == 0 or nb == 0 else 1 - np.dot(a, b) / (na * nb)
            if d < threshold:
                out[(min(ia, ib), max(ia, ib))] = d
    return out


def _clustered(n, dim, seed):
    # Made-up embeddings for the test: a few tight clusters, exact copies and zeros.
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, dim))
    rows = []
    for i in range(n):
        c = centers[i % 6]
        rows.append((i, (c + rng.normal(scale=0.08, size=dim)).tolist()))
    rows.append((n, rows[0][1]))
    rows.append((n + 1, [0.0] * dim))
    return rows


@pytest.mark.parametrize("per_cell", [2, 16, 1000])
def test_cell_self_join_is_exact(spark, per_cell):
    rows = _clustered(300, 8, 3)
    df = spark.createDataFrame(rows, "id bigint, vec array<double>")
    got = {(r["id_a"], r["id_b"]): r["distance"]
           for r in S.self_join(df, "id", "vec", 8, 0.02, per_cell=per_cell).collect()}
    exp = _brute_pairs([(i, np.array(v)) for i, v in rows], 0.02)
    assert set(got) == set(exp) and len(exp) > 0
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in exp)


def test_sparse_self_join_is_exact(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(250):
        v = np.where(rng.random(20) < 0.3, rng.random(20), 0.0)
        if i % 10 == 0 and rows:
            v = np.array(rows[-1][1]) * 1.01 + np.where(rng.random(20) < 0.05, 0.01, 0.0)
        rows.append((i, v.tolist()))
    rows.append((999, [0.0] * 20))
    df = spark.createDataFrame(rows, "id bigint, vec array<double>")
    got = {(r["id_a"], r["id_b"]) for r in S.sparse_self_join(df, "id", "vec", 20, 0.1).collect()}
    exp = set(_brute_pairs([(i, np.array(v)) for i, v in rows], 0.1))
    assert got == exp and len(exp) > 0


def test_bucket_share_counts_match_enumeration(spark):
    rng = np.random.default_rng(5)
    b = rng.integers(0, 3, size=(60, 3))
    df = spark.createDataFrame([(i, [int(x) for x in b[i]]) for i in range(60)], "id bigint, buckets array<int>")
    shares = {r["tables_mask"]: r["pairs"] for r in S.bucket_share_counts(df, "buckets", 3).collect()}
    total = S.union_pair_count(shares, 3)
    exp = sum(1 for i in range(60) for j in range(i + 1, 60) if (b[i] == b[j]).any())
    assert total == exp


def test_keyed_search_has_no_join(spark, small):
    keys = [(10, U), (11, Z)]
    pairs = S.key_pairs(small, "vec", keys, "key", PLANES)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    got = {(r["key"], r["id"]): (round(r["distance"], 9), r["equal"]) for r in pairs.collect()}
    assert got[(10, 1)] == (0.0, 3)
    assert got[(11, 1)][0] == 1.0 and got[(10, 3)][0] == 1.0
    assert got[(10, 4)] == (2.0, 0)


def test_refined_cells_stay_exact(spark):
    rows = _clustered(400, 8, 9)
    df = spark.createDataFrame(rows, "id bigint, vec array<double>")
    got = {(r["id_a"], r["id_b"]) for r in
           S.self_join(df, "id", "vec", 8, 0.05, per_cell=200, max_centers=2, leaf_rows=40).collect()}
    exp = set(_brute_pairs([(i, np.array(v)) for i, v in rows], 0.05))
    assert got == exp and len(exp) > 0


def test_wide_vector_expressions(spark):
    from tessera.functions.vectors import dot, dot_literal, is_valid
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=300), rng.normal(size=300)
    bad = a.copy()
    bad[7] = float("nan")
    df = spark.createDataFrame([(a.tolist(), b.tolist()), (bad.tolist(), b.tolist())], "a array<double>, b array<double>")
    rows = df.select(dot("a", "b", 300).alias("d"), dot_literal("a", b.tolist()).alias("l"),
                     is_valid("a", 300).alias("ok")).collect()
    assert rows[0]["d"] == pytest.approx(a @ b) and rows[0]["l"] == pytest.approx(a @ b)
    assert rows[0]["ok"] is True and rows[1]["ok"] is False


def test_key_search_over_many_blocks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(S, "VECTORS_PER_BLOCK", 100)
    rng = np.random.default_rng(8)
    vectors, keys, planes = rng.normal(size=(300, 4)), rng.normal(size=(5000, 4)), rng.normal(size=(6, 4))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id bigint, vec array<double>")
    asked = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(keys)], "key bigint, vec array<double>")
    found = S.search_keys(rows, "id", "vec", asked, "key", planes=planes, best=3, by_level=True)
    counts = {(r["key"], r["equal"]): r["n"] for r in found.groupBy("key", "equal").agg(F.sum("members").alias("n")).collect()}
    best = S.top_k_per_key(found, "key", "id", 3).collect()
    distance = 1 - keys @ vectors.T / np.outer(np.linalg.norm(keys, axis=1), np.linalg.norm(vectors, axis=1))
    equal = ((keys @ planes.T >= 0)[:, None] == (vectors @ planes.T >= 0)[None]).sum(axis=2)
    assert {(r["key"], r["rank"]): r["id"] for r in best} == {
        (k, n + 1): i for k, row in enumerate(distance.argsort(axis=1)[:, :3].tolist()) for n, i in enumerate(row)}
    assert counts == {(k, e): n for k in range(5000) for e, n in enumerate(np.bincount(equal[k]).tolist()) if n}
    assert S.search_keys(rows, "id", "vec", asked.limit(0), "key", best=3).count() == 0


def test_rows_meet_once_in_as_many_groups_as_there_are_blocks(spark):
    df = spark.range(300).selectExpr("id", "array(double(id), 1d) AS vec")
    blocks = S.row_blocks(df, "id", "vec", most_rows=100)

    def meet(left, right, same):
        a, b = (np.array(side["id"]) for side in (left, right))
        x, y = (part.ravel() for part in np.meshgrid(a, b))
        yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), pa.array([same] * len(x))], ["x", "y", "same"])

    stored = [pa.ipc.open_stream(r["_rows"]).read_all()["id"].to_pylist() for r in blocks.collect()]
    assert len(stored) == 3 and sorted(i for ids in stored for i in ids) == list(range(300))  # each row is stored once
    pairs = S.compare_blocks(blocks, blocks, meet, "x long, y long, same boolean").collect()
    assert len(pairs) == len({(r["x"], r["y"]) for r in pairs}) == 300 * 300
    once = S.compare_blocks(blocks, blocks, meet, "x long, y long, same boolean", once=True).collect()
    assert len({(r["x"], r["y"]) for r in once} | {(r["y"], r["x"]) for r in once}) == 300 * 300
    assert len(once) == sum(len(a) * len(b) for n, a in enumerate(stored) for b in stored[n:])
