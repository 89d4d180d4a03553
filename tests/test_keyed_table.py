"""Deliveries into a stored table, on rows made up for the tests."""

import random

from tessera.sources import keyed_table

SCHEMA = "id long, version int, value string"


def deliver(spark, path, rows):
    keyed_table.upsert(spark, path, spark.createDataFrame(rows, SCHEMA), SCHEMA, "id", "version")


def stored(spark, path):
    return {r["id"]: (r["version"], r["value"]) for r in keyed_table.read_table(spark, path, SCHEMA).collect()}


def test_one_row_rewrites_one_part(spark, tmp_path):
    path = str(tmp_path / "table")
    deliver(spark, path, [(i, 1, f"v{i}") for i in range(200)])
    before = keyed_table.current_parts(spark, path)[2]
    deliver(spark, path, [(17, 2, None)])
    after = keyed_table.current_parts(spark, path)[2]
    assert len(before) == len(after) == keyed_table.FEWEST_PARTS
    changed = [p for p in before if before[p] != after[p]]
    assert len(changed) == 1
    assert [p.name for p in (tmp_path / "table" / after[changed[0]]).parent.glob("part=*")] == [f"part={changed[0]}"]
    assert stored(spark, path) == {i: (1, f"v{i}") for i in range(200)} | {17: (2, None)}


def test_order_and_batches_of_deliveries_do_not_matter(spark, tmp_path):
    rows = [(i % 40 if i % 7 else None, v, f"{i % 40 if i % 7 else None}-{v}") for i in range(90) for v in (i % 5, i % 3)]
    expected = {}
    for key, version, value in rows:
        expected[key] = max(expected.get(key, (-1, "")), (version, value))
    for seed in (1, 2):
        random.Random(seed).shuffle(rows)
        path = str(tmp_path / f"table{seed}")
        for start in range(0, len(rows), 60 * seed):
            deliver(spark, path, rows[start:start + 60 * seed])
        assert stored(spark, path) == expected


def test_empty_tables_and_deliveries(spark, tmp_path):
    path = str(tmp_path / "table")
    assert stored(spark, path) == {}
    deliver(spark, path, [])
    assert stored(spark, path) == {}
    deliver(spark, path, [(1, 1, "a")])
    deliver(spark, path, [])
    assert stored(spark, path) == {1: (1, "a")}
