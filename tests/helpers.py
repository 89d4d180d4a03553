"""Comparison helpers shared by the tests."""

import glob
import math
import os

import duckdb


def duck_rows(root, sql):
    """Run DuckDB ``sql`` over the Parquet tables of ``root`` registered as views."""
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).to_arrow_table().to_pylist()


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None) if v.utcoffset().total_seconds() == 0 else v
    return v


def canonical(rows, columns, places=6):
    out = [tuple(_norm(r[c], places) for c in columns) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df):
    return df.toArrow().to_pylist()


def assert_same(df, sql, root, places=6):
    cols = list(df.columns)
    got = canonical(spark_rows(df), cols, places)
    exp = canonical(duck_rows(root, sql), cols, places)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
