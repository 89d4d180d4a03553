"""Exact cosine-distance joins and searches.

Cosine distance is ``1 - a.b / (|a| |b|)``, and exactly 1.0 when either norm
is 0 (the zero vector is at 1.0 from everything, itself included).

**Self join without all pairs.**  Distance ``< t`` (``t <= 1``) means the angle
between the vectors is below ``r = acos(1 - t)``.  Angles on the sphere obey
the triangle inequality, which gives an exact partitioning:

* pick centers (vectors chosen by a hash of their id, so denser regions get
  more centers) -- at most ``max_centers``, broadcast as a small matrix;
* every vector's *home* is its closest center ``c``; it is also a *member* of
  every center ``c'`` whose side of the bisector between ``c`` and ``c'`` is
  within angle ``r`` of the vector (see :func:`_membership`);
* if ``angle(a, b) < r`` then ``b`` is a member of ``a``'s home, so comparing
  the vectors at home in a cell with its members finds every close pair once.

In many dimensions a vector is a member of a large share of all cells, so it is not
sent to each of them.  Vectors are stored in large blocks (:func:`row_blocks`), each pair of
blocks meets in one task, and cells only save comparisons there.  Memory depends
on the size of a block, and each vector is shuffled and stored once, however many blocks there are.

**Sparse non-negative vectors** (TF-IDF weights) use prefix filtering instead
(:func:`sparse_self_join`).

**Searches for a table of keys** (:func:`search_keys`) compare blocks of keys
with blocks of vectors.  Each block pair returns its best rows per key only, so
neither table has a size limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.vector_batches import key_agreements, key_distances, plane_signs
from tessera.functions.vectors import norm
from tessera.session import checkpointed

ANGLE_SLACK = 1e-7
# Vectors compared with all centers at a time: a few matrices of this many rows fit in any worker.
MEMBERSHIP_ROWS = 256


def with_norm(df: DataFrame, vec_col: str, dim: int, out: str = "_norm") -> DataFrame:
    return df.withColumn(out, norm(vec_col, dim))


def choose_centers(vectors: DataFrame, id_col: str, vec_col: str, count: int) -> np.ndarray:
    """Unit vectors of the ``count`` nonzero vectors with the smallest id hash."""
    picked = (vectors.where(F.col("_norm") > 0)
              .orderBy(F.xxhash64(F.col(id_col)), F.col(id_col))
              .limit(count).select(vec_col).collect())
    mat = np.array([list(r[0]) for r in picked], dtype=float)
    return mat / np.linalg.norm(mat, axis=1, keepdims=True)


def _membership(radius: float):
    """Home cells of unit vectors, and a matrix of the cells they are members of, as a closure over plain values.

    A vector ``b`` (home ``h``) is a member of cell ``i`` when it lies within
    angle ``r`` of the half-space of points closer to ``c_i`` than to ``c_h``:
    ``(c_i - c_h) . b >= -sin(r) |c_i - c_h|``.  Any ``a`` with home ``i``
    lies in that half-space, so if ``angle(a, b) < r`` then ``b`` is a member
    of ``a``'s home -- the join stays exact.  This is tighter than the
    triangle-inequality band ``angle(b, c_i) <= angle(b, c_h) + 2r``.
    """
    sin_r = math.sin(radius)
    slack, slice_rows = ANGLE_SLACK, MEMBERSHIP_ROWS

    def members(unit: np.ndarray, centers: np.ndarray):
        home, keep = np.empty(len(unit), np.int64), np.empty((len(unit), len(centers)), bool)
        for at in range(0, len(unit), slice_rows):
            part = slice(at, at + slice_rows)
            cos = np.clip(unit[part] @ centers.T, -1.0, 1.0)
            home[part] = cos.argmax(axis=1)
            idx = np.arange(len(cos))
            gap = np.sqrt(np.maximum(2.0 - 2.0 * np.clip(centers[home[part]] @ centers.T, -1.0, 1.0), 0.0))
            keep[part] = (cos - cos[idx, home[part]][:, None]) >= -sin_r * gap - slack
            keep[at + idx, home[part]] = True
        return home, keep
    return members


# Blocks that a table has at least, once they hold SMALL_BLOCK rows each, so that there is work for many tasks.
FEWEST_BLOCKS, SMALL_BLOCK = 6, 8192


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """mapInArrow body: all rows of a partition, which is one block, as a compressed Arrow stream in one row."""
    batches = [batch for batch in batches if len(batch)]
    if batches:
        rows = pa.Table.from_batches(batches)
        number = rows["_block"][0].as_py()
        rows, sink = rows.drop_columns("_block"), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
            stream.write_table(rows)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([sink.getvalue().to_pybytes()])], ["_block", "_rows"])


def row_blocks(df: DataFrame, key: str, vec_col: str, most_rows: int) -> DataFrame:
    """``(_block, _rows)``: the table in blocks of about ``most_rows`` rows or fewer, stored once, each in a row and a partition of its own."""
    n = df.count()
    count = max(1, math.ceil(n / most_rows), min(FEWEST_BLOCKS, math.ceil(n / SMALL_BLOCK)))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(key, vec_col), F.lit(count)).cast("int")).repartitionById(count, "_block")
    return checkpointed(dealt.mapInArrow(_pack, "_block int, _rows binary"))


def compare_blocks(left: DataFrame, right: DataFrame, compare, schema, once: bool = False) -> DataFrame:
    """What ``compare(left rows, right rows, same block)`` yields for each pair of blocks from :func:`row_blocks`.

    Each pair is a task that reads its two blocks where they are stored, so no row is copied or shuffled for it.
    With ``once``, both sides are the same table, and two blocks meet in one order only.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, left_rows, b, right_rows in zip(*(batch[name] for name in ("_left", "_left_rows", "_right", "_right_rows"))):
                sides = [pa.ipc.open_stream(rows.as_buffer()).read_all().combine_chunks() for rows in (left_rows, right_rows)]
                yield from compare(*sides, once and a == b)

    left, right = (df.select(F.col("_block").alias(name), F.col("_rows").alias(f"{name}_rows"))
                   for df, name in ((left, "_left"), (right, "_right")))
    order = F.col("_left") <= F.col("_right") if once else F.lit(True)
    return left.hint("shuffle_replicate_nl").crossJoin(right).where(order).mapInArrow(compared, schema)


def matrix(rows: pa.Table, vec_col: str) -> np.ndarray:
    """The vectors of a block, one in each row."""
    return rows[vec_col].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).astype(float)


# Rows on either side of one matrix product, and pairs worked out in full at a time.
PRODUCT_ROWS, EXACT_PAIRS = (1024, 4096), 65536
# Greatest error of a cosine in single precision; products in it only choose what is worked out in full.
SINGLE = 1e-5


def _cells(centers: np.ndarray, threshold: float):
    """Groups of left and right rows that hold every close pair once: vectors at home in a cell, and its members."""
    members = _membership(math.acos(1.0 - threshold))

    def groups(unit_a: np.ndarray, unit_b: np.ndarray):
        home, near = members(unit_a, centers)[0], members(unit_b, centers)[1]
        for cell in np.unique(home):
            yield np.flatnonzero(home == cell), np.flatnonzero(near[:, cell]), None
    return groups


def _shared_prefixes(order: list[int], threshold: float):
    """Groups of left and right rows with the same prefix dimension, and the test that it is the first that a pair shares.

    With unit vectors and dimensions visited in ``order``, the prefix keeps
    every nonzero dimension whose tail (itself and all later dimensions) still
    has norm ``>= 1 - threshold``; the rest has a smaller norm.  Because
    the tail norm only falls along the order, two vectors with that similarity
    always share a prefix dimension.
    """
    idx, bound = np.asarray(order, dtype=int), (1.0 - threshold - 1e-9) ** 2

    def prefix(unit: np.ndarray) -> np.ndarray:
        squares = unit[:, idx] ** 2
        return (np.cumsum(squares[:, ::-1], axis=1)[:, ::-1] >= bound) & (squares > 0)

    def groups(unit_a: np.ndarray, unit_b: np.ndarray):
        a, b = prefix(unit_a), prefix(unit_b)
        for at in np.flatnonzero(a.any(axis=0) & b.any(axis=0)):
            yield np.flatnonzero(a[:, at]), np.flatnonzero(b[:, at]), lambda i, j, at=at: ~(a[i, :at] & b[j, :at]).any(axis=1)
    return groups


def _close_pairs(groups, threshold: float, id_col: str, vec_col: str, carry: tuple[str, ...], once: bool):
    """:func:`compare_blocks` body: pairs of a left and a right row closer than ``threshold``, the smaller id first with ``once``."""
    names = ["id_a", "id_b", "distance", *[f"{c}_a" for c in carry], *[f"{c}_b" for c in carry]]

    def found(left: pa.Table, right: pa.Table, x: np.ndarray, y: np.ndarray, distance: np.ndarray) -> list[pa.RecordBatch]:
        x, y = pa.array(x), pa.array(y)
        columns = [left[id_col].take(x), right[id_col].take(y), pa.chunked_array([distance]),
                   *[left[c].take(x) for c in carry], *[right[c].take(y) for c in carry]]
        return pa.table(columns, names=names).combine_chunks().to_batches()

    def compare(left: pa.Table, right: pa.Table, same: bool) -> Iterator[pa.RecordBatch]:
        a, b = matrix(left, vec_col), matrix(right, vec_col)
        ids_a, ids_b = (side[id_col].to_numpy() for side in (left, right))
        norm_a, norm_b = (np.linalg.norm(side, axis=1) for side in (a, b))
        unit_a, unit_b = a / norm_a[:, None], b / norm_b[:, None]
        rows = groups(unit_a, unit_b)
        unit_a, unit_b = unit_a.astype(np.float32), unit_b.astype(np.float32)
        for own, others, first_met in rows:
            for at in range(0, len(others), PRODUCT_ROWS[1]):
                other = others[at:at + PRODUCT_ROWS[1]]
                offered = unit_b[other].T
                for start in range(0, len(own), PRODUCT_ROWS[0]):
                    some = own[start:start + PRODUCT_ROWS[0]]
                    i, j = np.divmod(np.flatnonzero(unit_a[some] @ offered > 1 - threshold - SINGLE), len(other))
                    for part in range(0, len(i), EXACT_PAIRS):
                        x, y = some[i[part:part + EXACT_PAIRS]], other[j[part:part + EXACT_PAIRS]]
                        if same:
                            smaller = ids_a[x] < ids_b[y]
                            x, y = x[smaller], y[smaller]
                        if first_met is not None:
                            first = first_met(x, y)
                            x, y = x[first], y[first]
                        distance = np.clip(1.0 - np.einsum("ij,ij->i", a[x], b[y]) / (norm_a[x] * norm_b[y]), 0.0, 2.0)
                        hit = distance < threshold
                        x, y, distance = x[hit], y[hit], distance[hit]
                        if not once:
                            yield from found(left, right, x, y, distance)
                            continue
                        smaller, greater = ids_a[x] < ids_b[y], ids_a[x] > ids_b[y]
                        yield from found(left, right, x[smaller], y[smaller], distance[smaller])
                        yield from found(right, left, y[greater], x[greater], distance[greater])
    return compare


def _directed(df: DataFrame, id_col: str, vec_col: str, dim: int, carry: tuple[str, ...]) -> DataFrame:
    """The columns that a join needs, of vectors that aren't zero."""
    return with_norm(df.select(id_col, vec_col, *carry), vec_col, dim).where(F.col("_norm") > 0)


def _pair_schema(df: DataFrame, id_col: str, carry: tuple[str, ...]) -> T.StructType:
    columns = [("id_a", id_col), ("id_b", id_col), *[(f"{c}_a", c) for c in carry], *[(f"{c}_b", c) for c in carry]]
    fields = [T.StructField(name, df.schema[c].dataType) for name, c in columns]
    return T.StructType([*fields[:2], T.StructField("distance", T.DoubleType()), *fields[2:]])


def _join_close(left: DataFrame, right: DataFrame | None, id_col: str, vec_col: str, dim: int, threshold: float, carry: tuple[str, ...],
                per_cell: int, max_centers: int, leaf_rows: int) -> DataFrame:
    """Close pairs of both tables, or of ``left`` with itself."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    left = _directed(left, id_col, vec_col, dim, carry)
    schema, n = _pair_schema(left, id_col, carry), left.count()
    if n == 0:
        return left.sparkSession.createDataFrame([], schema)
    centers = choose_centers(left, id_col, vec_col, min(max_centers, math.ceil(n / per_cell)))
    blocks = others = row_blocks(left.drop("_norm"), id_col, vec_col, leaf_rows)
    if right is not None:
        others = row_blocks(_directed(right, id_col, vec_col, dim, carry).drop("_norm"), id_col, vec_col, leaf_rows)
    compare = _close_pairs(_cells(centers, threshold), threshold, id_col, vec_col, carry, once=right is None)
    return compare_blocks(blocks, others, compare, schema, once=right is None)


def self_join(vectors: DataFrame, id_col: str, vec_col: str, dim: int, threshold: float,
              carry: tuple[str, ...] = (), per_cell: int = 2048, max_centers: int = 256,
              leaf_rows: int = 32_768) -> DataFrame:
    """``(id_a, id_b, distance, *carry_a, *carry_b)`` for every pair ``id_a < id_b``
    at cosine distance strictly below ``threshold`` (exact; ``threshold <= 1``).

    There is a center for ``per_cell`` vectors, up to ``max_centers``; blocks have about ``leaf_rows`` rows at most.
    """
    return _join_close(vectors, None, id_col, vec_col, dim, threshold, carry, per_cell, max_centers, leaf_rows)


def cross_join_close(left: DataFrame, right: DataFrame, id_col: str, vec_col: str, dim: int,
                     threshold: float, carry: tuple[str, ...] = (), per_cell: int = 2048,
                     max_centers: int = 256, leaf_rows: int = 32_768) -> DataFrame:
    """``(id_a, id_b, distance, *carry_a, *carry_b)``: every left row and right row closer than
    ``threshold`` (exact), found as by :func:`self_join`."""
    return _join_close(left, right, id_col, vec_col, dim, threshold, carry, per_cell, max_centers, leaf_rows)


def sparse_self_join(vectors: DataFrame, id_col: str, vec_col: str, dim: int, threshold: float,
                     carry: tuple[str, ...] = (), order: list[int] | None = None, leaf_rows: int = 32_768) -> DataFrame:
    """``(id_a, id_b, distance, *carry_a, *carry_b)`` for pairs ``id_a < id_b`` of
    non-negative vectors at cosine distance below ``threshold`` (exact).

    Blocks meet as in :func:`self_join`.  There, prefix filtering (all-pairs similarity search)
    takes the place of cells: dimensions are ordered
    rarest first, and only vectors that share a dimension of their prefixes
    are compared (see :func:`_shared_prefixes`), at the first one they share.
    Rare dimensions belong to few vectors, and a common
    dimension only enters a prefix when a vector has little weight elsewhere.
    Any ``order`` keeps the result exact; without one, dimensions are counted
    and ordered rarest first.
    """
    base = _directed(vectors, id_col, vec_col, dim, carry)
    if order is None:
        entries = base.select(F.posexplode(vec_col).alias("_dim", "_w")).where(F.col("_w") > 0)
        freq = {r["_dim"]: r["c"] for r in entries.groupBy("_dim").agg(F.count(F.lit(1)).alias("c")).collect()}
        order = sorted(range(dim), key=lambda d: (freq.get(d, 0), d))
    blocks = row_blocks(base.drop("_norm"), id_col, vec_col, leaf_rows)
    compare = _close_pairs(_shared_prefixes(order, threshold), threshold, id_col, vec_col, carry, once=True)
    return compare_blocks(blocks, blocks, compare, _pair_schema(base, id_col, carry), once=True)


# -- searches for a table of keys ----------------------------------------------------

KEYS_PER_BLOCK, VECTORS_PER_BLOCK = 256, 8192


def _key_search(names: list[str], planes, bits: int, best: int | None, closer_than: float | None,
                colliding: bool, by_level: bool):
    """Cogrouped body: the wanted rows of one block of keys and one block of vectors."""
    signs = None if planes is None else np.asarray(planes, dtype=float).T

    def search(keys: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if keys.empty or rows.empty:
            return pd.DataFrame(columns=names)
        rows = rows.sort_values("_id", kind="stable")
        a = np.stack(keys["_vec"].to_numpy()).astype(float)
        b = np.stack(rows["_vec"].to_numpy()).astype(float)
        norms = np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
        # Unlike a matrix product, this rounds equal vectors alike wherever they stand, so copies tie.
        products = np.einsum("ij,kj->ik", a, b)
        with np.errstate(divide="ignore", invalid="ignore"):
            distance = np.where(norms == 0, 1.0, np.clip(1.0 - products / norms, 0.0, 2.0))
        equal = np.zeros(distance.shape, np.int32)
        if signs is not None:
            own, other = a @ signs >= 0, b @ signs >= 0
            for first in range(0, signs.shape[1], bits):
                same = np.ones(distance.shape, bool)
                for plane in range(first, first + bits):
                    same &= own[:, plane, None] == other[None, :, plane]
                equal += same
        wanted = np.ones(distance.shape, bool) if closer_than is None else distance < closer_than
        if colliding:
            wanted &= equal > 0
        if best is None:
            i, j = np.nonzero(wanted)
            members = np.zeros(len(i), np.int64)
        else:
            found = []
            for at in range(len(keys)):
                near = np.flatnonzero(wanted[at])
                groups = [near[equal[at, near] == level] for level in np.unique(equal[at, near])] if by_level else [near]
                for group in groups:
                    # Rows are in the order of their ids, which a stable sort keeps among ties.
                    top = group[np.argsort(distance[at, group], kind="stable")[:best]]
                    found += [(at, row, len(group) if n == 0 else 0) for n, row in enumerate(top)]
            i, j, members = np.array(found, np.int64).reshape(-1, 3).T
        columns = keys["_key"].to_numpy()[i], rows["_id"].to_numpy()[j], distance[i, j], equal[i, j], members
        return pd.DataFrame(dict(zip(names, columns)))
    return search


def search_keys(vectors: DataFrame, id_col: str, vec_col: str, keys: DataFrame, key_id: str, key_vec: str = "vec", *,
                planes=None, bits_per_table: int = 1, best: int | None = None, closer_than: float | None = None,
                colliding: bool = False, by_level: bool = False) -> DataFrame:
    """``(key_id, id_col, distance, equal, members)`` of keys and vectors of one length.

    ``equal`` is the number of hash tables (``bits_per_table`` planes each) in which both
    have the same bucket.  ``closer_than`` and ``colliding`` (``equal > 0``) choose rows.
    With ``best``, each pair of blocks returns that many closest rows per key, or per key
    and value of ``equal`` with ``by_level``; ``members`` then adds up to the number of
    rows they were chosen from.  :func:`top_k_per_key` makes the final choice.
    """
    key_blocks = max(1, math.ceil(keys.count() / KEYS_PER_BLOCK))
    row_blocks = max(1, math.ceil(vectors.count() / VECTORS_PER_BLOCK))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int, name: str, vec: str, out: str) -> DataFrame:
        return df.select(F.col(name).alias(out), F.col(vec).cast("array<double>").alias("_vec"),
                         F.pmod(F.xxhash64(name, vec), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))
    left = dealt(keys, "_kb", key_blocks, "_vb", row_blocks, key_id, key_vec, "_key")
    right = dealt(vectors, "_vb", row_blocks, "_kb", key_blocks, id_col, vec_col, "_id")
    names = [key_id, id_col, "distance", "equal", "members"]
    types = [keys.schema[key_id].dataType.simpleString(), vectors.schema[id_col].dataType.simpleString(), "double", "int", "bigint"]
    search = _key_search(names, planes, bits_per_table, best, closer_than, colliding, by_level)
    return (left.groupBy("_kb", "_vb").cogroup(right.groupBy("_kb", "_vb"))
            .applyInPandas(search, ", ".join(f"`{n}` {t}" for n, t in zip(names, types))))


# -- searches for a few given keys ---------------------------------------------------

def key_signs(keys: list, planes) -> list[list[int]]:
    """Signature of each key against ``planes`` (+1 where the dot product is >= 0)."""
    kmat = np.asarray([k for _, k in keys], dtype=float)
    return np.where(kmat @ np.asarray(planes, dtype=float).T >= 0, 1, -1).tolist()


def key_pairs(vectors: DataFrame, vec_col: str, keys: list, key_name: str,
              planes=None, keys_per_pass: int = 1024) -> DataFrame:
    """One row per (vector, key): the vector's columns, ``key_name`` and ``distance``;
    with ``planes``, also ``equal``, the number of signature positions it shares with the key.

    Keys travel with the function as a small matrix, ``keys_per_pass`` per pass
    over the vectors, so no join (and no Cartesian product) is planned.
    """
    cols = vectors.columns
    parts = []
    for start in range(0, len(keys), keys_per_pass):
        chunk = keys[start:start + keys_per_pass]
        ids = F.array(*[F.lit(k) for k, _ in chunk])
        df = vectors.withColumn("_dist", key_distances(vec_col, [v for _, v in chunk]))
        fields = [F.col("_dist")]
        if planes is not None:
            df = df.withColumn("_eq", key_agreements(plane_signs(vec_col, planes), key_signs(chunk, planes)))
            fields.append(F.col("_eq"))
        df = df.select(*cols, F.posexplode(F.arrays_zip(*fields)).alias("_pos", "_z"))
        out = [*cols, ids[F.col("_pos")].alias(key_name), F.col("_z._dist").alias("distance")]
        if planes is not None:
            out.append(F.col("_z._eq").alias("equal"))
        parts.append(df.select(*out))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def top_k_per_key(pairs: DataFrame, key_name: str, id_col: str, k: int) -> DataFrame:
    """``(key, rank, id, distance)``: ``k`` smallest distances per key, ties by id.

    The rank filter lets Spark keep ``k`` rows per key in each task before
    the exchange on the key.
    """
    order = Window.partitionBy(key_name).orderBy(F.asc("distance"), F.asc(id_col))
    ranked = pairs.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(key_name, "rank", id_col, "distance")


def bucket_share_counts(hashed: DataFrame, bucket_col: str, tables: int) -> DataFrame:
    """``(tables_mask, pairs)``: for every non-empty set of tables, the number of unordered
    pairs whose buckets agree in all tables of the set.

    One ``cube`` aggregation counts rows per bucket combination; a group of
    ``c`` rows holds ``c (c - 1) / 2`` pairs, so no pair is ever formed.
    """
    cols = [F.col(bucket_col)[g].alias(f"_t{g}") for g in range(tables)]
    grouped = (hashed.select(*cols).cube(*[f"_t{g}" for g in range(tables)])
               .agg(F.count(F.lit(1)).alias("c"), F.grouping_id().alias("_gid")))
    full = (1 << tables) - 1
    # grouping_id has bit (tables-1-g) set when column g is rolled up.
    mask = F.lit(full) - F.col("_gid")
    rev = F.lit(0)
    for g in range(tables):
        rev = rev + F.when(F.col("_mask").bitwiseAND(1 << (tables - 1 - g)) != 0, 1 << g).otherwise(0)
    return (grouped.withColumn("_mask", mask).where(F.col("_mask") > 0)
            .groupBy("_mask").agg(F.expr("sum(c * (c - 1) div 2)").cast("bigint").alias("pairs"))
            .select(rev.alias("tables_mask"), "pairs"))


def union_pair_count(share_counts: dict[int, int], tables: int) -> int:
    """Pairs sharing a bucket in at least one table, by inclusion-exclusion."""
    total = 0
    for mask, pairs in share_counts.items():
        sign = 1 if bin(mask).count("1") % 2 == 1 else -1
        total += sign * pairs
    return total
