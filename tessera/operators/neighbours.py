"""Exact nearest neighbours between two large tables of vectors, by cosine distance.

Vectors and items are stored in large blocks, and each pair of blocks meets in one task,
which returns the ``k`` nearest items of each of its vectors.  So only these are shuffled,
however the vectors lie.

In a task, items stand in cells, no item in two of them.  At least ``k`` items are as near as the
``k``-th best of the cells' nearest, so only the few that reach it are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.similarity import SINGLE, compare_blocks, matrix, row_blocks
from tessera.session import checkpointed

ITEMS_PER_CELL = 256
# Rows of a block at most, and vectors compared with a block's items at a time.
BLOCK_ROWS, VECTOR_ROWS = 100_000, 128
PLACES = 9  # distances that agree in so many decimals are ties


def _cell_starts(items: np.ndarray, size: int) -> np.ndarray:
    """Where cells of about ``size`` rows start in sorted ``items``; rows of an item stay together."""
    changes = np.flatnonzero(items[1:] != items[:-1]) + 1
    places = np.searchsorted(changes, np.arange(size, len(items), size))
    return np.unique(np.concatenate([[0], changes[places[places < len(changes)]]])).astype(np.int64)


def _compare(k: int, cell_rows: int):
    """The ``k`` nearest items of each vector in one pair of blocks."""
    def compare(asking: pa.Table, offered: pa.Table, same: bool) -> Iterator[pa.RecordBatch]:
        a, b = matrix(asking, "_vec"), matrix(offered, "_vec")
        items, queries = offered["_id"].to_numpy(), asking["_id"].to_numpy()
        order = np.argsort(items, kind="stable")
        items, b = items[order], b[order]
        norm_a, norm_b = (np.linalg.norm(side, axis=1) for side in (a, b))
        unit_a, unit_b = ((side / norm[:, None]).astype(np.float32) for side, norm in ((a, norm_a), (b, norm_b)))
        starts = _cell_starts(items, cell_rows)
        for at in range(0, len(a), VECTOR_ROWS):
            cosines = unit_b @ unit_a[at:at + VECTOR_ROWS].T
            if len(starts) >= k:
                best = np.maximum.reduceat(cosines, starts, axis=0)
                bound = np.partition(best, len(starts) - k, axis=0)[len(starts) - k]
                item, query = np.nonzero(cosines >= bound - 2 * SINGLE)
            else:
                item, query = (part.ravel() for part in np.indices(cosines.shape))
            query += at
            distance = np.clip(1 - np.einsum("ij,ij->i", b[item], a[query]) / (norm_b[item] * norm_a[query]), 0, 2)
            # The nearest vector of each item, then the first k items of each query; ties go by item.
            order = np.lexsort((distance, items[item], query))
            item, query, distance = items[item[order]], query[order], distance[order]
            first = np.concatenate([[True], (item[1:] != item[:-1]) | (query[1:] != query[:-1])])
            item, query, distance = item[first], query[first], distance[first]
            order = np.lexsort((item, np.round(distance, PLACES), query))
            item, query, distance = item[order], query[order], distance[order]
            near = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.RecordBatch.from_arrays([pa.array(queries[query[near]]), pa.array(item[near]), pa.array(distance[near])],
                                             ["_query", "_item", "_distance"])
    return compare


def _nearest(pairs: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` nearest different items of each key, with their rank."""
    pairs = pairs.groupBy(key, "_item").agg(F.min("_distance").alias("_distance"))
    order = Window.partitionBy(key).orderBy(F.round("_distance", PLACES), "_item")
    return pairs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)


def nearest_neighbours(queries: DataFrame, items: DataFrame, key: str, vec: str, dim: int, k: int) -> DataFrame:
    """``key``, ``rank``, ``neighbour`` and ``distance``: the ``k`` items nearest to each key of ``queries``.

    Both tables have ``key`` and ``vec`` (``dim`` finite entries, not all 0), and may have
    several vectors per key; the distance of two keys is the smallest between their vectors.
    Ties (to nine decimals) go by key.  A key that both tables have is its own neighbour.
    """
    queries, items = (df.select(key, F.col(vec).cast("array<double>").alias("_vec")) for df in (queries, items))
    # Numbers in the order of the items are smaller to shuffle than keys of any type.
    names = checkpointed(items.select(F.col(key).alias("neighbour")).distinct().orderBy("neighbour").withColumn("_item", F.monotonically_increasing_id()))
    # Of items with equal vectors, only the first k can be among the k nearest.
    same = Window.partitionBy("_vec").orderBy("_item")
    items = (items.join(names, F.col(key) == F.col("neighbour")).select(F.col("_item"), "_vec").distinct()
             .withColumn("_place", F.row_number().over(same)).where(F.col("_place") <= k))
    items = checkpointed(items.select(F.col("_item").alias("_id"), "_vec"))
    vectors = checkpointed(queries.select("_vec").distinct().select(F.monotonically_increasing_id().alias("_id"), "_vec"))
    blocks = [row_blocks(df, "_id", "_vec", BLOCK_ROWS) for df in (vectors, items)]
    pairs = compare_blocks(*blocks, _compare(k, ITEMS_PER_CELL), "_query long, _item long, _distance double")
    found = _nearest(pairs, "_query", k).drop("_rank")
    pairs = queries.join(vectors, "_vec").join(found, F.col("_id") == F.col("_query")).select(key, "_item", "_distance")
    return (_nearest(pairs, key, k).join(names, "_item")
            .select(key, F.col("_rank").alias("rank"), "neighbour", F.col("_distance").alias("distance")))
