"""A stored index of hashed vectors that takes deliveries and is searched by bucket.

A vector is stored once for each hash table, in the folder of its bucket.  Deliveries are
appended.  A search opens the buckets of its keys only, and takes each vector once, however
often it was delivered or found.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.lsh import RandomHyperplaneLSHModel
from tessera.operators.similarity import search_keys, top_k_per_key


def add_to_index(vectors: DataFrame, id_col: str, vec_col: str, model: RandomHyperplaneLSHModel, path: str) -> None:
    """Append valid vectors to the index; delivering the same ones again changes no result."""
    hashed = vectors.select(id_col, vec_col, F.posexplode(model.hash_column(vec_col)).alias("table", "bucket"))
    # Ranges spread a full bucket over several files.
    order = ["table", "bucket", id_col]
    hashed.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy("table", "bucket").parquet(path)


def read_buckets(keys: DataFrame, id_col: str, vec_col: str, model: RandomHyperplaneLSHModel, path: str) -> DataFrame:
    """The vectors that share a bucket with one of ``keys`` (column ``vec_col``) in some table."""
    wanted: dict[int, list[int]] = {}
    # No more rows than the index has buckets.
    for table, bucket in keys.select(F.posexplode(model.hash_column(vec_col))).distinct().collect():
        wanted.setdefault(table, []).append(bucket)
    here = reduce(or_, [(F.col("table") == table) & F.col("bucket").isin(buckets) for table, buckets in sorted(wanted.items())], F.lit(False))
    return keys.sparkSession.read.parquet(path).where(here).select(id_col, vec_col).dropDuplicates([id_col])


def search_vector_index(keys: DataFrame, key_id: str, id_col: str, vec_col: str, model: RandomHyperplaneLSHModel, path: str, k: int) -> DataFrame:
    """``(key_id, rank, id_col, distance)``: the ``k`` closest stored vectors that share a bucket with each key."""
    found = search_keys(read_buckets(keys, id_col, vec_col, model, path), id_col, vec_col, keys, key_id, vec_col,
                        planes=model.planes, bits_per_table=model.getBitsPerTable(), best=k, colliding=True)
    return top_k_per_key(found, key_id, id_col, k)
