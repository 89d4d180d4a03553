"""Near-duplicate documents through an inverted join of MinHash signatures.

1. Every document gets its set of word shingles and a MinHash signature.  Documents
   with the same set are joined at once and go on as one.
2. A signature coordinate with its value is a posting key.  Two sets that are similar
   enough agree in at least ``least_matches`` coordinates, so they share one of their
   ``coordinates - least_matches + 1`` rarest keys.  Only these are posted; keys that
   one set has alone, and those of passages that many documents share, drop out.
3. Members of a posting list are compared: first the number of equal coordinates,
   then, for those above the threshold, the full shingle sets.  Long lists are
   compared in pairs of bounded blocks, and a block pair returns a spanning forest of
   its links, never all of them.
4. Connected components of the links give the classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.shingles import batches, shingle_sets, signatures
from tessera.session import checkpointed

COORDINATES = 24
# Members and shingles of one side of a comparison.
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 500_000


def least_matches(similarity: float, coordinates: int = COORDINATES, missed: float = 1e-5) -> int:
    """Coordinates in which sets of this similarity agree, but for a share ``missed`` of such pairs."""
    below = 0.0
    for matches in range(coordinates):
        below += comb(coordinates, matches) * similarity ** matches * (1 - similarity) ** (coordinates - matches)
        if below > missed:
            return max(1, matches)
    return coordinates


def sketch_documents(docs: DataFrame, text: str, key: str, width: int) -> DataFrame:
    """``key``, ``text_id`` (digest of the text), ``n_shingles``, ``set_id`` and ``signature`` of each row."""
    from hashlib import blake2b

    def sketched(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in batches(batch, "_text", 1 << 20):
                sets = list(shingle_sets(part["_text"].to_pylist(), width))
                some = np.array([len(x) > 0 for x in sets])
                found = iter(signatures([x for x in sets if len(x)], COORDINATES))
                yield pa.RecordBatch.from_arrays([
                    part[key], part["text_id"], pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([blake2b(x.tobytes(), digest_size=16).hexdigest() if len(x) else None for x in sets], pa.string()),
                    pa.array([next(found) if x else None for x in some], pa.list_(pa.int64()))],
                    [key, "text_id", "n_shingles", "set_id", "signature"])

    rows = docs.select(F.col(key), F.md5(F.coalesce(text, F.lit(""))).alias("text_id"), F.col(text).alias("_text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(sketched, f"`{key}` {kind}, text_id string, n_shingles long, set_id string, signature array<long>")


def posting_lists(sets: DataFrame, matches: int) -> DataFrame:
    """``list`` and ``set_id`` of the members of every posting list that has two or more."""
    postings = sets.select("set_id", F.explode("signature").alias("list"))
    frequent = postings.groupBy("list").agg(F.count("*").alias("size")).where("size > 1")
    shared = (postings.join(frequent, "list").groupBy("set_id")
              .agg(F.array_sort(F.collect_list(F.struct("size", "list"))).alias("keys")))
    # Keys that no other set has come first in the order of rarity, and take up places.
    places = F.lit(COORDINATES - matches + 1) - (F.lit(COORDINATES) - F.size("keys"))
    posted = (shared.where(places > 0).select("set_id", F.explode(F.slice("keys", 1, places)).alias("key"))
              .select("set_id", F.col("key.list").alias("list")))
    # Of lists with the same members, one is enough.
    members = F.sum(F.xxhash64("set_id").cast("decimal(38,0)"))
    lists = (posted.groupBy("list").agg(F.count("*").alias("size"), members.alias("members")).where("size > 1")
             .groupBy("size", "members").agg(F.min("list").alias("list")))
    return posted.join(lists.select("list"), "list")


def linked_members(sets: list[np.ndarray], signed: np.ndarray, matches: int, similarity: float) -> list[tuple[int, int]]:
    """Links from members to the first one of their component, by breadth-first search over exact similarities."""
    sizes = np.array([len(x) for x in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(known), bool)
    waiting, links = np.ones(len(sets), bool), []
    for first in range(len(sets)):
        if not waiting[first]:
            continue
        waiting[first] = False
        reached = [first]
        while reached:
            at = reached.pop()
            rest = np.flatnonzero(waiting)
            near = rest[(signed[rest] == signed[at]).sum(axis=1) >= matches]
            if not len(near):
                continue
            own = numbers[starts[at]:starts[at + 1]]
            present[own] = True
            common = np.array([np.count_nonzero(present[numbers[starts[x]:starts[x + 1]]]) for x in near])
            present[own] = False
            near = near[common >= similarity * (sizes[near] + sizes[at] - common) - 1e-9]
            waiting[near] = False
            reached += near.tolist()
            links += [(first, x) for x in near.tolist()]
    return links


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", width: int = 5,
                    similarity: float = 0.8) -> DataFrame:
    """Class of every document: ``key``, ``text_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``similarity``.  ``component_id`` is the smallest key that can
    be reached over links, and ``kept`` marks the document to keep of each class.
    Links are confirmed on full sets; signatures miss about one in 100,000 of the
    pairs that are just similar enough.

    There is one row for each input row.  A text without words is linked with
    nothing and is kept.  Null keys come after all others; a class of rows without
    keys has a null ``component_id``.  Rows that repeat both key and text are kept
    or dropped alike.  Extra columns are left out.
    """
    matches = least_matches(similarity)
    sketches = checkpointed(sketch_documents(docs, text, key, width))
    document = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), "text_id")
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min(document).alias("first"), F.min("signature").alias("signature"), F.max("n_shingles").alias("n_shingles"))
    lists = posting_lists(sets.select("set_id", "signature"), matches)
    members = checkpointed(lists.join(sets.select("set_id", "n_shingles", "first"), "set_id"))

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    blocks = members.groupBy("list").agg(blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("set_id", "list"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own")))
    compared = (members.join(blocks, "list").withColumn("own", own).withColumn("other", F.explode(others))
                .select("set_id", "list", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right")))

    named = members.select("set_id", "first").distinct()
    texts = docs.select(F.col(key).alias("_key"), F.md5(F.coalesce(text, F.lit(""))).alias("_text_id"), F.col(text).alias("_text"))
    same = (F.col("first.text_id") == F.col("_text_id")) & F.col("first.key").eqNullSafe(F.col("_key"))
    texts = texts.join(named, same).select("set_id", "_text").dropDuplicates(["set_id"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table["set_id"].to_pylist()
        sets = list(shingle_sets(table["_text"].to_pylist(), width))
        links = linked_members(sets, signatures(sets, COORDINATES), matches, similarity)
        return pa.table({"a": pa.array([ids[i] for i, _ in links], pa.string()),
                         "b": pa.array([ids[j] for _, j in links], pa.string())})

    links = compared.join(texts, "set_id").groupBy("list", "left", "right").applyInArrow(compare, "a string, b string")
    roots = connected_components(links)
    classes = (sets.select("set_id", "first").join(roots, F.col("set_id") == F.col("node"), "left")
               .select("set_id", "first", F.coalesce("root", "set_id").alias("root")))
    winners = classes.groupBy("root").agg(F.min("first").alias("winner"))
    classes = classes.join(winners, "root").select("set_id", "winner")
    alone = F.col("winner").isNull()
    return sketches.join(classes, "set_id", "left").select(
        key, "text_id", "n_shingles", F.when(alone, F.col(key)).otherwise(F.col("winner.key")).alias("component_id"),
        (alone | (document == F.col("winner"))).alias("kept"))
