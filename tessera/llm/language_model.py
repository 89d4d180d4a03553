"""Scoring texts by prediction by partial matching, with byte contexts learnt from a corpus.

The model predicts each byte from the longest context of up to five bytes that the
corpus has.  Bytes not seen there cost an escape to the next shorter context, in which
the bytes already ruled out are excluded.

Every context of the corpus counts, however rare.  The counts are a table that grows
with the corpus.  Only the log probabilities of frequent grams (a context with its next
byte) are sent to all tasks; the other grams of a text are looked up by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import batches, word_hashes
from tessera.session import checkpointed

ORDER = 5
# Grams and words making up less than one part in this many of all are looked up by a join.
FREQUENT_GRAMS = 1 << 22
FREQUENT = 100_000
# Bytes that no UTF-8 text has, for the positions before a text and for its end.
BEFORE, END = 0xFE, 0xFF
GRAM_BITS = 8 * (ORDER + 1)
# Bytes of text handled at a time.  A worker needs up to sixty times as much while it scores.
COUNTED_BYTES, SCORED_BYTES = 2 << 20, 1 << 20


def _grams(texts: list[str | None]) -> np.ndarray:
    """Each byte of the lower-cased texts and each end, with the ``ORDER`` bytes before it, as one number."""
    data = np.frombuffer(b"".join(bytes([BEFORE] * ORDER) + (x or "").encode().lower() + bytes([END]) for x in texts), np.uint8)
    code = np.zeros(max(len(data) - ORDER, 0), np.int64)
    for first in range(ORDER + 1):
        code <<= 8
        code |= data[first:first + len(code)]
    return code[data[ORDER:] != BEFORE]


def _grams_by_text(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct grams of each text: the text's place, the gram and how often the text has it."""
    found = []
    room = 1 << 63 - GRAM_BITS
    for first in range(0, len(texts), room):
        part = texts[first:first + room]
        sizes = [len((x or "").encode().lower()) + 1 for x in part]
        keys = np.sort(np.repeat(np.arange(len(part)), sizes) << GRAM_BITS | _grams(part))
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, times = keys[starts], np.diff(starts, append=len(keys))
        found.append((first + (keys >> GRAM_BITS), keys & (1 << GRAM_BITS) - 1, times))
    return tuple(map(np.concatenate, zip(*found)))


def _count(docs: DataFrame, text: str, values) -> DataFrame:
    """``value`` and ``seen`` over all texts; ``values`` turns a list of texts into an array of integers."""
    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in batches(batch, text, COUNTED_BYTES):
                found, seen = np.unique(values(part[text].to_pylist()), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(seen)], ["value", "seen"])
    return docs.select(text).mapInArrow(counted, "value long, seen long").groupBy("value").agg(F.sum("seen").alias("seen"))


def _words(texts: list[str | None]) -> np.ndarray:
    return word_hashes(np.frombuffer(b"\n".join((x or "").encode() for x in texts), np.uint8))[0].view(np.int64)


def _ending(gram: Column, size: int) -> Column:
    """The last ``size`` bytes of a gram.  A leading 1 tells strings of different sizes apart."""
    return gram.bitwiseAND((1 << 8 * size) - 1).bitwiseOR(F.lit(1 << 8 * size))


class ContextModel:
    """Counts of every context of a corpus, as tables.

    ``grams`` has a row for each string of 1 to ``ORDER`` + 1 bytes: ``string`` and ``seen``.
    ``contexts`` has a row for each string that a byte follows: ``string``, ``total`` (bytes that follow),
    ``kinds`` (different ones) and ``ruled_out`` (how often those follow the next shorter context).
    """

    def __init__(self, docs: DataFrame, text: str = "text"):
        longest = _count(docs, text, _grams)
        strings = F.array(*[F.struct(_ending(F.col("value"), n).alias("string"), (_ending(F.col("value"), n - 1) if n > 1 else F.lit(None).cast("long")).alias("shorter"))
                            for n in range(1, ORDER + 2)])
        grams = checkpointed(longest.select(F.explode(strings).alias("s"), "seen").groupBy("s.string", "s.shorter").agg(F.sum("seen").alias("seen")))
        self.grams = grams.select("string", "seen")
        shorter = grams.select(F.col("string").alias("shorter"), F.col("seen").alias("_shorter_seen"))
        self.contexts = checkpointed(grams.join(shorter, "shorter", "left").groupBy(F.shiftright("string", 8).alias("string")).agg(
            F.sum("seen").alias("total"), F.count("*").alias("kinds"), F.coalesce(F.sum("_shorter_seen"), F.lit(0)).alias("ruled_out")))

    def seen_grams(self) -> DataFrame:
        """``value`` (a gram of the corpus), ``seen`` and ``log``, its last byte's log10 probability."""
        longest = self.grams.where(F.col("string") >= 1 << GRAM_BITS).select(
            F.col("string").bitwiseAND((1 << GRAM_BITS) - 1).alias("value"), "seen", F.shiftright("string", 8).alias("string"))
        return longest.join(self.contexts, "string").select("value", "seen", F.log10(F.col("seen") / (F.col("total") + F.col("kinds"))).alias("log"))

    def logs(self, grams: DataFrame) -> DataFrame:
        """Log10 probability ``log`` of the last byte of each gram in the column ``value``, whose values are distinct."""
        known = checkpointed(grams.select("value").join(self.seen_grams().select("value", "log"), "value", "left"))
        return known.where("log is not null").unionByName(self._escapes(known.where("log is null").select("value")))

    def _escapes(self, grams: DataFrame) -> DataFrame:
        sizes = range(1, ORDER + 1)
        value = F.col("value")
        # The context of each size, and its shorter form with the last byte.
        steps = F.array(*[F.struct(F.lit(n).alias("size"), F.shiftright(_ending(value, n + 1), 8).alias("context"), _ending(value, n + 1).alias("gram"))
                          for n in (0, *sizes)])
        steps = grams.select("value", F.explode(steps).alias("s")).select("value", "s.*")
        contexts = self.contexts.withColumnRenamed("string", "context")
        seen = self.grams.withColumnRenamed("string", "gram")
        # Many grams share a short ending; of those there are no more than 256 ** 2, so each task gets them all.
        short, long = steps.where("size < 2"), steps.where("size >= 2")
        short = short.join(F.broadcast(contexts.where(F.col("context") < 1 << 16)), "context", "left").join(
            F.broadcast(seen.where(F.col("gram") < 1 << 24)), "gram", "left")
        long = long.join(contexts, "context", "left").join(seen, "gram", "left")
        found = short.unionByName(long).groupBy("value").agg(*[
            F.max(F.when(F.col("size") == n, F.struct("total", "kinds", "ruled_out", "seen"))).alias(f"_{n}") for n in (0, *sizes)])
        start = F.struct(F.lit(0.0).alias("log"), F.lit(False).alias("done"), F.lit(0).cast("long").alias("mass"), F.lit(0).cast("long").alias("kinds"))

        def step(state: Column, at: Column) -> Column:
            left = at["kinds"] - state["kinds"]
            whole = at["total"] - state["mass"] + left
            hit = F.struct((state["log"] + F.log10(at["seen"] / whole)).alias("log"), F.lit(True).alias("done"), state["mass"].alias("mass"), state["kinds"].alias("kinds"))
            escape = F.struct((state["log"] + F.when(left > 0, F.log10(left / whole)).otherwise(0.0)).alias("log"), F.lit(False).alias("done"),
                              at["ruled_out"].alias("mass"), at["kinds"].alias("kinds"))
            return F.when(state["done"] | at["total"].isNull(), state).when(at["seen"].isNotNull(), hit).otherwise(escape)
        end = lambda state: F.when(state["done"], state["log"]).otherwise(state["log"] - F.log10(256 - state["kinds"]))
        return found.select("value", F.aggregate(F.array(*[F.col(f"_{n}") for n in (*reversed(sizes), 0)]), start, step, end).alias("log"))


def score_texts(docs: DataFrame, learnt: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """Score all texts of ``docs`` with models learnt from the texts of ``learnt``.

    Returns the columns ``keys`` with ``score`` (log10 probability of the lower-cased
    text by partial matching) and the figures of a smoothed word model for comparison:
    ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens`` and ``base_score``.

    There is one row per input row.  Null counts as the empty text, whose only token is
    its end.  Any other columns are left out.
    """
    spark = docs.sparkSession
    model = ContextModel(learnt, text)
    positions = model.contexts.where("string = 1").agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
    # No more than FREQUENT_GRAMS grams can reach this share.
    grams = model.seen_grams().where(F.col("seen") * FREQUENT_GRAMS >= positions).select("value", "log").toArrow().sort_by("value")
    hot = spark.sparkContext.broadcast((grams["value"].to_numpy(), grams["log"].to_numpy().astype(np.float32)))
    counts = checkpointed(_count(learnt, text, _words))
    words, kinds = counts.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    ends = learnt.count()
    tokens, kinds = words + ends, kinds + (ends > 0)
    # No more than FREQUENT words can reach this share.
    frequent = counts.where(F.col("seen") * FREQUENT >= tokens).orderBy("value").toArrow()
    table = spark.sparkContext.broadcast((frequent["value"].to_numpy(), np.log10(frequent["seen"].to_numpy() + 0.5)))

    def scored(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, logs = table.value
        hot_grams, hot_logs = hot.value
        for batch in parts:
            for part in batches(batch, "_text", SCORED_BYTES):
                texts = part["_text"].to_pylist()
                data = [(x or "").encode() for x in texts]
                found, starts = word_hashes(np.frombuffer(b"\n".join([*data, b""]), np.uint8))
                cuts = np.searchsorted(starts, np.cumsum([0, *(len(x) + 1 for x in data)]))
                found, owner = found.view(np.int64), np.repeat(np.arange(len(data)), np.diff(cuts))
                at = np.minimum(np.searchsorted(values, found), max(len(values) - 1, 0))
                hit = values[at] == found if len(values) else np.zeros(len(found), bool)
                base = np.bincount(owner[hit], logs[at[hit]], len(data)).astype(np.float64) if len(values) else np.zeros(len(data))
                rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~hit], minlength=len(data)))]).astype(np.int32)
                text_of, grams, times = _grams_by_text(texts)
                place = np.minimum(np.searchsorted(hot_grams, grams), max(len(hot_grams) - 1, 0))
                known = hot_grams[place] == grams if len(hot_grams) else np.zeros(len(grams), bool)
                score = np.bincount(text_of[known], hot_logs[place[known]] * times[known], len(data)).astype(np.float64)
                cold = np.concatenate([[0], np.cumsum(np.bincount(text_of[~known], minlength=len(data)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    *(part[k] for k in keys), pa.array(score), pa.array(np.diff(cuts) + 1),
                    pa.array(np.bincount(owner[hit], minlength=len(data))), pa.array(base),
                    pa.ListArray.from_arrays(rare, found[~hit]),
                    pa.ListArray.from_arrays(cold, grams[~known]), pa.ListArray.from_arrays(cold, times[~known].astype(np.int32))],
                    [*keys, "score", "n_tokens", "frequent", "base", "rare", "grams", "times"])

    kinds_of = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    rows = docs.select(*keys, F.col(text).alias("_text")).mapInArrow(
        scored, f"{kinds_of}, score double, n_tokens long, frequent long, base double, rare array<long>, grams array<long>, times array<int>")
    rows = checkpointed(rows).withColumn("_row", F.monotonically_increasing_id())
    rare = (rows.select("_row", F.explode("rare").alias("value")).join(counts, "value", "left").groupBy("_row")
            .agg(F.count("seen").alias("seen"), F.sum(F.log10(F.coalesce("seen", F.lit(0)) + 0.5)).alias("logs")))
    grams = rows.select("_row", F.explode(F.arrays_zip("grams", "times")).alias("g")).select("_row", F.col("g.grams").alias("value"), "g.times")
    escaped = (grams.join(model.logs(grams.select("value").distinct()), "value").groupBy("_row")
               .agg(F.sum(F.col("times") * F.col("log")).alias("_more")))
    end = F.log10(F.lit(ends + 0.5))
    whole = F.log10(F.lit(tokens + 0.5 * (kinds + 1)))
    return rows.join(rare, "_row", "left").join(escaped, "_row", "left").select(
        *keys, "n_tokens", (F.col("frequent") + F.coalesce("seen", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", F.lit(0.0)) + end - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + F.coalesce("_more", F.lit(0.0))).alias("score"))
