"""A factorisation machine that scores the quality of whole texts.

Features are a text's words, hashed into a fixed number of slots, and figures about
its structure.  Besides a weight, each feature has a short vector; the products of
these vectors stand for all pairs of features.  Their sum takes linear time, since
``sum_ij <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import batches, word_hashes

SLOTS = 1 << 15
FACTORS = 8
# Kinds of characters whose share in a text is a feature.
CHARACTERS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>{}[]\\^~_=+", b"|", b"!?", b".,;:", b"\n", b" \t")
FIGURES = len(CHARACTERS) + 4


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of texts: where each text's begin, their numbers and their values."""
    encoded = [(text or "").encode() for text in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    bounds = np.cumsum([0, *(len(x) + 1 for x in encoded)])
    words, starts = word_hashes(data)
    cuts = np.searchsorted(starts, bounds)
    lengths = np.maximum(np.diff(bounds) - 1, 1)
    shares = []
    for kind in CHARACTERS:
        found = np.isin(np.arange(256), list(kind))[data]
        shares.append(np.add.reduceat(found, bounds[:-1], dtype=np.int64) / lengths)
    numbers, values, sizes = [], [], []
    for i, (first, last) in enumerate(zip(cuts[:-1], cuts[1:])):
        own = words[first:last]
        count = max(len(own), 1)
        slots, times = np.unique(own % np.uint64(SLOTS), return_counts=True)
        repeated = np.count_nonzero(own[1:] == own[:-1]) / count
        figures = [share[i] for share in shares] + [
            len(np.unique(own)) / count, repeated, min(lengths[i] / count / 20, 1.0), min(np.log1p(len(own)) / 10, 1.0)]
        weights = np.log1p(times)
        numbers += [slots.astype(np.int64), SLOTS + np.arange(FIGURES)]
        values += [weights / max(np.sqrt(weights @ weights), 1e-9), np.minimum(np.array(figures) * 3, 3)]
        sizes.append(len(slots) + FIGURES)
    return np.cumsum([0, *sizes]), np.concatenate(numbers), np.concatenate(values).astype(np.float32)


class FactorisationMachine:
    """Logistic model with pairwise interactions, trained by adaptive gradient steps."""

    def __init__(self, seed: int = 0):
        size = SLOTS + FIGURES
        self.bias = np.zeros(1)
        self.weights = np.zeros(size, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (size, FACTORS)).astype(np.float32)

    def margins(self, starts: np.ndarray, numbers: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(parts, starts[:-1])
        squares = np.add.reduceat(parts * parts, starts[:-1])
        linear = np.add.reduceat(self.weights[numbers] * values, starts[:-1])
        return self.bias + linear + (sums * sums - squares).sum(axis=1) / 2, parts, sums

    def fit(self, starts: np.ndarray, numbers: np.ndarray, values: np.ndarray, labels: np.ndarray,
            epochs: int = 12, rate: float = 0.1, decay: float = 1e-4, batch: int = 200) -> "FactorisationMachine":
        order, random = np.arange(len(labels)), np.random.default_rng(1)
        seen = [np.full_like(x, 1e-3) for x in (self.bias, self.weights, self.vectors)]
        for _ in range(epochs):
            random.shuffle(order)
            for at in range(0, len(order), batch):
                rows = order[at:at + batch]
                sizes = starts[rows + 1] - starts[rows]
                picked = np.repeat(starts[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                own, x = numbers[picked], values[picked]
                margin, parts, sums = self.margins(np.concatenate([[0], np.cumsum(sizes)]), own, x)
                error = (1 / (1 + np.exp(-margin)) - labels[rows]) / len(rows)
                each = np.repeat(error, sizes)[:, None].astype(np.float32)
                slots, place = np.unique(own, return_inverse=True)
                steps = np.zeros((len(slots), FACTORS + 1), np.float32)
                pairs = x[:, None] * (np.repeat(sums, sizes, axis=0) - parts)
                np.add.at(steps, place, each * np.concatenate([x[:, None], pairs], axis=1))
                for values_of, past, step in ((self.weights, seen[1], steps[:, 0]), (self.vectors, seen[2], steps[:, 1:])):
                    step = step + decay * values_of[slots]
                    past[slots] += step * step
                    values_of[slots] -= rate * step / np.sqrt(past[slots])
                seen[0] += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(seen[0])
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chance from 0 to 1 that each text is good."""
        return 1 / (1 + np.exp(-np.clip(self.margins(*features(texts))[0], -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", text: str = "text",
                most_rows: int = 12_000) -> FactorisationMachine:
    """Train on at most ``most_rows`` labelled documents, drawn by a hash of their keys.

    Rows without a key, a label or a matching document are left out.  With no labelled
    rows at all, the model gives every text 0.5.
    """
    # The sample has a fixed greatest size, so it goes to the documents and they stay where they are.
    drawn = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).orderBy(F.xxhash64(key), label).limit(most_rows)
    drawn = drawn.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label"))

    def extracted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in batches(batch, "_text"):
                starts, numbers, values = features(part["_text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["_key"], part["label"], pa.ListArray.from_arrays(starts.astype(np.int32), numbers.astype(np.int32)),
                                                  pa.ListArray.from_arrays(starts.astype(np.int32), values)], ["key", "label", "numbers", "values"])

    kind = labels.schema[key].dataType.simpleString()
    rows = (docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(drawn), F.col("_id") == F.col("_key"))
            .select("_key", "label", "_text")
            .mapInArrow(extracted, f"key {kind}, label double, numbers array<int>, values array<float>").toArrow())
    if not len(rows):
        return FactorisationMachine()
    rows = rows.sort_by("key").combine_chunks()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["numbers"]).to_numpy())])
    flat = [pc.list_flatten(rows[c]).to_numpy() for c in ("numbers", "values")]
    return FactorisationMachine().fit(starts, *flat, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text") -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that the text is good.

    Only the text is looked at.  Null and empty texts are scored by their structure
    alone.  A column named ``score`` is replaced; all rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        table = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [shared.value.score(part["text"].to_pylist()) for part in batches(table, "text")]
        return pa.array(np.concatenate(found) if found else [], pa.float64())
    return docs.withColumn("score", scored(text))
