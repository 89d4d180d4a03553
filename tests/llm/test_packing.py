"""Packing, on histograms and texts made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def held(plan, capacity):
    total = np.zeros(capacity + 1, np.int64)
    for times, contents in plan:
        assert times > 0 and sum(length * copies for length, copies in contents) <= capacity
        for length, copies in contents:
            total[length] += times * copies
    return total


def test_plan_holds_every_piece_and_beats_best_fit_on_thirds():
    rng = np.random.default_rng(3)
    stock = np.bincount(rng.integers(1200, 1500, 6000), minlength=4097)
    plan = packing.plan_sequences(stock)
    assert (held(plan, 4096) == stock).all()
    count = sum(times for times, _ in plan)
    # Three pieces a sequence at most; best fit alone wastes several hundred sequences.
    assert 2000 <= count <= 2060 < 2100 < sum(times for times, _ in packing.best_fit(stock))


def test_best_fit_equals_placing_pieces_one_by_one():
    rng = np.random.default_rng(4)
    for _ in range(30):
        stock = np.bincount(rng.integers(1, 65, rng.integers(1, 200)), minlength=65)
        rooms = []
        for length in np.repeat(np.arange(65), stock)[::-1]:
            fits = [room for room in rooms if room >= length]
            room = min(fits, default=64)
            if fits:
                rooms.remove(room)
            rooms.append(room - length)
        plan = packing.best_fit(stock)
        assert (held(plan, 64) == stock).all() and sum(times for times, _ in plan) == len(rooms)


def test_texts_are_cut_as_the_library_encodes_them(spark, tokenizer):
    texts = ["It's 10 o'clock, don't GO!", None, "", " \n\t", "é é 日本語 🎉 x y", "J̌ İstanbul", "word " * 50, "same"] + ["same"]
    docs = spark.createDataFrame([(i if i else None, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, piece string")
    rows = packing.cut_texts(docs.coalesce(1), tokenizer, end=1, capacity=16).collect()
    library = Tokenizer.from_str(tokenizer)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == (i or None)), key=lambda r: r.piece)
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [(r.piece, r.start) for r in own] == [(n, 16 * n) for n in range(len(own))]
        assert all(r.length == 16 for r in own[:-1]) and sum(r.length for r in own) == len(ids)
    assert packing.cut_texts(docs.limit(0), tokenizer, end=1).count() == 0


def test_rows_fill_sequences_without_gaps(spark):
    # A third of the rows has one length, and rows repeat.
    sizes = F.when(F.col("id") % 3 == 0, 100).when(F.col("id") % 50 == 1, None).when(F.col("id") % 50 == 2, 0).otherwise(F.col("id") % 97 + 1)
    rows = spark.range(9000).select((F.col("id") % 4000).alias("key"), sizes.alias("length"), F.lit("old").alias("offset"), F.lit(5).alias("_length"))
    packed = packing.pack_rows(rows.drop("_length"), capacity=128).collect()
    assert len(packed) == 9000
    sequences = {}
    for row in packed:
        if row.length:
            sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        else:
            assert row.sequence_id is None and row.offset is None
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert packing.pack_rows(rows.drop("_length").limit(0)).count() == 0
    with pytest.raises(ValueError, match="more than the 64"):
        packing.pack_rows(rows.drop("_length"), capacity=64)
