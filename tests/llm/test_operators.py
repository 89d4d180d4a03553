"""Operators on small rows made up for the tests, odd ones included, against plain definitions."""

import math
import os

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessera.llm import (fingerprints, language_model, line_rules, mixing, near_duplicates, personal_data, pieces,
                         quality_model, sharding, web_archives)

SCHEMA = "doc_id long, text string, source string, kept string"
PROSE = "The river rose in spring, and the old mill by the bridge stood under water for a week."
LONG = " ".join(f"word{i % 997}x{i % 13}." for i in range(20_000))
ROWS = [(1, PROSE, "a", "x"), (2, PROSE, "a", "x"), (2, PROSE, "a", "x"), (3, PROSE.replace("week", "month"), "b", None),
        (4, None, "b", "x"), (5, "", None, "x"), (6, " \n\t ", "a", "x"), (None, LONG, "c", "x"), (7, "é 日本 🎉", None, "x")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).cache()


def test_line_rules_drop_menus_and_keep_prose(spark, docs):
    menu = "Home | News | Sport | About\n" + PROSE
    out = {r.doc_id: r for r in line_rules.clean_by_lines(
        spark.createDataFrame([(1, menu), (2, "one two three four five " * 4), (3, None)], "doc_id long, text string")).collect()}
    assert out[1].cleaned_text == PROSE and out[1].kept
    assert out[2].n_repeat_words == 20 and out[2].base_failed and not out[2].kept
    assert out[3].n_words == 0 and not out[3].kept
    judged = line_rules.clean_by_lines(docs)
    assert judged.count() == len(ROWS) and judged.columns.count("kept") == 1
    assert line_rules.clean_by_lines(docs.limit(0)).count() == 0


def test_shards_differ_by_one_row_even_with_one_hot_key(spark):
    rows = spark.range(1003).select(F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id")).alias("key"))
    out = sharding.shard_rows(rows, "key", 7, nodes_per_shard=8).collect()
    sizes = [sorted(r.slot for r in out if r.shard == s) for s in range(7)]
    assert sorted(map(len, sizes)) == [143] * 5 + [144] * 2
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert sharding.shard_rows(rows.limit(0), "key", 7).count() == 0


def test_mix_meets_targets_and_repeats_no_document_too_often(docs):
    sized = docs.withColumn("size", F.size(F.split("text", " "))).withColumn("slot", F.lit("clash"))
    uses = mixing.mix_sources(sized, F.when(F.col("size") > 0, F.col("size")), block=64)
    by_source = uses.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in by_source) and len(by_source) == 4
    rows = uses.groupBy("row").agg(F.sum("taken").alias("taken"), F.first("size").alias("size")).collect()
    assert len(rows) == len(ROWS) and all(r.taken <= 2 * max(r.size or 0, 0) for r in rows)
    assert mixing.mix_sources(docs.limit(0), F.lit(1)).count() == 0


def test_near_duplicates_match_brute_force(spark, docs):
    out = near_duplicates.near_duplicates(docs, width=3, similarity=0.85).collect()
    assert len(out) == len(ROWS)
    assert {r.doc_id: r.component_id for r in out} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, None: None}
    assert {r.doc_id for r in out if r.kept} == {1, 4, 5, 6, 7, None}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    # A chain of edits: neighbours are similar, the ends are not.
    words = [f"w{i}" for i in range(60)]
    chain = [(i, " ".join([f"new{j}" for j in range(2 * i)] + words[2 * i:])) for i in range(8)]

    def shingles(text):
        w = text.split()
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)}
    roots = {i: i for i, _ in chain}
    for i, a in chain:
        for j, b in chain[:i]:
            if len(shingles(a) & shingles(b)) >= 0.85 * len(shingles(a) | shingles(b)):
                old, new = max(roots[i], roots[j]), min(roots[i], roots[j])
                roots = {k: new if v == old else v for k, v in roots.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(chain, "doc_id long, text string"), width=3, similarity=0.85)
    assert {r.doc_id: r.component_id for r in found.collect()} == roots


def test_personal_data_is_found_and_hidden(spark):
    model = personal_data.fit_span_model(spark)
    # Invented contact data.
    texts = ["mail a.b@c.example now", "from 10.0.0.1 to 999.1.1.1", "card 4111 1111 1111 1111", "+1 (830) 555-0100",
             "call (830) 555-0100", "on 2024-01-05 at home", "", None]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), model)
    hidden = {r.id: r.hidden for r in found.withColumn("hidden", personal_data.redact(F.col("text"), F.col("spans"))).collect()}
    assert [hidden[i] for i in range(len(texts))] == [
        "mail [EMAIL] now", "from [IP] to 999.1.1.1", "card [CARD]", "[PHONE]", "call [PHONE]", "on 2024-01-05 at home", "", None]


def test_phone_numbers_are_found_in_any_grouping(spark):
    # Invented contact data.
    personal = ["call me: 0170 123456", "phone 07700 900123", "tel 030 1234567", "reach us on 555-1234", "my mobile is 4155550100",
                "phone: +45 1234567", "so 830-555-0100 is it", "write to jo at example dot org"]
    others = ["call on 2024-01-05 at home", "born 1939-1945", "price $1234567", "order no 4155550100", "3.14159265", "write me at home. We"]
    rows = spark.createDataFrame([(x,) for x in personal + others], "text string")
    found = personal_data.find_personal_data(rows, personal_data.fit_span_model(spark)).collect()
    assert {r.text for r in found if r.spans} == set(personal)


def test_overlapping_personal_data_is_hidden_whole(spark):
    # Invented contact data.
    rows = spark.createDataFrame([("call +1 (415) 555-0100 24help@firm.example now",)], "text string")
    hidden = rows.select(personal_data.redact(F.col("text"), personal_data.strict_spans(F.col("text"))).alias("hidden"))
    assert hidden.first().hidden == "call [PHONE] now"


def test_fingerprints_estimate_weighted_similarity(docs):
    out = fingerprints.fingerprint_texts(docs.select("doc_id", "text"), samples=64).collect()
    prints = {r.doc_id: r.fingerprint for r in out}
    assert len(out) == len(ROWS) and prints[1] == prints[2]
    assert prints[4] == prints[5] == prints[6] == [0] * 64
    assert 0.7 < sum(a == b for a, b in zip(prints[1], prints[3])) / 64 < 1
    assert sum(a == b for a, b in zip(prints[1], prints[None])) <= 2


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in pieces.encode_documents(docs, model).collect():
        assert row.ids == library.encode(row.text or "") and row.decoded_text == (row.text or "")
    encoder = pieces.PieceEncoder(model)
    blanks = [" " * n + "a" * (n % 3) + "\x00>=" * (n % 4) for n in range(80)]
    import pyarrow as pa
    assert encoder.encode(pa.array(blanks)).to_pylist() == library.encode(blanks)


def test_each_different_word_is_encoded_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    import pyarrow as pa
    encoder, seen = pieces.PieceEncoder(model), []
    merge = encoder.encode_words
    encoder.encode_words = lambda words: merge(seen.extend(words) or words)
    # Invented texts: repeated words, marks beside spaces, characters outside the vocabulary, and long words.
    texts = ["unheardof " * 50, "x▁ y  ▁z ▁", "unheardof\U0001d4b3\U0001d4b3 \x00", "ab" * 40 + " unheardof", None, "", "  "]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert encoder.encode(pa.array(texts)).to_pylist() == [library.encode(text or "") for text in texts]
    assert len(seen) == len(set(seen)) and seen.count("▁unheardof") == 1


def test_archived_pages_come_back(spark, tmp_path):
    page = "<p>" + "same " * 40 + "</p>"
    rows = [(3, "http://a", page), (1, "http://b", page), (2, None, "short"), (4, "http://c\r\nX: y", "short"), (5, "http://d", None)]
    folder = f"file://{tmp_path}/archive"
    index = web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    out = {r.record_id: r for r in web_archives.read_records(index, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in out.items()} == {
        "1": ("response", None), "3": ("revisit", "1"), "2": ("response", None), "4": ("response", None), "5": ("response", None)}
    assert bytes(out["1"].payload).decode() == page and out["3"].payload_digest == out["1"].payload_digest
    picked = web_archives.read_records(index.where("record_id = '2'"), folder).collect()
    assert [bytes(r.payload) for r in picked] == [b"short"]


def test_language_scores_are_probabilities_and_prefer_known_text(spark, docs):
    out = language_model.score_texts(docs, docs.where("doc_id = 1"), ["doc_id"]).collect()
    scores = {r.doc_id: r for r in out}
    assert len(out) == len(ROWS) and scores[4].n_tokens == 1 and scores[1].n_known == scores[1].n_tokens
    assert scores[1].score / len(PROSE) > scores[None].score / len(LONG)
    model = language_model.ContextModel(docs)
    known = model.seen_grams().select(F.shiftright("value", 8).alias("context"))
    # Every longest context of the corpus, and the same ones with older bytes that it doesn't have.
    contexts = known.union(known.select(F.col("context").bitwiseAND(0xFFFFFF) + (1 << 32))).union(known.select(F.col("context").bitwiseAND(0xFF))).distinct()
    grams = contexts.select(F.explode(F.sequence(F.col("context") * 256, F.col("context") * 256 + 255)).alias("value"))
    sums = model.logs(grams).groupBy(F.shiftright("value", 8)).agg(F.sum(F.pow(F.lit(10.0), "log")).alias("sum"), F.count("*").alias("n")).collect()
    assert all(abs(r.sum - 1) < 1e-4 and r.n == 256 for r in sums) and len(sums) == contexts.count()
    assert language_model.score_texts(docs.limit(0), docs.limit(0), ["doc_id"]).count() == 0


def partial_matching(learnt, text, order=5):
    """Log10 probability of a text, by the definition."""
    seen = {}
    mark = lambda x: b"\xfe" * order + x.lower().encode() + b"\xff"
    for data in map(mark, learnt):
        for i in range(order, len(data)):
            for n in range(order + 1):
                follow = seen.setdefault(data[i - n:i], {})
                follow[data[i]] = follow.get(data[i], 0) + 1
    data, log = mark(text), 0.0
    for i in range(order, len(data)):
        out = set()
        for n in range(order, -1, -1):
            follow = {k: v for k, v in seen.get(data[i - n:i], {}).items() if k not in out}
            if follow:
                whole = sum(follow.values()) + len(follow)
                log += math.log10(follow.get(data[i], len(follow)) / whole)
                if data[i] in follow:
                    break
                out |= set(follow)
        else:
            log -= math.log10(256 - len(out))
    return log


@pytest.mark.parametrize("frequent", [1 << 22, 1])
def test_language_scores_use_every_context_however_rare(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_GRAMS", frequent)
    learnt = [LONG, PROSE, "El río creció en primavera.", ""]
    texts = [*learnt[1:], "El río creció en otoño.", "The old river \x00 日本"]
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    out = {r.doc_id: r.score for r in language_model.score_texts(table(texts), table(learnt), ["doc_id"]).collect()}
    assert [out[i] for i in range(len(texts))] == pytest.approx([partial_matching(learnt, x) for x in texts], rel=1e-5)


def test_quality_scores_hold_on_unseen_texts(spark):
    good = [(i, f"The {w} went home, and the {w} slept well that night.", 1) for i, w in enumerate(["cat", "dog", "man", "fox"] * 30)]
    bad = [(200 + i, f"BUY {w}!! NOW!! $$$ {w}!! ###", 0) for i, w in enumerate(["GOLD", "CARS", "PILLS"] * 40)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality_model.fit_quality(rows, rows.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = quality_model.score_quality(rows, model).where("doc_id % 2 = 1").collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored)
    odd = quality_model.score_quality(spark.createDataFrame(ROWS, SCHEMA), model).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.score <= 1 for r in odd)
