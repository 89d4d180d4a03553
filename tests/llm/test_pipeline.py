"""Stages of the corpus pipeline on texts made up for the test."""

import os
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = "The river rose in spring, and the old mill by the bridge stood under water for a week. Nobody had seen that before."
OTHER = "A small train climbs the hill every morning, full of children who sing loudly until they reach their school at the top."


def table(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, x, "en", s, None if x is None else len(x)) for i, (x, s) in enumerate(zip(texts, sources))], SCHEMA)


def test_quality_rules_drop_bad_lines_and_documents(spark):
    docs = table(spark, [STORY + "\nHome | News | Sport", "too short", None, "", "one two three four five " * 5])
    out = corpus_pipeline.apply_quality_rules(spark, docs, "").collect()
    assert [tuple(r) for r in out] == [(0, STORY, "en", "a", len(STORY))]


def test_one_document_of_each_group_of_copies_stays(spark):
    docs = table(spark, [STORY, OTHER, STORY, STORY.replace("before", "since"), None, ""])
    docs = docs.union(docs)  # every row is repeated
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns and sorted(r.doc_id for r in out.collect()) == [0, 1, 4, 5]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_personal_data_is_hidden(spark):
    out = {r.doc_id: r for r in corpus_pipeline.hide_personal_data(spark, table(spark, ["to a@b.example, please", STORY, None]), "").collect()}
    assert out[0].text == "to [EMAIL], please" and out[0].n_chars == len(out[0].text)
    assert out[1].text == STORY and out[2].text is None


def test_mix_repeats_whole_documents_in_the_sources_shares(spark):
    texts = [f"{name}{i} " * 20 for name in "abc" for i in range(30)]
    docs = table(spark, texts, [x[0] for x in texts])
    docs = docs.union(docs.where("doc_id = 0"))  # a repeated row counts twice
    out = corpus_pipeline.mix_sources(spark, docs, "")
    assert out.columns == docs.columns
    words = Counter(word for r in out.collect() for word in r.text.split())
    by_source = Counter()
    for word, n in words.items():
        by_source[word[0]] += n
    # 1.5 times 1,820 words; source a would get half, but no source gives more than twice its size.
    assert by_source == {"a": 1240, "b": pytest.approx(497, abs=1), "c": pytest.approx(993, abs=1)}
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_encoded_texts_are_decoded_again(spark):
    texts = ["The river rose in spring.", " two  blanks\n", "é 日本 🎉", ""]
    docs = spark.createDataFrame([(i, x, "en", "a") for i, x in enumerate(texts)], "doc_id long, text string, lang string, source string")
    out = {r.doc_id: r for r in corpus_pipeline.encode_pieces(spark, docs, "").collect()}
    assert [out[i].decoded_text for i in range(len(texts))] == texts and len(out[0].ids) > 3


def test_all_stages_run_on_a_folder(spark, tmp_path):
    table(spark, [STORY, OTHER, STORY, "mail me@site.example. " + OTHER.replace("train", "bus").replace("hill", "road").replace("school", "office"), None]).write.parquet(
        os.path.join(tmp_path, "documents.parquet"))
    texts = Counter(r.decoded_text for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert sum(texts.values()) >= 3 and any("[EMAIL]" in x for x in texts)
