"""Corpus jobs over a folder of tables: ``(spark, root) -> DataFrame``.

Each applies one operator of this package to a whole table and reports its
result per row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (language_model, line_rules, mixing, near_duplicates, packing, personal_data, pieces, quality_model,
                         sharding, web_archives, whitening)
from tessera.llm.text import count_words, filled
from tessera.session import checkpointed, scratch_path
from tessera.sources.tables import read_table


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the line rules on every document, with the figures behind it."""
    judged = line_rules.clean_by_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "words_left")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(filled("text")) + 16).cast("long").alias("size"),
        F.crc32(F.encode(filled("text"), "UTF-8")).alias("text_crc32"))
    return sharding.shard_rows(docs, "doc_id", 40).withColumns({
        "law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources, weighted 3, 1, 2 in turn, takes from every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", count_words("text").alias("size"))
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("rank") % 3 + 1)
    # Sizes are used several times; the texts are read for them once.
    uses = mixing.mix_sources(checkpointed(docs), F.col("size"), weights=weight)
    return (uses.groupBy("row", "doc_id", "source", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken"), F.count("slot").alias("uses"), F.min("slot").alias("first_slot"))
            .drop("row"))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share 85% of their three-word shingles."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, width=3, similarity=0.85).select(
        "doc_id", "n_shingles", "component_id", "kept")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's SentencePiece ids and of the text decoded from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        encoded = pieces.encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), model.read())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def _part(parts: int) -> Column:
    """Number from 0 to ``parts - 1`` that depends on nothing but ``doc_id``."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % parts


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a third of the documents takes no part in training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(_part(3) != 1)
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, labels))
    return scored.select("doc_id", (_part(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by models learnt from four fifths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs, docs.where(_part(5) != 1), ["doc_id"])
    return scored.withColumn("held_out", _part(5) == 1)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in new WARC files, then read every record back through the index."""
    folder = scratch_path(spark, "archives")
    index = web_archives.write_archives(read_table(spark, root, "pages"), folder)
    records = web_archives.read_records(index, folder)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict formats, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"),
                                             personal_data.fit_span_model(spark))
    counts = [personal_data.count_spans(F.col("strict_spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_as_text(F.col("strict_spans")), 256).alias("base_sha256"),
                        personal_data.spans_as_text(F.col("spans")).alias("spans"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in sequences of 4,096 tokens, with a checksum of each piece's ids."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as tokenizer:
        pieces_of_texts = packing.cut_texts(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer.read(), end=1)
    # The texts are encoded once; only their pieces' figures are sorted into sequences.
    return packing.pack_rows(checkpointed(pieces_of_texts.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whiten(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
