"""From raw documents to encoded training data, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as
Parquet and read again for the next one, so a failed run loses one stage at most.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_rules, mixing, near_duplicates, personal_data, pieces
from tessera.llm.text import BLANKS, WORD_CHARACTER, count_words, filled
from tessera.session import checkpointed, scratch_path
from tessera.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop bad lines, and documents that are bad as a whole or lose too much."""
    kept = line_rules.clean_by_lines(docs).where("kept").withColumn("text", F.col("cleaned_text"))
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def digest(*values: Column) -> Column:
    """One key for the values of a row, nulls included."""
    return F.md5(F.concat_ws("\0", *[F.coalesce(F.concat(F.lit("="), x.cast("string")), F.lit("-")) for x in values]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    classes = near_duplicates.near_duplicates(docs.select("doc_id", "text"))
    kept = classes.where("kept").select(digest(F.col("doc_id"), F.col("text_id")).alias("_row"))
    # Repeated rows are dropped and the rest is chosen by one key, so texts move once.
    rows = docs.withColumn("_row", digest(F.col("doc_id"), F.md5(filled("text")))).dropDuplicates(["_row"])
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    found = personal_data.find_personal_data(docs, personal_data.fit_span_model(spark))
    hidden = found.withColumn("text", personal_data.redact(F.col("text"), F.col("spans")))
    return hidden.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that sources have the weights 3, 1, 2 in turn, in the order of the mix."""
    weight = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), F.col("rank") % 3 + 1)
    rows = docs.withColumn("_row", digest(*[F.col(c) for c in docs.columns]))
    # The mix needs sizes only.  Texts join it at the end.
    sizes = checkpointed(rows.select("_row", "source", count_words("text").alias("_words")))
    uses = mixing.mix_sources(sizes, F.col("_words"), weights=weight).where("taken > 0").select("_row", "_words", "slot", "taken")
    uses = uses.join(rows.dropDuplicates(["_row"]), "_row")
    # Pieces of one word with the blanks after it; blanks before the first word are a piece of their own.
    cut = F.split("text", f"(?<={BLANKS})(?={WORD_CHARACTER})")
    extra = F.when(F.col("text").rlike(f"^{BLANKS}"), 1).otherwise(0)
    shortened = F.array_join(F.slice(cut, F.lit(1), F.col("taken").cast("int") + extra), "")
    text = F.when(F.col("taken") < F.col("_words"), shortened).otherwise(F.col("text"))
    mixed = uses.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("long"))
    return mixed.repartitionByRange("slot").sortWithinPartitions("slot").select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece model in the tokenizer folder, and decode them again."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return pieces.encode_documents(docs, model.read()).select("doc_id", "lang", "source", "ids", "decoded_text")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
