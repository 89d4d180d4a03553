"""TF-IDF and word statistics over a table of documents.

Definitions used throughout:

* tokens: see :mod:`tessera.functions.text`; counting ignores empty tokens.
* doc_count(w): number of documents containing ``w`` at least once.
* vocabulary: the ``k`` words with the highest doc_count, ties by word
  ascending (code-point order); computed once per run and shared by both the
  TF and the IDF side.
* idf(w) = log10(N / doc_count(w)), unsmoothed; N counts every document,
  including those whose text is null, empty or punctuation only.
* tf(d, w) = count of ``w`` in ``d`` / number of vocabulary tokens in ``d``.

Term frequencies and weights are computed within the document's own row, without
a shuffle.  The vocabulary is at most ``k`` rows and is the only thing collected
to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import NON_TOKEN_PATTERN, tokenize, words

VOCABULARY_SIZE = 100


def tokenized(docs: DataFrame, id_col: str, text_col: str,
              pattern: str = NON_TOKEN_PATTERN) -> DataFrame:
    """``(id, tokens)``: ordered tokens with repeats and empty tokens kept."""
    return docs.select(id_col, tokenize(text_col, pattern).alias("tokens"))


def document_words(docs: DataFrame, id_col: str, text_col: str,
                   pattern: str = NON_TOKEN_PATTERN, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, words, *keep)``: the non-empty tokens of each document, in order."""
    return docs.select(id_col, words(text_col, pattern).alias("words"), *keep)


def doc_frequency(doc_words: DataFrame, words_col: str = "words",
                  group_cols: tuple[str, ...] = ()) -> DataFrame:
    """``(*group_cols, word, doc_count)``: documents containing each word.

    Each document contributes its distinct words once; the count is a
    partially aggregated hash aggregation, so frequent words do not skew it.
    """
    exploded = doc_words.select(*group_cols, F.explode(F.array_distinct(F.col(words_col))).alias("word"))
    return exploded.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("doc_count"))


def ranked_words(freq: DataFrame, k: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` most widespread words with their 1-based rank (a distributed top-k)."""
    top = freq.orderBy(F.desc("doc_count"), F.asc("word")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("doc_count"), F.asc("word"))).cast("int"))


@dataclass(frozen=True)
class Vocabulary:
    """The chosen words, in rank order, with their document counts and N; ``size`` words were wanted."""

    words: tuple[str, ...]
    doc_counts: tuple[int, ...]
    n_docs: int
    size: int = VOCABULARY_SIZE

    @classmethod
    def from_words(cls, doc_words: DataFrame, k: int = VOCABULARY_SIZE,
                   words_col: str = "words") -> "Vocabulary":
        """Count all documents, then pick the top-``k`` words (two bounded actions)."""
        return cls.from_counts(doc_frequency(doc_words, words_col), doc_words.count(), k)

    @classmethod
    def from_counts(cls, freq: DataFrame, n_docs: int, k: int = VOCABULARY_SIZE) -> "Vocabulary":
        """The top-``k`` words of ``(word, doc_count)`` over ``n_docs`` documents."""
        rows = ranked_words(freq, k).orderBy("rank").collect()
        return cls(tuple(r["word"] for r in rows), tuple(int(r["doc_count"]) for r in rows), n_docs, k)

    def idf(self) -> list[float]:
        return [math.log10(self.n_docs / c) for c in self.doc_counts]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """``(word, rank, doc_count, idf)``; ``k`` rows, safe to broadcast."""
        rows = [(w, i + 1, c) for i, (w, c) in enumerate(zip(self.words, self.doc_counts))]
        frame = spark.createDataFrame(rows, "word string, rank int, doc_count bigint")
        return frame.withColumn("idf", F.log10(F.lit(float(self.n_docs)) / F.col("doc_count")))


def vocabulary_tokens(doc_words: DataFrame, id_col: str, vocab: Vocabulary, words_col: str = "words") -> DataFrame:
    """``(id, _hits)``: the vocabulary tokens of each document that has any, repeats kept."""
    hits = F.filter(words_col, lambda word: word.isin(list(vocab.words)))
    return doc_words.select(id_col, hits.alias("_hits")).where(F.size("_hits") > 0)


def _occurrences(word: Column) -> Column:
    return F.size("_hits") - F.size(F.array_remove("_hits", word))


def term_frequency(doc_words: DataFrame, id_col: str, vocab: Vocabulary,
                   words_col: str = "words") -> DataFrame:
    """``(id, word, tf)`` for each document and vocabulary word it contains."""
    found = (vocabulary_tokens(doc_words, id_col, vocab, words_col)
             .select(id_col, "_hits", F.explode(F.array_distinct("_hits")).alias("word")))
    return found.select(id_col, "word", (_occurrences(F.col("word")) / F.size("_hits")).alias("tf"))


def tfidf_long(doc_words: DataFrame, id_col: str, vocab: Vocabulary,
               words_col: str = "words") -> DataFrame:
    """``(id, word, tf_idf)``; documents with no vocabulary word give no rows."""
    spark = doc_words.sparkSession
    idf = F.broadcast(vocab.to_frame(spark).select("word", "idf"))
    tf = term_frequency(doc_words, id_col, vocab, words_col)
    return tf.join(idf, "word").select(id_col, "word", (F.col("tf") * F.col("idf")).alias("tf_idf"))


def _whole_length(vector: Column, vocab: Vocabulary) -> Column:
    """The vector with 0.0 for each word that a small vocabulary lacks, so that planes and models fit it."""
    missing = vocab.size - len(vocab.words)
    return F.concat(vector, F.array(*[F.lit(0.0)] * missing)) if missing > 0 else vector


def word_count_vectors(doc_words: DataFrame, id_col: str, vocab: Vocabulary, words_col: str = "words") -> DataFrame:
    """``(id, counts)``: how often a document has each vocabulary word, in rank order, as :func:`_whole_length`."""
    counts = F.transform(F.array(*[F.lit(w) for w in vocab.words]).cast("array<string>"), lambda w: _occurrences(w).cast("double"))
    return vocabulary_tokens(doc_words, id_col, vocab, words_col).select(id_col, _whole_length(counts, vocab).alias("counts"))


def tfidf_vectors(doc_words: DataFrame, id_col: str, vocab: Vocabulary, words_col: str = "words") -> DataFrame:
    """``(id, weights)``: dense TF-IDF weights in vocabulary rank order, 0.0 where absent, as :func:`_whole_length`."""
    terms = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(x).alias("idf")) for w, x in zip(vocab.words, vocab.idf())])
    terms = terms.cast("array<struct<word:string,idf:double>>")
    weights = F.transform(terms, lambda t: _occurrences(t["word"]) / F.size("_hits") * t["idf"])
    return vocabulary_tokens(doc_words, id_col, vocab, words_col).select(id_col, _whole_length(weights, vocab).alias("weights"))


def tfidf_matrix(vectors: DataFrame, id_col: str, vocab: Vocabulary) -> DataFrame:
    """One column per vocabulary word (named by the word), one row per document."""
    cols = [F.col("weights")[i].alias(w) for i, w in enumerate(vocab.words)]
    return vectors.select(id_col, *cols)


def top_terms(tfidf: DataFrame, id_col: str, k: int = 5) -> DataFrame:
    """``(id, rank, word, tf_idf)``: each document's ``k`` heaviest words, ties by word."""
    order = Window.partitionBy(id_col).orderBy(F.desc("tf_idf"), F.asc("word"))
    ranked = tfidf.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(id_col, "rank", "word", "tf_idf")


def top_words_by_group(doc_words: DataFrame, group_col: str, k: int,
                       words_col: str = "words") -> DataFrame:
    """``(group, rank, word, doc_count)``: the ``k`` most widespread words per group.

    The rank filter lets Spark keep only the top ``k`` per group in each map
    task before the exchange, so a large group does not move all its words.
    """
    freq = doc_frequency(doc_words, words_col, (group_col,))
    order = Window.partitionBy(group_col).orderBy(F.desc("doc_count"), F.asc("word"))
    ranked = freq.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group_col, "rank", "word", "doc_count")


def duplicate_groups(doc_words: DataFrame, id_col: str, words_col: str = "words") -> DataFrame:
    """``(id, group_id, group_size)`` for documents whose non-empty token lists are equal.

    Documents are grouped on the space-joined token list (tokens hold no
    spaces, so equal strings mean equal lists).  The group statistics are a
    partial aggregation; joining them back is an equi-join in which every key
    has one row on the statistics side, so a heavily reposted text only
    lengthens one side and adaptive execution can split it.
    """
    keyed = (doc_words.where(F.size(words_col) > 0)
             .select(id_col, F.concat_ws(" ", F.col(words_col)).alias("_text")))
    groups = (keyed.groupBy("_text")
              .agg(F.min(id_col).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    return keyed.join(groups, "_text").select(id_col, "group_id", "group_size")


def approximate_vocabulary(doc_words: DataFrame, k: int = VOCABULARY_SIZE, tracked: int = 250_000,
                           words_col: str = "words") -> DataFrame:
    """``(word, doc_count_est)``: approximate top-``k`` words by document count.

    A frequent-items sketch reads the distinct words of every document.  Each task
    keeps about ``tracked`` words at most, and only sketches are exchanged.  Counts
    are exact up to ``tracked`` different words.  Beyond that they are off by at most
    7 in a million (for the default) of all counted words, that is by 0.1% of the
    documents if these have 150 different words on average.
    """
    found = doc_words.select(F.explode(F.array_distinct(F.col(words_col))).alias("word"))
    top = found.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias("word", "doc_count_est"))
