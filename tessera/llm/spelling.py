"""Grouping spelling variants: rare words that differ by one letter from a much more frequent one.

A word is a run of letters, with A to Z in lower case.  Two words are near if one inserted,
deleted or replaced letter turns one into the other.  They then share their first or their
last half, so only words with a common half are compared.

Such a group is indexed by bitsets, one for each position and letter: the words that have
the letter there.  A word is looked up letter by letter.  Four sets follow along, for all
words of the group at once: those equal so far, and those with one letter replaced, added
or missing so far, which are compared in place or one position further on or back.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.shingles import batches
from tessera.session import checkpointed

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Words on one side of a comparison, and rows that a task compares at a time.
BLOCK_WORDS, TASK_ROWS = 5000, 100_000


def lower_ascii(text: str | None) -> str:
    """The text with A to Z in lower case; null is empty."""
    return (text or "").encode().lower().decode()


def count_words(docs: DataFrame, text: str = "text", shortest: int = 1) -> DataFrame:
    """``word`` and ``n``, how often all texts have it, for words of ``shortest`` letters or more."""
    def counted(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in batches(batch, "text", 2 << 20):
                found = Counter(word for x in part["text"].to_pylist() for word in LETTERS.findall(lower_ascii(x)) if len(word) >= shortest)
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
    counts = docs.select(F.col(text).alias("text")).mapInArrow(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


class SpellingIndex:
    """Finds the words of a list that are near a given one.  Sets of words are numbers with a bit for each."""

    def __init__(self, words: list[str]):
        self.words = words
        self.all = (1 << len(words)) - 1
        self.having: dict[tuple[int, str], int] = defaultdict(int)
        self.long: dict[int, int] = defaultdict(int)
        for number, word in enumerate(words):
            self.long[len(word)] |= 1 << number
            for place in enumerate(word):
                self.having[place] |= 1 << number

    def near(self, word: str, longer_of_both: int, different_start: int = 0) -> list[int]:
        """Numbers of the near words for which the longer of both has the given length.

        With ``different_start``, words that share that many first letters don't count.
        """
        having = self.having.get
        equal, same_start = self.all, 0
        replaced = added = missing = 0
        for at, letter in enumerate(word):
            here = having((at, letter), 0)
            replaced = replaced & here | equal & ~here
            added = (added | equal) & having((at + 1, letter), 0)
            missing = missing & having((at - 1, letter), 0) | equal
            equal &= here
            if at + 1 == different_start:
                same_start = equal
        added |= equal
        size = len(word)
        if size == longer_of_both:
            found = replaced & self.long.get(size, 0) | missing & self.long.get(size - 1, 0)
        else:
            found = added & self.long.get(size + 1, 0)
        found &= ~same_start
        numbers = []
        while found:
            last = found & -found
            numbers.append(last.bit_length() - 1)
            found ^= last
        return numbers


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n`` and ``word`` of the most frequent one) for words with near ones.

    ``words`` has different words as ``word`` with their frequency ``n``.
    """
    # A pair meets under the length of its longer word, so each word also stands by for longer ones.
    size = F.char_length("word")
    both = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("longer"))
    half = F.floor((F.col("longer") + 1) / 2).cast("int")
    halves = F.array(F.struct(F.lit(True).alias("start"), F.substring("word", F.lit(1), half).alias("part")),
                     F.struct(F.lit(False).alias("start"), F.expr("right(word, longer - cast(floor((longer + 1) / 2) as int))").alias("part")))
    posted = both.withColumn("half", F.explode(halves)).select("word", "n", "longer", "half.*")
    group = ["longer", "start", "part"]
    sizes = posted.groupBy(*group).agg(F.count("*").alias("size")).where("size > 1")
    sizes = sizes.select(*group, F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("blocks"))
    # Each block of words that ask meets each block of words to be found.
    cells = (posted.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("asks", F.explode(F.array(F.lit(True), F.lit(False))))
             .select("word", "n", *group, "asks", F.when(F.col("asks"), F.col("own")).otherwise(F.col("other")).alias("left"),
                     F.when(F.col("asks"), F.col("other")).otherwise(F.col("own")).alias("right")))
    cells = checkpointed(cells)
    tasks = cells.count() // TASK_ROWS + 1

    def compare(table: pa.Table) -> pa.Table:
        groups: dict[tuple, tuple[list, list]] = defaultdict(lambda: ([], []))
        columns = [table[name].to_pylist() for name in ("longer", "start", "part", "left", "right", "asks", "word", "n")]
        for *cell, asks, word, n in zip(*columns):
            groups[tuple(cell)][asks].append((word, n))
        found = []
        for (longer, start, *_), (offered, asking) in groups.items():
            index = SpellingIndex([word for word, _ in offered])
            for word, _ in asking:
                near = index.near(word, longer, 0 if start else (longer + 1) // 2)
                if near:
                    best = min((-offered[i][1], offered[i][0]) for i in near)
                    found.append((word, len(near), -best[0], best[1]))
        return pa.table(dict(zip(["word", "n_near", "best_n", "best"], map(list, zip(*found)))) if found else {
            "word": [], "n_near": [], "best_n": [], "best": []}, schema)

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best_n", pa.int64()), ("best", pa.string())])
    found = cells.groupBy(F.pmod(F.xxhash64(*group, "left", "right"), F.lit(tasks))).applyInArrow(
        compare, "word string, n_near long, best_n long, best string")
    first = F.min(F.struct((-F.col("best_n")).alias("minus"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.minus")).alias("n"), "best.word").alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from ``word`` over ``links`` (``word``, ``form``), which form no circle."""
    roots = checkpointed(links.select("word", F.col("form").alias("root")))
    while True:
        # Each round doubles the number of links followed.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(roots.join(further, "root", "left"))
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Every word of ``shortest`` letters or more that the texts have ``least`` times, with its usual form.

    Returns ``word``, ``n`` (how often), ``n_near`` (number of near words), ``form`` (the most
    frequent near word, of equals the first in code-point order, if it is at least ``times`` as
    frequent; else null), ``form_n`` (its frequency) and ``root`` (the last word reached from form to form;
    the word itself without one).

    Null and empty texts have no words, and repeated rows count again.  Other columns are left out.
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = checkpointed(count_words(docs, text, shortest).where(F.col("n") >= least))
    near = words.join(near_words(words), "word", "left")
    usual = F.col("best.n") >= times * F.col("n")
    near = checkpointed(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                    F.when(usual, F.col("best.word")).alias("form"), F.when(usual, F.col("best.n")).alias("form_n")))
    roots = follow(near.where("form is not null"))
    return near.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
