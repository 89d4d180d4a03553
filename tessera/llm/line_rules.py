"""Line-first cleaning: drop bad lines, then documents that lose too much of their text.

Web text mixes prose with menus, separators, shouted adverts and notices.  Each
line is judged on its own; what remains is the cleaned text.  A document goes
when too few of its words remain, when it is very short, or when much of it
lies in passages that it repeats.

Everything is a column expression of one row, so the work needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import WORD_CHARACTER, filled, let, words

# Phrases of notices that sites add around their text.
BOILERPLATE = ("all rights reserved", "cookie policy", "enable javascript", "lorem ipsum", "privacy policy",
               "terms of service", "terms of use", "uses cookies")
# Characters that separate the entries of menus and link lists.  A dot within a word or name doesn't.
SEPARATORS = r"[|»›•]|(?<=\s)·|·(?=\s)"
# Characters counted as symbols rather than text.
SYMBOLS = "[#*$%&|<>]"
SENTENCE_MARKS = "[.!?,;:…。，！？、؟।]"
WINDOW = 5


def _count(line: Column, pattern: str) -> Column:
    return F.regexp_count(line, F.lit(pattern))


def line_passes(line: Column) -> Column:
    """Whether a line reads like text.

    It fails when menu separators, symbols or doubled ``!`` or ``?`` occur twice or more and
    with a quarter of its words, when it is a short notice, or when it runs over 50
    words without any sentence mark.  Eight characters count as a word where words are longer,
    as in Chinese.  Blank lines pass.
    """
    def judged(n: Column) -> Column:
        size = F.greatest(n, F.char_length(line) / 8)
        often = lambda pattern: let(_count(line, pattern), lambda marks: (marks >= 2) & (marks * 4 >= size))
        notice = (n <= 40) & line.rlike("(?i)" + "|".join(BOILERPLATE))
        unpunctuated = (n > 50) & ~line.rlike(SENTENCE_MARKS)
        return ~(often(SEPARATORS) | often(r"[#*$%&<>]+") | often("[!?]{2,}") | notice | unpunctuated)
    return let(_count(line, f"{WORD_CHARACTER}+"), lambda n: (n == 0) | judged(n))


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words lying in a passage of ``window`` words that occurs at least twice in the document."""
    def passages(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - x, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("passage"), i.alias("at"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(
            (F.get(p, i - 1)["passage"] == x["passage"]) | (F.get(p, i + 1)["passage"] == x["passage"]),
            F.get(p, i - 1)["passage"] == x["passage"], F.get(p, i + 1)["passage"] == x["passage"], F.lit(False))))
        return let(F.array_sort(F.transform(twice, lambda x: x["at"])), covered)

    def counted(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(repeats(found))

    hashed = let(F.transform(tokens, lambda w: F.xxhash64(w)), passages)
    return F.when(F.size(tokens) <= window, F.lit(0)).otherwise(let(hashed, counted)).cast("long")


def clean_by_lines(docs: DataFrame, text: str = "text", min_words: int = 10, max_repeated: float = 0.2,
                   min_left: float = 0.5) -> DataFrame:
    """Judge every document and add its cleaned text and the figures behind the verdict.

    Adds ``cleaned_text``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words``, ``words_left``, ``base_failed`` and ``kept``; input columns
    of these names are replaced, all others stay.  Null, empty and blank texts
    have no words and are not kept.  Rows are judged one by one, so repeated rows
    get equal verdicts and an empty table gives an empty result.
    """
    has_word = lambda line: line.rlike(WORD_CHARACTER)
    ratio = F.col("n_repeat_words") > max_repeated * F.col("n_words")
    rows = docs.withColumns({"_text": filled(text), "_words": words(text), "_lines": F.split(filled(text), "\n")})
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": let(F.filter("_lines", has_word), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
        "cleaned_text": F.array_join(F.filter("_lines", line_passes), "\n")})
    rows = rows.withColumns({"words_left": F.regexp_count("cleaned_text", F.lit(f"{WORD_CHARACTER}+")).cast("long"),
                             "base_failed": (F.col("n_words") < min_words) | ratio})
    kept = ~F.col("base_failed") & (F.col("words_left") >= F.greatest(F.lit(1), min_left * F.col("n_words")))
    return rows.withColumn("kept", kept).drop("_text", "_words", "_lines")
