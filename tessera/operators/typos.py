"""Texts that differ by exactly one inserted, deleted or replaced character.

Texts meet only if they are one character apart: in a replacement, both are equal once the
same place is blanked; in an insertion, the longer one equals the shorter once a character
is left out.  Joining on hashes of these forms finds every pair without comparing others.
A text has as many forms as characters, which size estimates don't show, so the joins are
told to sort and merge: no table of forms is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_each(text: str, key) -> Column:
    """``key(rest, place)`` for the text without the character at each place."""
    places = F.sequence(F.lit(1), F.char_length(text))
    column = F.col(text)
    return F.transform(places, lambda i: key(F.concat(F.substring(column, F.lit(1), i - 1), F.substring(column, i + 1, F.char_length(column))), i))


def one_character_apart(texts: DataFrame, column: str) -> DataFrame:
    """``(<column>_a, <column>_b)`` with a < b, for a table of different, non-empty texts."""
    a, b = f"{column}_a", f"{column}_b"
    named = texts.select(F.col(column).alias("text"))
    blanked = named.select("text", F.explode(_without_each("text", lambda rest, i: F.xxhash64(rest, i))).alias("key"))
    replaced = (blanked.withColumnRenamed("text", a).join(blanked.withColumnRenamed("text", b).hint("merge"), "key")
                .where(F.col(a) < F.col(b)).select(a, b))
    shortened = named.select(F.col("text").alias("longer"), F.explode(F.array_distinct(_without_each("text", lambda rest, i: F.xxhash64(rest)))).alias("key"))
    inserted = (shortened.join(named.select(F.col("text").alias("shorter"), F.xxhash64("text").alias("key")).hint("merge"), "key")
                .select(F.least("longer", "shorter").alias(a), F.greatest("longer", "shorter").alias(b)))
    return replaced.union(inserted).where(F.levenshtein(a, b, 1) == 1)  # other texts may share a hash
