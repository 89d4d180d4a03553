"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: each word weighs as many characters as it covers.
Every position of the fingerprint draws one term, with chances in proportion to the
weights, from random numbers that depend on nothing but term and position.  Two texts
then agree in a position with a probability equal to their generalised Jaccard
similarity, ``sum(min(weights)) / sum(max(weights))``.

A draw takes a Gamma(2, 1) step ``r`` and offset ``b`` that round the weight's logarithm
to a grid, and a Gamma(2, 1) value ``c`` that decides between terms.  Order of the draws
and the drawn term are packed into one long, so that a plain minimum finds the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import let, words

SAMPLES = 32
LENGTH = (1 << 31) - 1  # bits of a term that hold its word's length, up to the longest text


def weighted_terms(text: Column | str) -> Column:
    """Distinct words of a text as an array of ``term`` (a hash) and ``weight`` (characters covered)."""
    # The low bits of the hash make room for the word's length.
    marked = F.transform(words(text), lambda w: F.xxhash64(w).bitwiseAND(~LENGTH).bitwiseOR(F.char_length(w)))

    def runs(terms: Column) -> Column:
        places = F.when(F.size(terms) > 0, F.sequence(F.lit(1), F.size(terms))).otherwise(F.array().cast("array<int>"))
        ends = F.filter(places, lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1)))
        return let(ends, lambda e: F.transform(e, lambda end, i: F.struct(
            F.get(terms, end - 1).alias("term"),
            ((end - F.coalesce(F.get(e, i - 1), F.lit(0))) * F.get(terms, end - 1).bitwiseAND(LENGTH)).alias("weight"))))
    return let(F.sort_array(marked), runs)


def _uniform(bits: Column, shift: int, width: int) -> Column:
    part = F.shiftrightunsigned(bits, shift).bitwiseAND((1 << width) - 1)
    return (part + 0.5) / float(1 << width)


def _draw(term: Column, log_weight: Column, position: int) -> Column:
    first, second = F.xxhash64(term, F.lit(2 * position)), F.xxhash64(term, F.lit(2 * position + 1))
    r = -F.log(_uniform(first, 0, 24) * _uniform(first, 24, 24))
    b = _uniform(first, 48, 16)
    log_c = F.log(-F.log(_uniform(second, 0, 31) * _uniform(second, 31, 31)))
    step = F.floor(log_weight / r + b)
    rank = F.greatest(F.lit(0.0), F.least(F.lit(127.9), log_c - r * (step - b) - r + 64))
    drawn = second.bitwiseXOR(step).bitwiseAND((1 << 31) - 1)
    return F.shiftleft((rank * float(1 << 24)).cast("long"), 31).bitwiseOR(drawn)


def fingerprint_texts(rows: DataFrame, text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Replace ``text`` by ``fingerprint``, an array of ``samples`` integers.

    There is one result row per input row, with its other columns, which must be of
    types that can be grouped.  Equal texts have equal fingerprints.  Null, empty and
    blank texts have no terms; their fingerprints are all zeros.  Terms of a row are
    reduced in the task that reads it, so only fingerprints are shuffled.
    """
    others = [c for c in rows.columns if c not in (text, "fingerprint")]
    terms = (rows.withColumn("_row", F.monotonically_increasing_id())
             .select("_row", *others, F.explode_outer(weighted_terms(text)).alias("_term"))
             .select("_row", *others, F.col("_term.term").alias("_term"), F.log(F.col("_term.weight")).alias("_weight")))
    lowest = [F.min(_draw(F.col("_term"), F.col("_weight"), k)).alias(f"_s{k}") for k in range(samples)]
    drawn = [F.coalesce(F.col(f"_s{k}"), F.lit(0)).bitwiseAND((1 << 31) - 1).cast("int") for k in range(samples)]
    return terms.groupBy("_row", *others).agg(*lowest).select(*others, F.array(*drawn).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity of two texts: the share of positions in which their fingerprints agree."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)
    return F.size(same) / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight per position."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")
