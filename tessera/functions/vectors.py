"""Vector expressions over ``array<double>`` columns.

PySpark has no vector algebra in ``pyspark.sql.functions``.  Dot products here
are unrolled into plain arithmetic over ``get(vec, i)`` so that they stay inside
whole-stage code generation; higher-order functions (``zip_with``,
``aggregate``) would be interpreted row by row.  The dimension is always known
when the expression is built (it is validated first), so unrolling is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INF = float("inf")
# Widest vector whose per-entry expressions are unrolled; wider ones use
# higher-order array functions, which keep generated code small.
UNROLL_DIM = 128


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entries(df: DataFrame, column: str) -> Column:
    """A column of number arrays or ML vectors as an array column; other types are an error."""
    kind = df.select(column).schema[0].dataType
    if isinstance(kind, VectorUDT):
        return vector_to_array(F.col(column))
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.NumericType):
        return F.col(column)
    raise TypeError(f"column {column} must hold arrays of numbers or ML vectors, not {kind.simpleString()}")


def element(vec: Column | str, i: int) -> Column:
    """Entry ``i`` (0-based) as a double; null when out of range."""
    return F.get(_col(vec), i).cast("double")


def is_finite(x: Column) -> Column:
    """True for a finite number; false for NaN, infinities and null."""
    return F.coalesce(~F.isnan(x) & (x != F.lit(INF)) & (x != F.lit(-INF)), F.lit(False))


def all_finite(vec: Column | str, dim: int) -> Column:
    """True when each of the ``dim`` entries is neither NaN nor infinite."""
    if dim > UNROLL_DIM:
        return F.forall(_col(vec), lambda x: is_finite(x.cast("double")))
    check = F.lit(True)
    for i in range(dim):
        check = check & is_finite(element(vec, i))
    return check


def invalid_reason(vec: Column | str, dim: int,
                   null_reason: str = "null_vector",
                   length_reason: str = "wrong_length",
                   finite_reason: str = "not_finite") -> Column:
    """Why a vector cannot be used (first reason that applies), or null if usable."""
    v = _col(vec)
    return (F.when(v.isNull(), F.lit(null_reason))
            .when(F.size(v) != dim, F.lit(length_reason))
            .when(~all_finite(v, dim), F.lit(finite_reason)))


def is_valid(vec: Column | str, dim: int) -> Column:
    """Non-null, exactly ``dim`` entries, all finite."""
    return invalid_reason(vec, dim).isNull()


def dot_literal(vec: Column | str, weights: Sequence[float]) -> Column:
    """``vec . weights`` for a constant weight vector, unrolled up to ``UNROLL_DIM`` entries."""
    if len(weights) > UNROLL_DIM:
        consts = F.array(*[F.lit(float(w)) for w in weights])
        products = F.zip_with(_col(vec), consts, lambda x, w: x.cast("double") * w)
        return F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)
    total = None
    for i, w in enumerate(weights):
        w = float(w)
        x = element(vec, i)
        term = x if w == 1.0 else (-x if w == -1.0 else x * F.lit(w))
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def dot(a: Column | str, b: Column | str, dim: int) -> Column:
    """``a . b`` of two vector columns of length ``dim``, unrolled up to ``UNROLL_DIM``."""
    if dim > UNROLL_DIM:
        products = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
        return F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)
    total = None
    for i in range(dim):
        term = element(a, i) * element(b, i)
        total = term if total is None else total + term
    return total if total is not None else F.lit(0.0)


def norm(vec: Column | str, dim: int) -> Column:
    return F.sqrt(dot(vec, vec, dim))


def cosine_distance_from(dot_ab: Column, norm_a: Column, norm_b: Column) -> Column:
    """``1 - a.b / (|a| |b|)``, exactly 1.0 when either norm is 0, kept in [0, 2]."""
    raw = F.lit(1.0) - dot_ab / (norm_a * norm_b)
    bounded = F.least(F.greatest(raw, F.lit(0.0)), F.lit(2.0))
    return F.when((norm_a != 0) & (norm_b != 0), bounded).otherwise(F.lit(1.0))


def cosine_distance(a: Column | str, b: Column | str, dim: int) -> Column:
    return cosine_distance_from(dot(a, b, dim), norm(a, dim), norm(b, dim))


def sign_bit(x: Column) -> Column:
    """+1 when ``x >= 0``, else -1 (so 0 maps to +1, unlike ``signum``)."""
    return F.when(x >= 0, F.lit(1)).otherwise(F.lit(-1)).cast("int")


def signature(vec: Column | str, planes: Sequence[Sequence[float]]) -> Column:
    """One +1/-1 entry per plane: the side of the plane the vector lies on."""
    return F.array(*[sign_bit(dot_literal(vec, p)) for p in planes])


def buckets(vec: Column | str, planes: Sequence[Sequence[float]], bits_per_table: int) -> Column:
    """Bucket per hash table: table g packs planes g*b .. g*b+b-1 as bits 2^0..2^(b-1)."""
    if len(planes) % bits_per_table:
        raise ValueError("the number of planes must be a multiple of bits_per_table")
    tables = []
    for g in range(len(planes) // bits_per_table):
        code = F.lit(0)
        for b in range(bits_per_table):
            side = dot_literal(vec, planes[g * bits_per_table + b]) >= 0
            code = code + F.when(side, F.lit(1 << b)).otherwise(F.lit(0))
        tables.append(code.cast("int"))
    return F.array(*tables)


def any_equal(a: Column | str, b: Column | str, length: int) -> Column:
    """True when two arrays of the same ``length`` agree in at least one position."""
    check = F.lit(False)
    for i in range(length):
        check = check | (F.get(_col(a), i) == F.get(_col(b), i))
    return check
