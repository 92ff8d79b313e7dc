"""Vector distances as Spark column expressions.

Vectors are ``array<float>`` columns. Every distance casts elements to double
before any arithmetic and is NULL when either vector is NULL, the lengths
differ, or an element is NULL. The expressions run inside the JVM (higher-order
array functions), so no Python worker is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

VectorLike = Column | Sequence[float]


def _col(v: VectorLike) -> Column:
    if isinstance(v, Column):
        return v
    return F.array(*[F.lit(float(x)) for x in v])


def _fold(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _same_length(a: Column, b: Column, value: Column) -> Column:
    return F.when(F.size(a) == F.size(b), value)


def dot(a: VectorLike, b: VectorLike) -> Column:
    a, b = _col(a), _col(b)
    return _same_length(a, b, _fold(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))))


def norm(a: VectorLike) -> Column:
    a = _col(a)
    return F.sqrt(_fold(F.transform(a, lambda x: x.cast("double") * x.cast("double"))))


def euclidean(a: VectorLike, b: VectorLike) -> Column:
    """sqrt(sum((a_i - b_i)^2)), the plain (not squared) Euclidean distance."""
    a, b = _col(a), _col(b)
    diff = F.zip_with(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2))
    return _same_length(a, b, F.sqrt(_fold(diff)))


def manhattan(a: VectorLike, b: VectorLike) -> Column:
    """sum(|a_i - b_i|)."""
    a, b = _col(a), _col(b)
    diff = F.zip_with(a, b, lambda x, y: F.abs(x.cast("double") - y.cast("double")))
    return _same_length(a, b, _fold(diff))


def cosine(a: VectorLike, b: VectorLike) -> Column:
    """1 - a.b / (|a| |b|); NULL when either norm is zero."""
    a, b = _col(a), _col(b)
    denom = norm(a) * norm(b)
    return F.when(denom != 0, F.lit(1.0) - dot(a, b) / denom)


METRICS = {"euclidean": euclidean, "manhattan": manhattan, "cosine": cosine}


def distance(a: VectorLike, b: VectorLike, metric: str = "euclidean") -> Column:
    try:
        fn = METRICS[metric.lower()]
    except KeyError:
        raise ValueError(f"unknown metric {metric!r}; use one of {sorted(METRICS)}") from None
    return fn(a, b)


def rounded(score: Column, places: int = 6) -> Column:
    """Scores are ranked after rounding so that float noise never decides a tie."""
    return F.round(score, places)


def from_text(text: Column, dimension: int | None = None) -> Column:
    """Parse a vector written as JSON text ('[0.1, -0.2, ...]') into ``array<float>``.

    Malformed text gives NULL, as does a vector of another length when
    ``dimension`` is given.
    """
    vec = F.from_json(text, "array<float>")
    if dimension is not None:
        vec = F.when(F.size(vec) == dimension, vec)
    return vec


def to_text(vec: Column) -> Column:
    """A vector written as JSON text."""
    return F.to_json(vec)
