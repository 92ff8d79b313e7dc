"""The deterministic hashing text encoder used as the default embedding model.

Text is lower-cased and split into maximal runs of ``[a-z0-9]``; any other
character, accented letters included, separates tokens. Each token contributes
the 64 hexadecimal digits of its SHA-256 digest, each shifted by -7.5; the sum
over tokens is divided by its Euclidean norm and stored as float. Text without
a token (NULL, empty, punctuation only) has no vector.

It is a random projection of the words: it measures word overlap, not meaning.
A learned sentence model can be used instead through
``chainlens.operators.embedding.onnx_encoder``.

Two implementations compute bit-identical vectors (the pre-normalisation sums
are exact half-integers, so summation order cannot change them):

* ``hash_encode`` -- an Arrow-batched pandas UDF that hashes with ``hashlib``
  and sums with NumPy, caching each token's digits per worker. The jobs use it
  for text columns and labels; ``encode_text`` is the same function for one
  constant phrase on the driver.
* ``hash_encode_sql`` -- the same encoder as pure Spark SQL expressions, for
  plans that must stay inside the JVM. Spark evaluates its per-token lambdas
  interpretively, at about a millisecond per token, so it suits short values.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

DIMENSION = 64
TOKEN_PATTERN = "[a-z0-9]+"
ENCODER_NAME = "sha256-token-hash-64"


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _hex_digits(hex_string: Column) -> Column:
    # '0'-'9' are code points 48-57 and 'a'-'f' 97-102 in the lower-case digest.
    return F.transform(
        F.split(hex_string, ""),
        lambda c: F.ascii(c) - F.when(F.ascii(c) > 57, F.lit(87)).otherwise(F.lit(48)),
    )


def hash_encode_sql(text: Column | str) -> Column:
    """Spark expression computing the encoder vector (``array<float>``) of ``text``."""
    if isinstance(text, str):
        text = F.col(text)
    toks = tokens(text)
    zero = F.array_repeat(F.lit(0.0), DIMENSION)
    summed = F.aggregate(
        toks,
        zero,
        lambda acc, tok: F.zip_with(acc, _hex_digits(F.sha2(tok, 256)), lambda a, d: a + (d - F.lit(7.5))),
    )
    length = F.sqrt(F.aggregate(summed, F.lit(0.0), lambda s, x: s + x * x))
    unit = F.transform(summed, lambda x: (x / length).cast("float"))
    return F.when((F.size(toks) > 0) & (length > 0), unit)



_TOKEN_RE = re.compile(TOKEN_PATTERN)
_DIGITS: dict[str, np.ndarray] = {}
#: Tokens that a worker remembers, with a byte for each component.
_CACHE_LIMIT = 200_000


def _token_digits(tok: str) -> np.ndarray:
    """Twice the token's contribution to the sum, which is then a whole number."""
    d = _DIGITS.get(tok)
    if d is None:
        h = hashlib.sha256(tok.encode("utf-8")).hexdigest()
        d = np.array([2 * int(c, 16) - 15 for c in h[:DIMENSION]], dtype=np.int8)
        if len(_DIGITS) < _CACHE_LIMIT:
            _DIGITS[tok] = d
    return d


def encode_text(text: str | None) -> np.ndarray | None:
    """The encoder vector of one text in plain Python (``float32``), or None without a token."""
    if text is None:
        return None
    counts = Counter(_TOKEN_RE.findall(text.lower()))
    if not counts:
        return None
    v = np.zeros(DIMENSION, dtype=np.float64)
    for tok, n in counts.items():
        v += n * (_token_digits(tok) * 0.5)
    length = math.sqrt(float(np.dot(v, v)))
    if length == 0:
        return None
    return (v / length).astype(np.float32)


@F.pandas_udf(ArrayType(FloatType()))
def _encode_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([encode_text(t) if isinstance(t, str) else None for t in texts], dtype=object)


def hash_encode(text: Column | str) -> Column:
    """The encoder vector (``array<float>``) of a free-text column, computed in Arrow batches."""
    from chainlens.session import ship_package

    ship_package()
    if isinstance(text, str):
        text = F.col(text)
    return _encode_batches(text)
