"""Scoring rows against plain-language concepts such as 'low delay'.

A label column (a weight or delay category) has few distinct values, so each
distinct label is embedded once and its distance to every phrase computed once;
the small label table is then joined back. The join is a broadcast only after
a count proves the label table small; otherwise it stays a shuffle join.
Phrases are constants: their vectors are computed once on the driver with the
same encoder and enter the plan as literal arrays. Rows with a NULL or
token-free label get NULL scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions import vectors as V
from chainlens.functions.encoder import encode_text, hash_encode
from chainlens.operators.broadcast import checked_broadcast

HEAVY_ITEMS = "heavy items"
LIGHT_ITEMS = "light items"
MEDIUM_ITEMS = "medium items"
LOW_DELAY = "low delay"
FAST_DELIVERY = "fast delivery"


def phrase_vector(phrase: str) -> list[float]:
    """The encoder vector of a constant phrase (float32 values, as stored vectors are)."""
    v = encode_text(phrase)
    if v is None:
        raise ValueError(f"phrase {phrase!r} has no token to embed")
    return [float(x) for x in v]


def label_vectors(df: DataFrame, label: str, out: str) -> DataFrame:
    """One row per distinct non-NULL label with its encoder vector."""
    labels = df.select(label).where(F.col(label).isNotNull()).distinct()
    return labels.withColumn(out, hash_encode(F.col(label)))


def label_scores(df: DataFrame, label: str, phrases: dict[str, str]) -> DataFrame:
    """One row per distinct label with its Euclidean distance to each phrase.

    ``phrases`` maps output column name to phrase.
    """
    vec = "__label_vector"
    labels = label_vectors(df, label, vec)
    cols = [V.euclidean(F.col(vec), phrase_vector(p)).alias(name) for name, p in phrases.items()]
    return labels.select(label, *cols)


def with_concept_scores(df: DataFrame, label: str, phrases: dict[str, str]) -> DataFrame:
    """``df`` with one distance column per phrase, computed from its ``label`` column."""
    scores = checked_broadcast(label_scores(df, label, phrases))
    return df.join(scores, on=label, how="left")


def with_label_vectors(df: DataFrame, label: str, out: str) -> DataFrame:
    """``df`` with the encoder vector of its ``label`` column, each label embedded once."""
    vecs = checked_broadcast(label_vectors(df, label, out))
    return df.join(vecs, on=label, how="left")
