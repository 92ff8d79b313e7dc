import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.functions import vectors as V
from chainlens.functions.encoder import encode_text, hash_encode, hash_encode_sql
from chainlens.operators import concepts as C


def _py_encode(text):
    if text is None:
        return None
    toks = re.findall(r"[a-z0-9]+", text.lower())
    if not toks:
        return None
    v = np.zeros(64)
    for t in toks:
        v += np.array([int(c, 16) - 7.5 for c in hashlib.sha256(t.encode()).hexdigest()])
    return (v / np.linalg.norm(v)).astype(np.float32)


# Made-up texts for the test, including empty, punctuation-only and non-ASCII ones.
TEXTS = ["Heavy items", "heavy ITEMS!!", "items heavy", "light", "  medium ", "", "   ", None, "n/a",
         "émoji 🚚 only déjà", "¿¡!?", "low delay low delay", "a" * 50 + " 42"]


def test_encoders_agree_with_plain_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, t string")
    rows = df.select("id", hash_encode("t").alias("u"), hash_encode_sql("t").alias("s")).collect()
    for r in rows:
        want = _py_encode(TEXTS[r.id])
        if want is None:
            assert r.u is None and r.s is None
        else:
            assert np.array_equal(np.array(r.u, dtype=np.float32), want)
            assert np.array_equal(np.array(r.s, dtype=np.float32), want)


def test_encoder_laws():
    a, b, c = encode_text("Heavy items"), encode_text("items, heavy!"), encode_text("HEAVY   items")
    assert np.array_equal(a, b) and np.array_equal(a, c)
    assert encode_text("") is None and encode_text("?!") is None


def test_concept_distances_of_labels(spark):
    df = spark.createDataFrame([("light",), ("heavy",), ("medium",), ("HEAVY ",), (None,)], "l string")
    got = {r.l: r for r in C.label_scores(df, "l", {"h": C.HEAVY_ITEMS, "li": C.LIGHT_ITEMS,
                                                    "m": C.MEDIUM_ITEMS}).collect()}
    assert round(got["light"].li, 6) == 0.751304
    assert round(got["light"].m, 6) == 1.399933
    assert round(got["light"].h, 6) == 1.380483
    assert round(got["heavy"].h, 6) == 0.796329
    assert round(got["medium"].m, 6) == 0.769096
    assert got["HEAVY "].h == got["heavy"].h
    assert None not in got


VECS = [
    ([1.0, 2.0, 3.0], [1.0, 2.0, 3.0]),
    ([1.0, 0.0, 0.0], [0.0, 1.0, 0.0]),
    ([0.5, -0.25, 2.0], [3.0, 1.0, -1.0]),
    ([0.0, 0.0, 0.0], [1.0, 1.0, 1.0]),       # zero vector: cosine undefined
    ([1.0, 2.0], [1.0, 2.0, 3.0]),            # lengths differ
    ([1.0, None, 3.0], [1.0, 2.0, 3.0]),      # NULL element
    (None, [1.0, 2.0, 3.0]),                  # NULL vector
]


def test_distances_match_numpy(spark):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(VECS)], "i int, a array<float>, b array<float>")
    rows = df.select("i", V.euclidean(F.col("a"), F.col("b")).alias("e"), V.manhattan(F.col("a"), F.col("b")).alias("m"),
                     V.cosine(F.col("a"), F.col("b")).alias("c")).collect()
    for r in rows:
        a, b = VECS[r.i]
        if a is None or len(a) != len(b) or None in a:
            assert r.e is None and r.m is None and r.c is None
            continue
        x, y = np.array(a, dtype=np.float32).astype(float), np.array(b, dtype=np.float32).astype(float)
        assert r.e == pytest.approx(math.sqrt(((x - y) ** 2).sum()), abs=1e-12)
        assert r.m == pytest.approx(np.abs(x - y).sum(), abs=1e-12)
        denom = np.linalg.norm(x) * np.linalg.norm(y)
        if denom == 0:
            assert r.c is None
        else:
            assert r.c == pytest.approx(1 - x.dot(y) / denom, abs=1e-12)


def test_distances_are_symmetric(spark):
    df = spark.createDataFrame([(a, b) for a, b in VECS[:4]], "a array<float>, b array<float>")
    for fn in (V.euclidean, V.manhattan):
        rows = df.select(fn(F.col("a"), F.col("b")).alias("x"), fn(F.col("b"), F.col("a")).alias("y")).collect()
        assert all(r.x == r.y for r in rows)
