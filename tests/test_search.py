import numpy as np

from chainlens.operators import search

# Made-up vectors for the test; rows 2 and 3 tie exactly, row 5 has another length, row 6 none.
CORPUS = [(1, [1.0, 0.0, 0.0], 4.0), (2, [0.0, 1.0, 0.0], 5.0), (3, [0.0, 1.0, 0.0], 3.0),
          (4, [0.6, 0.8, 0.0], None), (5, [1.0, 0.0], 5.0), (6, None, 2.0), (7, [0.0, 0.0, 0.0], 5.0),
          (8, [2.0, 2.0, 1.0], 1.0)]
PROBES = [(10, [0.0, 1.0, 0.0]), (11, [1.0, 0.1, 0.0]), (12, None), (13, [1.0, 0.0])]


def _brute(kind, k):
    out = {}
    for pid, p in PROBES:
        if p is None:
            continue
        scored = []
        for cid, v, rating in CORPUS:
            if v is None or len(v) != len(p):
                continue
            a, b = np.array(v), np.array(p)
            if kind == "euclidean":
                s = float(np.sqrt(((a - b) ** 2).sum()))
            else:
                den = np.linalg.norm(a) * np.linalg.norm(b)
                if den == 0 or (kind == "hybrid" and rating is None):
                    continue
                cd = 1 - a.dot(b) / den
                s = cd if kind == "cosine" else 0.7 * (1 - cd) + 0.3 * rating / 5
            scored.append((round(s, 6), cid, s))
        scored.sort(key=(lambda t: (-t[0], t[1])) if kind == "hybrid" else (lambda t: (t[0], t[1])))
        out[pid] = [(c, s) for _, c, s in scored[:k]]
    return out


def test_batch_top_k_matches_brute_force(spark):
    corpus = spark.createDataFrame(CORPUS, "id bigint, vec array<float>, rating double").repartition(3)
    probes = spark.createDataFrame(PROBES, "qid bigint, qvec array<float>")
    for kind in ("euclidean", "cosine", "hybrid"):
        for k in (1, 2, 10):
            got = search.batch_top_k(corpus, "id", "vec", probes, "qid", "qvec", k, kind,
                                     rating="rating" if kind == "hybrid" else None)
            rows = sorted(got.collect(), key=lambda r: (r.probe_key, r["rank"]))
            want = _brute(kind, k)
            for pid, lst in want.items():
                mine = [(r.corpus_key, r.score) for r in rows if r.probe_key == pid]
                assert [c for c, _ in mine] == [c for c, _ in lst], (kind, k, pid)
                assert np.allclose([s for _, s in mine], [s for _, s in lst])


def test_nearest_with_missing_probe_is_empty(spark):
    corpus = spark.createDataFrame(CORPUS, "id bigint, vec array<float>, rating double")
    assert search.nearest(corpus, "vec", None, 3, "euclidean", "id").count() == 0
    assert search.hybrid(corpus, "vec", None, "rating", 2, "id").count() == 0


def test_nearest_skips_null_distances_and_breaks_ties_by_key(spark):
    corpus = spark.createDataFrame(CORPUS, "id bigint, vec array<float>, rating double")
    rows = search.nearest(corpus, "vec", [0.0, 1.0, 0.0], 3, "euclidean", "id").collect()
    assert [r.id for r in rows] == [2, 3, 4]
    rows = search.nearest(corpus, "vec", [0.0, 1.0, 0.0], 100, "euclidean", "id").collect()
    assert {r.id for r in rows} == {1, 2, 3, 4, 7, 8}
    top = search.hybrid(corpus, "vec", [0.0, 1.0, 0.0], "rating", 1, "id").collect()
    assert top[0].id == 2 and top[0].hybrid_score == np.float64(0.7 + 0.3)


def test_scored_column_null_and_nan_semantics(spark):
    # Made-up rows: a NaN element gives a NaN distance; NULL elements, NULL vectors and other lengths give NULL.
    rows = [(1, [1.0, 0.0]), (2, [float("nan"), 0.0]), (3, [None, 0.0]), (4, None), (5, [1.0]), (6, [0.0, 0.0])]
    df = spark.createDataFrame(rows, "id bigint, v array<float>")
    e = {r.id: r.distance for r in search.scored(df, "v", [0.0, 1.0], "euclidean").collect()}
    assert e[1] == np.sqrt(2.0) and np.isnan(e[2]) and e[3] is None and e[4] is None and e[5] is None
    assert e[6] == 1.0
    c = {r.id: r.distance for r in search.scored(df, "v", [0.0, 1.0], "cosine").collect()}
    assert c[1] == 1.0 and c[6] is None and c[3] is None


def test_any_number_of_probes(spark):
    from chainlens.operators.search import batch_top_k

    corpus = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(3)], "id bigint, v array<float>")
    probes = spark.range(20_000).selectExpr("id AS q", "array(CAST(id % 3 AS float), CAST(0 AS float)) AS pv")
    found = batch_top_k(corpus, "id", "v", probes, "q", "pv", 1)
    assert found.count() == 20_000 and found.where("corpus_key != probe_key % 3").count() == 0
