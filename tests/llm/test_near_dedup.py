"""Near-duplicate classes against all pairs compared directly, over made-up texts."""

import random
from collections import Counter

import numpy as np

from chainlens.llm.near_dedup import dart_signatures, keep_one_of_each, near_duplicate_classes


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(1, 1 << 63, 300, dtype=np.uint64)
    a, b = rng.random(300) * 3, rng.random(300) * 3
    a[rng.random(300) < 0.3] = 0
    b = np.where(rng.random(300) < 0.7, a, b)
    use = [np.flatnonzero(x) for x in (a, b)]
    got = dart_signatures(np.concatenate([pool[u] for u in use]), np.concatenate([a[use[0]], b[use[1]]]), np.array([len(u) for u in use] + [0]), 4000)
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((got[0] == got[1]).mean() - want) < 0.04
    # one set alone gives the same signature as among others
    alone = dart_signatures(pool[use[1]], b[use[1]], np.array([len(use[1])]), 4000)
    assert (alone[0] == got[1]).mean() > 0.999


def made_texts():
    """Invented texts: groups of edited copies, exact copies and unrelated ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.choice([3, 6, 60, 200]))]
        for _ in range(rng.choice([1, 2, 8])):
            new = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                new[rng.randrange(len(new))] = word()
            texts.append(" ".join(new))
    texts += ["same line here again now " * 30, "same line here again now " * 29, "", None, " \t", "one", "one"]
    rng.shuffle(texts)
    return texts


def brute(texts):
    sets = []
    for t in texts:
        w = (t or "").split()
        sets.append(Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter({(): 1}))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if sum((a & sets[j]).values()) >= 0.8 * sum((a | sets[j]).values()):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


def test_classes(documents, spark):
    texts = made_texts()
    out = near_duplicate_classes(documents(texts)).collect()
    want = brute(texts)
    assert {r.doc_id: r.class_id for r in out} == want and len(out) == len(texts)
    docs = documents([*enumerate(texts), (0, texts[0]), (None, "x"), (None, "x")])
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(want.values()))
    assert kept.where("doc_id is null").count() == 2
    assert near_duplicate_classes(docs.limit(0)).count() == 0
