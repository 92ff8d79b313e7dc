"""Repeated strings and passages, against brute force over made-up texts."""

import random
import re

import pytest

from chainlens.llm.phrase_dedup import remove_repeated_passages
from chainlens.llm.substring_dedup import remove_repeated_strings


def made_texts(seed, unit, sizes=(0, 3, 12, 30, 80)):
    """Invented texts that share passages of many lengths, some with themselves."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    shared = [unit.join(word() for _ in range(rng.choice(sizes))) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else unit.join(word() for _ in range(rng.choice(sizes))) for _ in range(rng.randint(0, 5))]
        texts.append(unit.join(parts))
    return [*texts, None, "", " \n ", "a" * 300, "ab" * 21, "ab" * 10, texts[3], texts[3], "x " * 200, "x y " * 9]


def brute_strings(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("group_slices", [20_000, 2])
def test_repeated_strings(documents, group_slices):
    texts = made_texts(1, " ")
    rows = remove_repeated_strings(documents(texts), length=40, group_slices=group_slices).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows}
    assert len(rows) == len(texts)
    assert [got[i] for i in range(len(texts))] == brute_strings(texts, 40)


def brute_passages(rows, length):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for j in range(len(w) - length + 1):
            key = tuple(w[j : j + length])
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, w in words:
        gone = [False] * len(w)
        for j in range(len(w) - length + 1):
            if first[tuple(w[j : j + length])] < i:
                gone[j : j + length] = [True] * length
        out[i] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    return out


@pytest.mark.parametrize("group_slices", [20_000, 2])
def test_repeated_passages(documents, group_slices):
    rows = list(enumerate(made_texts(2, " ")))
    random.Random(5).shuffle(rows)
    out = remove_repeated_passages(documents(rows), length=6, group_slices=group_slices).collect()
    assert len(out) == len(rows)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in out} == brute_passages(rows, 6)


def test_odd_rows(documents):
    text = " ".join(map(str, range(30)))
    rows = [(1, text), (1, text), (None, text), (2, "short")]
    got = sorted(((r.doc_id is None, r.doc_id, r.n_removed) for r in remove_repeated_passages(documents(rows)).collect()), key=str)
    assert got == [(False, 1, 0), (False, 1, 0), (False, 2, 0), (True, None, 30)]
    assert sorted(r.n_removed for r in remove_repeated_strings(documents(rows), length=20).collect()) == [0, 79, 79, 79]
    assert remove_repeated_passages(documents(rows[:0])).count() == remove_repeated_strings(documents(rows[:0])).count() == 0
