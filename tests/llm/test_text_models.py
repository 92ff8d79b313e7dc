"""Toxicity, mixing, decontamination and token files over made-up texts."""

import os
import random
import zlib

import numpy as np
import pytest

from chainlens.llm import token_files
from chainlens.llm.decontamination import contained_items
from chainlens.llm.mixing import labelled_domains, mixing_rates
from chainlens.llm.toxicity import fit_sentence_model, score_toxicity


def made_words(rng, n):
    return " ".join("".join(rng.choice("abcdefg") for _ in range(3)) for _ in range(n))


def test_toxicity_learns_sentences_from_document_labels(documents, spark):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(900):
        sentences = [made_words(rng, 8) for _ in range(rng.randint(1, 12))]
        labels.append(i % 4 == 0)
        if labels[-1]:  # an invented insult stands in one sentence
            j = rng.randrange(len(sentences))
            sentences[j] += rng.choice([" Zounds you", " varlet"])
        texts.append(". ".join(sentences))
    docs = documents([*texts, None, "", "...", "x" * 100_000])
    known = spark.createDataFrame([(i, int(y)) for i, y in enumerate(labels) if i < 600] + [(700, None)], "doc_id long, label int")
    model = fit_sentence_model(docs, known)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(got) == 904 and all(0 <= r.score <= 1 for r in got.values())
    right = [(got[i].score >= 0.7) == y for i, y in enumerate(labels) if i >= 600]
    assert np.mean(right) > 0.97
    assert all("ounds" in got[i].worst_sentence or "varlet" in got[i].worst_sentence for i in range(600, 900) if got[i].score >= 0.7)
    assert all(got[i].score < 0.3 for i in range(900, 904))
    assert score_toxicity(docs.limit(0), model).count() == 0
    assert 0 <= score_toxicity(docs, fit_sentence_model(docs, known.limit(0))).first().score <= 1


def brute_containment(docs, items, size=5):
    cut = lambda t: {tuple(w[i : i + size]) for w in [(t or "").lower().split()] for i in range(len(w) - size + 1)}
    out = {}
    for i, text in docs:
        for j, item in items:
            if None not in (i, j) and (want := cut(item)) and len(both := want & cut(text)) >= 0.8 * len(want):
                out[i, j] = len(both)
    return out


def test_contained_items(documents, spark):
    rng = random.Random(2)
    items = [(j, made_words(rng, rng.choice([3, 5, 9, 30, 60]))) for j in range(40)] + [(40, None), (None, made_words(rng, 20)), (41, "")]
    rows = []
    for i in range(80):
        words = items[rng.randrange(40)][1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, f" {made_words(rng, rng.choice([0, 50, 3000]))} \n{' '.join(words).upper()}\t{made_words(rng, 5)}"))
    rows += [(80, None), (81, ""), (None, items[0][1]), rows[0]]
    table = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    got = contained_items(documents(rows), table).collect()
    want = brute_containment(rows, items)
    assert len(want) > 30 and {(r.doc_id, r.item_id): r.shared for r in got} == want and len(got) == len(want)
    assert contained_items(documents(rows), table.limit(0)).count() == 0


def test_rates_reach_target_shares(documents, spark):
    rng = random.Random(3)
    texts = []
    for i in range(600):
        texts.append(made_words(rng, rng.randint(5, 60)) + " " + " ".join(rng.choice(["red", "crimson"] if i % 3 else ["blue", "azure"]) for _ in range(3)))
    docs = documents([*enumerate(texts), (600, None), (601, ""), (602, "azure " * 20_000), (None, "red"), (0, texts[0])])
    labelled = spark.createDataFrame([(t, "warm" if i % 3 else "cold") for i, t in enumerate(texts[:300])], "text string, domain string")
    rates = mixing_rates(docs, labelled, {"warm": 0.3, "cold": 0.7}).toPandas()
    assert sorted(rates.doc_id) == list(range(603)) and (rates.rate >= 0).all()
    used = rates.tokens * rates.rate
    assert (used * rates.warm).sum() / used.sum() == pytest.approx(0.3, abs=0.01)
    assert used.sum() == pytest.approx(rates.tokens.sum(), rel=0.01)
    held = rates[(rates.doc_id >= 300) & (rates.doc_id < 600)]
    assert ((held.warm > 0.5) == (held.doc_id % 3 > 0)).mean() > 0.95
    more = mixing_rates(docs, labelled, {"warm": 0.5, "cold": 0.5}, least=1.0).toPandas()
    assert more.rate.min() >= 1
    assert mixing_rates(docs.limit(0), labelled, {"warm": 1.0}).count() == 0


def test_rare_domains_neither_take_over_nor_vanish(documents, spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(6000)}" for _ in range(20)) + (" red" if i % 3 else " blue") for i in range(3000)]
    labelled = spark.createDataFrame([(t, "warm" if i % 3 else "cold") for i, t in enumerate(texts)], "text string, domain string")
    rates = mixing_rates(documents(texts), labelled, {"warm": 0.5, "cold": 0.4, "none": 0.1}).toPandas()
    assert (rates.none * rates.tokens).sum() < 0.01 * rates.tokens.sum()

    labels = spark.createDataFrame([(i, int(i > 2), 0) for i in range(3000)], "doc_id long, quality int, toxic int")
    drawn = labelled_domains(documents(texts), labels, 300).toPandas()
    assert (drawn.domain == "poor").sum() == 3 and 200 < len(drawn) < 400
    assert set(drawn.weight[drawn.domain == "poor"]) == {1.0} and drawn.weight.sum() == pytest.approx(3000, rel=0.3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def direct(path, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


ODD_TEXTS = ["", " ", "a  b", " a b ", "a\n b c", "a \nb", "\n\n x  y\t z", "don't we'll  go", "é 12 345,6 <|endoftext|> \x00 z", "a  b", "a  b", "tail ", "x" * 5000, "one two three", "12 34 "]


def test_words_encode_like_whole_texts(tokenizer):
    rng = random.Random(6)
    texts = ODD_TEXTS + ["".join(rng.choice(["ab", "é", " ", " ", "\n", "1", "'s", ".", " "]) for _ in range(30)) for _ in range(500)]
    encoder = token_files.WordEncoder(tokenizer)
    assert [np.frombuffer(x, encoder.type).tolist() for x in encoder.encode(texts)] == direct(tokenizer, texts)


def test_added_tokens_keep_their_ids(tokenizer, tmp_path):
    from tokenizers import Tokenizer

    more = Tokenizer.from_file(tokenizer)
    more.add_tokens(["two three"])
    more.save(str(tmp_path / "more.json"))
    texts = ["one<|endoftext|>two", "one two", "a three b", "one two three", "<|endoftext|>"]  # made-up texts with end marks
    for path in (tokenizer, str(tmp_path / "more.json")):
        encoder = token_files.WordEncoder(path)
        got = [np.frombuffer(x, encoder.type).tolist() for x in encoder.encode(texts)]
        assert got == direct(path, texts) and got[-1] == [50256]


def test_token_files_round_trip(documents, spark, tokenizer, tmp_path):
    rng = random.Random(7)
    rows = [(i * 3 - 50, t) for i, t in enumerate([*ODD_TEXTS, None, *(made_words(rng, rng.choice([1, 40, 900])) for _ in range(200))])]
    rng.shuffle(rows)
    folder = str(tmp_path / "files")
    files = token_files.write_token_files(documents(rows), folder, tokenizer, length=64).collect()
    got = token_files.read_token_files(spark, folder, files).orderBy("start").collect()
    rows.sort()
    start, everything = 0, []
    for (i, text), r, ids in zip(rows, got, direct(tokenizer, [t or "" for _, t in rows]), strict=True):
        ids = [*ids, 2]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start, everything = start + len(ids), everything + ids
    first = min(files, key=lambda f: f.part)
    ids, mask = token_files.sequence(f"{first.path}.arrow", 1)
    assert len(ids) == 64 and ids[mask].tolist() == everything[64 : 64 + mask.sum()]
    assert token_files.tokenized(documents(rows[:0]), tokenizer).count() == 0
    twice = token_files.tokenized(documents([(1, "a b"), (1, "a b"), (None, "c")]), tokenizer).collect()
    assert sorted((r.start, r.doc_id) for r in twice)[1:] == [(2, 1), (5, 1)]
