"""Encoding by prefixes and the links between two tokenizers, against the tokenizers' own libraries."""

import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from chainlens.llm import prefix_bpe, token_files, token_links

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
#: Parts of made-up texts: letters of several scripts, all kinds of space, and strings that look like special tokens.
PARTS = ["a", "b", "aa", "the", "ing", " ", "  ", "\n", "\r\n", "\t", "\x85", "\x1c", "　", " ", "é", "ß", "'s", "'ll", "1", "23", "0000", "!", "?!", "_",
         "==", "日本", "語", "😀", "՘", "᠎", "\U00010940", "<|endoftext|>", "<s>", "<0x41>", "\x00", "▁", "ا"]


def made_up(count: int, parts: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice(PARTS) for _ in range(pick.randrange(parts))) for _ in range(count)]


def test_ids_and_texts_equal_the_library():
    library, own = Tokenizer.from_file(BYTES), prefix_bpe.PrefixEncoder(BYTES)
    texts = made_up(5000, 40, 1) + ["a" * n for n in range(0, 300, 7)] + ["=" * 150 + "ab" * 100, "7" * 100_000]
    ids = own.encode(texts)
    for text, found, back in zip(texts, ids, own.decode(ids)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found, "<u4").tolist() == want, text
        assert back == library.decode(want, skip_special_tokens=False)


def test_forgetting_changes_nothing(monkeypatch):
    own, small = prefix_bpe.PrefixEncoder(BYTES), prefix_bpe.PrefixEncoder(BYTES)
    small.chunks.size = small.words.size = 3
    texts = made_up(300, 30, 2)
    assert [small.encode([t])[0] for t in texts] == own.encode(texts)


def test_memory_of_known_words_is_small():
    pick = random.Random(5)
    words = [f" w{pick.randrange(1 << 40)}" for _ in range(20_000)]  # invented
    encoder = token_files.WordEncoder(BYTES)
    tracemalloc.start()
    encoder.encode(["".join(words)])
    each = tracemalloc.get_traced_memory()[0] / len(encoder.known)
    tracemalloc.stop()
    assert 2 * token_files.MEMORY * each < 200 << 20


def test_broken_characters_decode_as_in_the_library():
    library, own = Tokenizer.from_file(BYTES), prefix_bpe.PrefixEncoder(BYTES)
    pick = random.Random(3)
    for _ in range(300):
        ids = [pick.randrange(300) for _ in range(8)]
        assert own.decode([np.array(ids, "<u4").tobytes()]) == [library.decode(ids, skip_special_tokens=False)]


def test_encoded_documents(documents):
    rows = prefix_bpe.encode_documents(documents(["one two", "", None, "one two"]), decoded=True).orderBy("doc_id").collect()
    assert [len(r.ids) // 4 for r in rows] == [2, 0, 0, 2]
    assert [r.decoded for r in rows] == ["one two", "", "", "one two"]
    assert {r.n_words for r in rows} == {"extra"}
    assert prefix_bpe.encode_documents(documents(["x"]).where("doc_id > 5")).count() == 0


def spelled(text: str):
    """Tokens of both libraries as (id, last byte)."""
    from sentencepiece import SentencePieceProcessor

    library, model = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    library.encode_special_tokens = True
    alphabet = prefix_bpe._alphabet()
    a = [(i, bytes(alphabet[c] for c in library.id_to_token(i))) for i in library.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)]
    return a, b


def by_hand(text: str | None):
    """Groups of a text by comparing all ends."""
    if not text:
        return []
    a, b = spelled(text)
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    groups, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for (i, _), at in zip(side, where) if before < at <= end] for side, where in zip((a, b), ends)))
        before = end
    return groups


def test_groups_and_counts_by_hand(documents):
    texts = [None, "", *made_up(60, 20, 4), "the same text", "the same text", "plain words " * 200]
    aligned = token_links.align_documents(documents(texts)).cache()
    got = {r.doc_id: r for r in token_links.rate_links(aligned, token_links.pair_counts(aligned)).collect()}
    groups = [by_hand(t) for t in texts]
    pairs = [[(a[-1], b[-1]) for a, b in found] for found in groups]
    counts: dict = {}
    for pair in (p for found in pairs for p in found):
        counts[pair] = counts.get(pair, 0) + 1
    most: dict = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for i, found in enumerate(groups):
        row = got[i]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found), texts[i]
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found))
        assert row.n_groups == row.n_links == len(found)
        assert row.n_best == sum(counts[p] == most[p[1]] for p in pairs[i])
        assert row.count_sum == sum(counts[p] for p in pairs[i])


@pytest.mark.parametrize("seed", range(5))
def test_runs_on_a_diagonal(seed):
    pick = np.random.default_rng(seed)
    a, b = (np.unique(np.append(np.flatnonzero(pick.random(2000) < share), 2000)) for share in (0.9, 0.97))
    first, count, shift = token_links.diagonal_runs(a, b)
    at = np.concatenate([np.arange(f, f + n) for f, n in zip(first, count)])
    assert np.array_equal(a[at], np.intersect1d(a, b))
    assert np.array_equal(b[at + np.repeat(shift, count)], a[at])
    assert len(token_links.diagonal_runs(a[:0], b[:0])[0]) == 0


def test_report_of_documents(spark, scratch, documents):
    documents(["one two three", None]).write.parquet(f"{scratch}/documents.parquet")
    rows = token_links.document_links(spark, scratch).orderBy("doc_id").collect()
    want = ";".join(f"{a[0]}|{b[0]}" for a, b in by_hand("one two three"))
    assert rows[0].groups_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 0, 0, 0, 0, 0, 0, "")
