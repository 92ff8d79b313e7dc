"""Byte-level BPE by dynamic programming over prefixes, without replaying merges.

The encoding of every prefix of a word ends in exactly one token. An automaton over the
vocabulary names the longest token that ends at a byte; from it, ever shorter ones are
tried until one fits behind the last token of the prefix that it leaves. Two tokens fit if
no merge across their border would have come before those that built them. Following the
stored tokens back from the end gives the ids, the same as merging pairs in order.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from chainlens.llm.batches import pieces, read, with_text
from chainlens.session import ship_package

#: How byte-level BPE cuts a text into words.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space before a visible character always starts a word.
_CHUNK = re.compile(r"(?= [!-~\w])")
_OTHER_SPACE = re.compile(r" (?![!-~\w])|\0")
#: Beyond these characters the tokenizer's tables of letters and numbers can differ from those of ``regex``.
_COMMON = re.compile("[\0-\u0557]*")
_INNER = re.compile(r" [!-~\w][\0-\u0557]*")
#: Words of more bytes are encoded one by one.
LONG_WORD = 64
#: Different chunks of text, and different words, whose ids a worker remembers.
MEMORY = 300_000
#: Bytes of text encoded at once: more spread the cost of each step over more words.
PIECE_BYTES = 6 << 20
_NEVER = np.iinfo(np.int32).max
_SLOTS, _MIX = 1 << 21, 0x9E3779B1
_ID = np.dtype("<u4")


def _alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if printable, else the next one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def chunks_of(text: str) -> list[str]:
    """The text cut where a space before a visible character starts a word."""
    return _CHUNK.split(text) if _OTHER_SPACE.search(text) else text.replace(" ", "\0 ").split("\0")


class Memory:
    """What a worker has learnt lately: once ``size`` entries are full, those not used since the last time go."""

    def __init__(self, size: int = MEMORY):
        self.size = size
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def missing(self, wanted: set[str]) -> set[str]:
        """The keys that have yet to be learnt; all others are in ``known`` after this call."""
        if len(self.known) > self.size:
            self.known, self.before = {}, self.known
        wanted = wanted.difference(self.known)
        again = {key: self.before[key] for key in wanted if key in self.before}
        self.known.update(again)
        return wanted.difference(again)


class PrefixEncoder:
    """Encodes and decodes texts with the byte-level BPE of a tokenizers file.

    Inside, tokens are numbered in the order in which merges make them, the 256 bytes first.
    With ``added`` false, strings of added tokens such as end marks are ordinary text.
    """

    def __init__(self, path: str, added: bool = True, memory: int = MEMORY):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        vocabulary, alphabet = settings["model"]["vocab"], _alphabet()
        parts = [tuple(m.split(" ") if isinstance(m, str) else m) for m in settings["model"]["merges"]]
        names = sorted(alphabet, key=alphabet.get) + ["".join(p) for p in parts]
        number = {name: i for i, name in enumerate(names)}
        self.tokens = [bytes(alphabet[c] for c in name) for name in names]
        self.ids = np.array([vocabulary[name] for name in names], _ID)
        self.length = np.array([len(t) for t in self.tokens], np.int32)
        self.left, self.right = (np.array([*range(256), *(number[p[side]] for p in parts)], np.int32) for side in (0, 1))
        pairs = self.left[256:].astype(np.int64) * len(names) + self.right[256:]
        order = np.argsort(pairs)
        self.pairs, self.merged = np.append(pairs[order], _NEVER * len(names)), np.append(order + 256, _NEVER).astype(np.int32)
        self.may_join = np.zeros(_SLOTS, bool)  # tells most other pairs apart without a search
        self.may_join[pairs * _MIX & _SLOTS - 1] = True
        self.merge = dict(zip(pairs.tolist(), range(256, len(names))))
        self._build_automaton()
        if not self._fits(self.left[256:], self.right[256:], np.arange(256, len(names), dtype=np.int32)).all():
            raise ValueError(f"{path} has tokens that its own merges never make")
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]} if added else {}
        self.split = re.compile("(" + "|".join(map(re.escape, self.added)) + ")").split if self.added else None
        spelled = dict(zip(self.ids.tolist(), self.tokens)) | {t["id"]: t["content"].encode() for t in settings["added_tokens"]}
        self.spelled = np.frombuffer(b"".join(spelled.values()), np.uint8)
        self.spelled_size, self.spelled_at = np.zeros((2, max(spelled) + 1), np.int64)
        self.spelled_size[list(spelled)] = [len(t) for t in spelled.values()]
        self.spelled_at[list(spelled)] = np.cumsum([0, *map(len, spelled.values())])[:-1]
        self.cut = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.chunks, self.words = Memory(memory), Memory(memory // 2)

    def _build_automaton(self) -> None:
        """``step[state, byte]`` follows a text; ``ending[state]`` is the longest token that ends there, ``shorter`` the next one."""
        found = {b"": 0} | {t[:i]: 0 for t in self.tokens for i in range(1, len(t) + 1)}
        order = sorted(found, key=len)
        found = {prefix: i for i, prefix in enumerate(order)}
        following: list[list[tuple[int, int]]] = [[] for _ in order]
        for prefix, i in found.items():
            if prefix:
                following[found[prefix[:-1]]].append((prefix[-1], i))
        token = {t: i for i, t in enumerate(self.tokens)}
        self.step = np.zeros((len(order), 256), np.int32)
        self.ending = np.zeros(len(order), np.int32)
        self.shorter = np.full(len(self.tokens), -1, np.int32)
        back = [0] * len(order)  # the longest proper suffix that also starts a token
        for i, prefix in enumerate(order):
            row = self.step[i]
            row[:] = self.step[back[i]]
            for byte, child in following[i]:
                back[child] = int(row[byte]) if i else 0
                row[byte] = child
            end = self.ending[back[i]] if len(prefix) > 1 else -1
            if prefix in token:
                self.shorter[token[prefix]] = end
                end = token[prefix]
            self.ending[i] = end

    def _fits(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether each token of ``a`` stays apart from the one of ``b`` behind it, up to the merge ``until``.

        Both are taken apart at their border, latest merge first. The two pieces that meet there would
        join if their merge came before those that use them up; at equal rank the left place goes first.
        """
        good, at = np.ones(len(a), bool), np.arange(len(a))
        used_a = used_b = np.broadcast_to(np.int32(until), len(a))
        while len(at):
            pair = a.astype(np.int64) * len(self.tokens) + b
            join = np.full(len(at), _NEVER, np.int32)
            likely = np.flatnonzero(self.may_join[pair * _MIX & _SLOTS - 1])
            found = np.searchsorted(self.pairs, pair[likely])
            join[likely] = np.where(self.pairs[found] == pair[likely], self.merged[found], _NEVER)
            clash = (join < used_a) & (join <= used_b)
            good[at[clash]] = False
            on = np.flatnonzero(~clash & (np.maximum(a, b) >= 256))
            at, a, b, used_a, used_b = at[on], a[on], b[on], used_a[on], used_b[on]
            first = a > b
            used_a, used_b = np.where(first, a, used_a), np.where(first, used_b, b)
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
        return good

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of many words; short ones advance together, byte by byte."""
        sizes = np.array([len(w) for w in words])
        alone = np.flatnonzero(sizes > LONG_WORD)
        order = np.argsort(np.where(sizes > LONG_WORD, 0, -sizes), kind="stable")[: len(words) - len(alone)]
        data, size = np.frombuffer(b"".join(words), np.uint8), sizes[order]
        start = (np.cumsum(sizes) - sizes)[order]
        last = np.zeros((max(size, default=0) + 1, len(order)), np.int32)
        state = np.zeros(len(order), np.int32)
        for end in range(1, len(last)):
            n = int(np.searchsorted(-size, -end, side="right"))  # words that reach this far
            state = self.step[state[:n], data[start[:n] + end - 1]]
            token, still = self.ending[state], np.arange(n)
            while len(still):
                tried = token[still]
                left = end - self.length[tried]
                wrong = np.flatnonzero(left)
                wrong = wrong[~self._fits(last[left[wrong], still[wrong]], tried[wrong])]
                still = still[wrong]
                token[still] = self.shorter[token[still]]
            last[end, :n] = token
        ends, at, steps, counts = size.copy(), np.arange(len(order)), [], np.zeros(len(words), np.int64)
        while len(at):
            token = last[ends[at], at]
            steps.append((order[at], token))
            counts[order[at]] += 1
            ends[at] -= self.length[token]
            at = at[ends[at] > 0]
        long = {i: self._encode_long(words[i]) for i in alone.tolist()}
        counts[alone] = [len(ids) for ids in long.values()]
        until = np.cumsum(counts)
        out = np.zeros(counts.sum(), _ID)
        for i, (at, token) in enumerate(steps, 1):
            out[until[at] - i] = self.ids[token]
        for i, ids in long.items():
            out[until[i] - len(ids) : until[i]] = ids
        data = out.tobytes()
        ends = [0, *(until * _ID.itemsize).tolist()]
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def _encode_long(self, word: bytes) -> np.ndarray:
        """The ids of one word of any length, in time that grows with its length."""
        step, ending, shorter, length = self.step, self.ending, self.shorter, self.length
        fits: dict[tuple[int, int], bool] = {}
        last, state = np.zeros(len(word) + 1, np.int32), 0
        for end, byte in enumerate(word, 1):
            state = step[state, byte]
            token = int(ending[state])
            while left := end - int(length[token]):
                pair = int(last[left]), token
                if pair not in fits:
                    fits[pair] = self._fits_one(*pair)
                if fits[pair]:
                    break
                token = int(shorter[token])
            last[end] = token
        found, end = [], len(word)
        while end:
            found.append(last[end])
            end -= int(length[last[end]])
        return self.ids[found[::-1]]

    def _fits_one(self, a: int, b: int) -> bool:
        """``_fits`` for a single pair."""
        used_a = used_b = _NEVER
        while True:
            join = self.merge.get(a * len(self.tokens) + b, _NEVER)
            if join < used_a and join <= used_b:
                return False
            if a < 256 and b < 256:
                return True
            if a > b:
                used_a, a = a, int(self.right[a])
            else:
                used_b, b = b, int(self.left[b])

    def learn(self, chunks: set[str]) -> None:
        """Remembers the ids of chunks that each start a word."""
        inner, other = [], []
        for chunk in self.chunks.missing(chunks):
            (inner if _INNER.fullmatch(chunk) else other).append(chunk)
        words = _WORD.findall("".join(inner))  # a space starts each of them, so they can be cut as one text
        ends = np.cumsum([len(w) for w in words])
        counts = [np.searchsorted(ends, np.cumsum([len(c) for c in inner])) + 1]
        for chunk in other:
            words += _WORD.findall(chunk) if _COMMON.fullmatch(chunk) else [chunk[a:b] for _, (a, b) in self.cut(chunk)]
            counts.append([len(words)])
        new = list(self.words.missing(set(words)))
        self.words.known.update(zip(new, self._encode_words([w.encode() for w in new])))
        found = list(map(self.words.known.__getitem__, words))
        ends = np.cumsum([0, *map(len, found)])[np.concatenate(counts).astype(int)].tolist()
        data = b"".join(found)
        self.chunks.known.update((chunk, data[a:b]) for chunk, a, b in zip(inner + other, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self.split(t) if self.split else [t] for t in texts]  # an added token in every second place
        cut = [chunks_of(p) for found in parts for p in found[::2]]
        self.learn(set().union(*cut))
        known = self.chunks.known.__getitem__
        ids = [b"".join(map(known, chunks)) for chunks in cut]
        if len(ids) == len(texts):
            return ids
        out, at = [], iter(ids)
        for found in parts:
            out.append(b"".join([next(at) if i % 2 == 0 else _ID.type(self.added[p]).tobytes() for i, p in enumerate(found)]))
        return out

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens, end to end, and where each token ends."""
        size = self.spelled_size[ids]
        ends = np.cumsum(size)
        at = np.repeat(self.spelled_at[ids] - ends + size, size)
        at += np.arange(len(at))
        return self.spelled[at], ends

    def decode(self, ids: list[bytes]) -> list[str]:
        """The texts that ``encode`` gave these ids for; bytes that are not UTF-8 become U+FFFD."""
        data, ends = self.spell(np.frombuffer(b"".join(ids), _ID))
        raw = data.tobytes()
        until = [0, *np.append(0, ends)[np.cumsum([len(x) // _ID.itemsize for x in ids], dtype=int)].tolist()]
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(until, until[1:])]


@lru_cache(maxsize=2)
def encoder(path: str, added: bool = True) -> PrefixEncoder:
    """One encoder for all tasks of a worker, which keeps what it has learnt."""
    return PrefixEncoder(path, added)


def tokenizer_path(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer: str | None = None, text: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each text as binary little-endian unsigned 32-bit integers.

    With ``decoded``, a column of that name holds the text which the ids stand for. Columns of these
    names in ``docs`` are replaced, all others kept. A NULL text is an empty one, which has no ids.
    Rows are encoded where they lie, without a shuffle.
    """
    ship_package(docs.sparkSession)
    path = tokenizer_path(tokenizer, "byte_bpe_50k.json")
    new = ["ids", "decoded"][: 1 + decoded]
    docs = with_text(docs.drop(*new), text)
    schema = StructType([*docs.schema.fields, *(StructField(n, BinaryType() if n == "ids" else StringType()) for n in new)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(path)
        for piece in pieces(batches, text, PIECE_BYTES):
            ids = bpe.encode(piece.column(text).to_pylist())
            columns = [pa.array(ids, pa.binary())] + ([pa.array(bpe.decode(ids), pa.string())] if decoded else [])
            yield pa.RecordBatch.from_arrays([*piece.columns, *columns], names=[*piece.schema.names, *new])

    return docs.mapInArrow(run, schema)


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text they decode to."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return encode_documents(docs, decoded=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
