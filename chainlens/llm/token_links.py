"""Which tokens of one tokenizer stand for which of another, over a whole corpus.

Both tokenizers cut the same bytes, so their tokens can be compared by where they end.
The places where both end a token cut a text into groups: mostly one token beside one, now
and then several. Stretches of single pairs lie on a diagonal, at which the two lists of
ends agree at a constant shift. They are skipped by comparing ever longer slices; only the
groups between them are walked token by token.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.batches import pieces, read, with_text, written
from chainlens.llm.prefix_bpe import PIECE_BYTES, Memory, PrefixEncoder, chunks_of, tokenizer_path
from chainlens.session import ship_package, work_dir

_ID = np.dtype("<u4")
#: Different chunks of text whose ids a worker remembers for each tokenizer.
CHUNKS = 150_000


def diagonal_runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two ascending lists with the same last value agree, as runs: first index in ``a``, length, shift to ``b``."""
    ends_a, ends_b = a.tolist(), b.tolist()
    # different last marks keep a slice that reaches beyond the end from matching
    raw_a, raw_b = (np.append(x, mark).astype(_ID).tobytes() for x, mark in ((a, 0xFFFFFFFE), (b, 0xFFFFFFFF)))
    first, until, shift = [], [], []
    i = j = 0
    while i < len(ends_a):
        x, y = ends_a[i], ends_b[j]
        while x != y:
            if x < y:
                i += 1
                x = ends_a[i]
            else:
                j += 1
                y = ends_b[j]
        first.append(i)
        shift.append(j - i)
        at, other, step = 4 * i + 4, 4 * j + 4, 4
        while raw_a[at : at + step] == raw_b[other : other + step]:
            at, other, step = at + step, other + step, 2 * step
        while step > 4:
            step >>= 1
            if raw_a[at : at + step] == raw_b[other : other + step]:
                at, other = at + step, other + step
        i, j = at >> 2, other >> 2
        until.append(i)
    first = np.array(first, np.int64)
    return first, np.array(until, np.int64) - first, np.array(shift, np.int64)


class _Pieces:
    """A sentencepiece model that remembers the ids of chunks between spaces."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError(f"{path} has tokens that reach over a space")
        self.spelled = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.size = np.array([len(s) for s in self.spelled], np.int64)
        self.chunks = Memory(CHUNKS)

    def learn(self, chunks: set[str]) -> None:
        """Remembers the ids of chunks, or None where the tokens spell another text. The model adds the first space itself."""
        new = list(self.chunks.missing(chunks))
        found = self.model.encode([c[1:] for c in new], num_threads=1)
        data = np.fromiter(chain.from_iterable(found), _ID).tobytes()
        ends = [0, *accumulate(map(len, found))]
        self.chunks.known.update((c, data[4 * i : 4 * j]) for c, i, j in zip(new, ends, ends[1:]))
        spelled = self.spelled.__getitem__
        if "".join(new).encode() != b"".join(map(spelled, chain.from_iterable(found))):
            self.chunks.known.update((c, None) for c, ids in zip(new, found) if b"".join(map(spelled, ids)) != c.encode())


def _spellings(n: int, marks: str) -> np.ndarray:
    """The decimal form of every number below ``n`` before each mark, filled up with zero bytes."""
    return np.array([f"{i}{mark}".encode() for mark in marks for i in range(n)]).view(np.uint8).reshape(len(marks) * n, -1)


class Aligner:
    """Encodes texts with both tokenizers and groups their tokens."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.a, self.b = PrefixEncoder(bytes_path, added=False, memory=CHUNKS), _Pieces(pieces_path)
        self.names_a, self.names_b = _spellings(len(self.a.spelled_size), ",|"), _spellings(len(self.b.size), ",;")

    def tokens(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """The ids of a space and each text, by both; none where the text is empty or the tokens spell another one."""
        cut = [chunks_of(" " + t) if t else [] for t in texts]
        for i, chunks in enumerate(cut):
            if "  " in texts[i] or texts[i][:1] == " ":  # here the piece model needs runs of spaces whole
                cut[i] = _joined(chunks)
        different = set().union(*cut)
        self.a.learn(different)
        self.b.learn(different)
        of_a, of_b = self.a.chunks.known.__getitem__, self.b.chunks.known.__getitem__
        found_a, found_b = [], []
        for chunks in cut:
            try:
                found_b.append(b"".join(map(of_b, chunks)))
                found_a.append(b"".join(map(of_a, chunks)))
            except TypeError:
                found_b.append(b"")
                found_a.append(b"")
        return found_a, found_b

    def align(self, texts: list[str]) -> list[np.ndarray | list]:
        """For each text: its tokens by both tokenizers, its groups, their text form, and the pairs that end them."""
        raw_a, raw_b = self.tokens(texts)
        until_a, until_b = (np.cumsum([0, *(len(x) // 4 for x in raw)]) for raw in (raw_a, raw_b))
        ids_a, ids_b = (np.frombuffer(b"".join(raw), _ID) for raw in (raw_a, raw_b))
        first, count, shift = diagonal_runs(np.cumsum(self.a.spelled_size[ids_a]), np.cumsum(self.b.size[ids_b]))
        last_a = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        last_b = last_a + np.repeat(shift, count)
        groups = np.searchsorted(last_a, until_a)
        pairs = (ids_a[last_a] << 16 | ids_b[last_b]).astype(_ID).tobytes()

        # all tokens in the order of the text form: those of a group by the first tokenizer, then by the second
        ends_a, ends_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        ends_a[last_a], ends_b[last_b] = 1, 1
        before = np.append(0, last_b + 1)  # tokens of the second before each group
        size_b = np.diff(before)
        place_a = np.arange(len(ids_a)) + before[np.cumsum(ends_a) - ends_a]
        place_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, size_b)
        width = max(self.names_a.shape[1], self.names_b.shape[1])
        form = np.zeros((len(ids_a) + len(ids_b), width), np.uint8)
        form[place_a, : self.names_a.shape[1]] = self.names_a[ids_a + ends_a * len(self.a.spelled_size)]
        form[place_b, : self.names_b.shape[1]] = self.names_b[ids_b + ends_b * len(self.b.size)]
        shown = form != 0
        text = form[shown].tobytes()
        ends = np.append(0, np.cumsum(shown.sum(axis=1)))[until_a + until_b].tolist()
        at = (groups * 4).tolist()
        return [np.diff(until_a), np.diff(until_b), np.diff(groups), [text[i : max(i, j - 1)].decode() for i, j in zip(ends, ends[1:])],
                [pairs[i:j] for i, j in zip(at, at[1:])]]


def _joined(chunks: list[str]) -> list[str]:
    """Chunks put together so that each run of spaces stands at the start of one."""
    out: list[str] = []
    for chunk in chunks:
        if out and out[-1][-1:] == " ":
            out[-1] += chunk
        else:
            out.append(chunk)
    return out


@lru_cache(maxsize=1)
def _aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """One aligner for all tasks of a worker, which keeps what it has learnt."""
    return Aligner(bytes_path, pieces_path)


def align_documents(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """The tokens of each document by a byte-level BPE and a sentencepiece model, side by side.

    Returns doc_id, n_a and n_b (tokens by each), n_groups, ``groups`` and ``pairs``. ``groups`` spells the
    ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds the two tokens that end each group together, as binary
    32-bit integers with the first id in the upper half. Both encode a space and the text; a NULL or empty text has no tokens, nor has
    one that the tokens would spell differently. Nothing is shuffled; repeated rows stay.
    """
    ship_package(docs.sparkSession)
    paths = tokenizer_path(byte_tokenizer, "byte_bpe_50k.json"), tokenizer_path(piece_tokenizer, "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*paths)
        for piece in pieces(batches, size=PIECE_BYTES // 4):
            n_a, n_b, n_groups, groups, pairs = aligner.align(piece.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()),
                                              pa.array(pairs, pa.binary())], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs"])

    return with_text(docs.select("doc_id", "text")).mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs binary")


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All integers of a binary column and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), _ID), np.array([len(r) // 4 for r in rows], np.int64)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many groups of the corpus each pair of tokens ends: ``pair`` and ``links``.

    One token of a pair ends with the other, so there are at most as many pairs as tokens have
    endings that are tokens themselves, however large the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "pairs", PIECE_BYTES):
            pair, links = np.unique(_ids(batch.column("pairs"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.astype(np.int64)), pa.array(links)], names=["pair", "links"])

    return aligned.select("pairs").mapInArrow(run, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` without ``pairs``, but with n_links, n_best and count_sum of each document.

    ``n_best`` counts links whose pair is the most frequent of the corpus for its second token, ties
    included; ``count_sum`` adds up how often each link's pair occurs in the corpus.
    """
    rows = counts.orderBy("pair").toPandas()  # bounded by the two vocabularies, see pair_counts
    pair, links = rows["pair"].to_numpy(_ID), rows["links"].to_numpy(np.int64)
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, pair & 0xFFFF, links)
    table = aligned.sparkSession.sparkContext.broadcast((pair, links, links == most[pair & 0xFFFF]))
    kept = [c for c in aligned.columns if c != "pairs"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.drop("pairs").schema), "n_links long, n_best long, count_sum long"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, links, best = table.value
        for batch in pieces(batches, "pairs", PIECE_BYTES):
            found, size = _ids(batch.column("pairs"))
            at = np.searchsorted(pair, found)
            until = np.append(0, np.cumsum(size))
            sums = [np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[until]) for x in (best, links)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(size), *map(pa.array, sums)],
                                             names=[*kept, "n_links", "n_best", "count_sum"])

    return aligned.mapInArrow(run, schema)


def document_links(spark: SparkSession, root: str) -> DataFrame:
    """How well the tokens of two tokenizers match in every document, and a checksum of their groups."""
    aligned = align_documents(read(spark, root, "documents"))
    aligned = written(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "pairs"),
                      work_dir(spark, "token-links"))
    return rate_links(aligned, pair_counts(aligned)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
