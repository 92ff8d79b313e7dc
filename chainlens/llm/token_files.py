"""Token ids of a corpus as Arrow files of equal-length sequences, for random access without copying.

Documents are written end to end in the order of their ids and cut into sequences
of one length. Each file is in the Arrow file format; a record batch holds
fixed-size lists ``ids`` and ``mask`` (false after the last token of the file), so a
reader that maps the file sees every sequence as a slice of it. A second file beside
it tells where each document starts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from chainlens.llm.batches import pieces, read, with_text
from chainlens.session import ship_package, work_dir

END_ID = 2
SEQUENCE = 2048
#: Sequences in a record batch.
BATCH = 256
#: Different words whose ids a worker remembers; as many older ones are kept beside them. A word takes about 200 bytes.
MEMORY = 400_000


_MARKS = ".,;:!?"


class WordEncoder:
    """Encodes texts with a tokenizers file, remembering the ids of words between single spaces.

    Byte-level pre-tokenization starts a new piece at every single space, so such
    words can be encoded on their own. Texts with other runs of white space around
    spaces, or with the string of an added token such as an end mark, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # words of different texts must not form an added token when they are encoded as one text
        self.together = 1 if any(token.strip() and " " in token[1:] for token in self.added) else 256
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.opens = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.opens[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        self.known: dict[str, bytes | None] = {}
        self.before: dict[str, bytes | None] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.type).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Adds words to the memory; None stands for those that cannot be encoded on their own."""
        known, before = self.known, self.before
        known.update((w, before[w]) for w in words if w in before)
        words = {w for w in words if w not in known}
        # marks that follow letters are encoded apart from them, so that fewer words are new
        ended = {w: stem for w in words if (stem := w.rstrip(_MARKS)) != w and stem[:1] == " " and stem[1:].isalpha()}
        words = (words - ended.keys()) | {part for w, stem in ended.items() for part in (stem, w[len(stem) :]) if part not in known}
        # a space must stand between two other characters to split there
        safe = [w for w in words if w and not w[-1].isspace() and not w[1:2].isspace()]
        known.update(dict.fromkeys(words))
        inner = [w for w in safe if w[0] == " "]
        # many words are encoded as one text; each starts with the only token that starts with a space
        groups = [inner[i : i + self.together] for i in range(0, len(inner), self.together)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(["".join(group) for group in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, self.type)
            at, data = [*(np.flatnonzero(self.opens[ids]) * self.type.itemsize).tolist(), None], ids.tobytes()
            known.update((w, data[a:b]) for w, a, b in zip(group, at[:-1], at[1:], strict=True))
        first = [w for w in safe if w[0] != " "]
        known.update(zip(first, self._ids(first)))
        known.update((w, known[stem] + known[w[len(stem) :]]) for w, stem in ended.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``type``."""
        words = [[] if "\0" in t or any(token in t for token in self.added) else t.replace(" ", "\0 ").split("\0") for t in texts]
        if len(self.known) > MEMORY:
            self.known, self.before = {}, self.known
        known = self.known
        self._learn({w for text in words for w in text if w not in known})
        out: list[bytes | None] = []
        for text in words:
            try:
                out.append(b"".join(map(known.__getitem__, text)) if text else None)
            except TypeError:
                out.append(None)
        whole = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
        return out


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, which keeps what it has learnt."""
    return WordEncoder(path)


def _sequences(values: np.ndarray, length: int) -> pa.RecordBatch:
    """A batch of sequences; the last is filled up with zeros that its mask excludes."""
    rows = -(-len(values) // length)
    ids = np.zeros(rows * length, values.dtype)
    ids[: len(values)] = values
    mask = np.arange(rows * length) < len(values)
    return pa.RecordBatch.from_arrays([pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (ids, mask)], names=["ids", "mask"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, length: int = SEQUENCE) -> DataFrame:
    """Writes the ids of ``docs`` to ``folder`` and returns a row for each file: part, path, tokens and documents.

    Documents stand in ascending order of doc_id (NULL first, ties by text), each followed by
    ``end_id``; a NULL text is an empty one. ``folder`` must be storage that all executors
    share, ``tokenizer`` a path that all of them have. A file appears under its name only
    when complete, and a task that runs again replaces it with the same content.
    """
    ship_package(docs.sparkSession)
    docs = with_text(docs.select("doc_id", "text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.type).tobytes()
        part = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        name, draft = f"{root}/part-{part:05d}", f"{root}/_draft-{uuid.uuid4().hex}"
        value = pa.from_numpy_dtype(encoder.type)
        schema = pa.schema([("ids", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        index = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        held, size, start, count = [], 0, 0, 0
        block = BATCH * length * encoder.type.itemsize
        with store.open_output_stream(f"{draft}.arrow") as a, store.open_output_stream(f"{draft}.docs.arrow") as b, \
                pa.ipc.new_file(a, schema) as tokens, pa.ipc.new_file(b, index) as places:
            for piece in pieces(batches):
                ids = encoder.encode(piece.column("text").to_pylist())
                sizes = np.array([len(x) for x in ids]) // encoder.type.itemsize + 1
                places.write_batch(pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes)], schema=index))
                start, count = start + int(sizes.sum()), count + len(piece)
                for x in ids:
                    held += [x, end]
                size += int(sizes.sum()) * encoder.type.itemsize
                if size >= block:
                    data = b"".join(held)
                    full = size - size % block
                    for i in range(0, full, block):
                        tokens.write_batch(_sequences(np.frombuffer(data[i : i + block], encoder.type), length))
                    held, size = [data[full:]], size - full
            if size:
                tokens.write_batch(_sequences(np.frombuffer(b"".join(held), encoder.type), length))
        for kind in (".docs.arrow", ".arrow"):
            store.move(draft + kind, name + kind)
        yield pa.RecordBatch.from_pydict({"part": [part], "path": [name], "tokens": [start], "documents": [count]})

    return docs.mapInArrow(write, "part long, path string, tokens long, documents long")


def read_token_files(spark: SparkSession, folder: str, files: list) -> DataFrame:
    """Every document as the files hold it: doc_id, start (tokens of all documents before it), n_tokens and ids_crc32.

    ``files`` are the rows of ``write_token_files``, one for each file. The checksum is taken over
    the ids as little-endian 32-bit integers.
    """
    ship_package(spark)
    before, rows = 0, []
    for f in sorted(files, key=lambda f: f.part):
        rows.append((f.path, before))
        before += f.tokens

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        for batch in batches:
            for path, offset in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                with store.open_input_file(f"{path}.arrow") as a, store.open_input_file(f"{path}.docs.arrow") as b:
                    tokens, places = pa.ipc.open_file(a), pa.ipc.open_file(b)
                    have, first, following = np.zeros(0, np.uint32), 0, 0
                    for i in range(places.num_record_batches):
                        docs = places.get_batch(i)
                        start, size = docs.column("start").to_numpy(), docs.column("n_tokens").to_numpy()
                        parts = [have[start[0] - first :]]
                        reach = first + len(have)
                        while reach < start[-1] + size[-1]:
                            sequences = tokens.get_batch(following)
                            ids = sequences.column("ids").flatten().to_numpy()
                            mask = sequences.column("mask").flatten().to_numpy(zero_copy_only=False)
                            parts.append(ids[mask].astype("<u4"))
                            reach, following = reach + len(parts[-1]), following + 1
                        have, first = np.concatenate(parts), int(start[0])
                        sums = [zlib.crc32(have[s - first : s - first + n].tobytes()) for s, n in zip(start, size)]
                        yield pa.RecordBatch.from_arrays([docs.column("doc_id"), pa.array(start + offset), pa.array(size), pa.array(sums, pa.int64())],
                                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(rows, "path string, before long").repartition(len(rows), "path").mapInArrow(load, schema)


def sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local file; the ids are a view of the mapped file."""
    file = pa.ipc.open_file(pa.memory_map(path))
    batch = file.get_batch(number // BATCH)
    ids, mask = (batch.column(c)[number % BATCH].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def tokenized(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Writes ``docs`` as token files in the shared work folder and returns what they hold, by document."""
    spark = docs.sparkSession
    folder = work_dir(spark, "token-files")
    files = write_token_files(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    return read_token_files(spark, folder, files)


def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, size and checksum of every document in the token files of the corpus."""
    return tokenized(read(spark, root, "documents"))


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return tokenized(docs)
