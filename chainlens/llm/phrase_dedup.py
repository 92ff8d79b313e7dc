"""Removing passages that an earlier document already holds, located by Aho-Corasick automata."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import rolling
from chainlens.llm.batches import pieces, read, utf8, word_bounds
from chainlens.llm.repeats import GROUP_SLICES, Windows, covered, repeated_windows

LENGTH = 13


def located(length: int):
    """Compares slices by an automaton of the phrases that recur among them."""

    def compare(keys: np.ndarray, bodies: pa.Array, docs: np.ndarray):
        data, at = utf8(bodies)
        starts, ends, firsts = word_bounds(data, at)
        names = rolling.spans_hash(rolling.prefix_sums(rolling.BYTE_VALUES[data]), starts, ends)
        # confirm: phrases that stand in more than one slice
        hashes = rolling.windows_hash(rolling.prefix_sums(names), length)
        count = np.diff(firsts) - length + 1
        row = np.repeat(np.arange(len(keys)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + firsts[row]
        _, phrase, times = np.unique(hashes[place], return_inverse=True, return_counts=True)
        recurs = times[phrase] > 1
        order = np.lexsort((docs[row[recurs]], phrase[recurs]))
        which = phrase[recurs][order]
        earliest = order[np.r_[True, which[1:] != which[:-1]][: len(which)]]
        if not len(earliest):
            return (np.zeros(0, np.int64),) * 3
        # compile: each phrase is a sequence of word numbers and carries its smallest document
        raw = data.tobytes()
        numbers: dict[bytes, int] = {}
        words = [numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(starts.tolist(), ends.tolist())]
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for begin, doc in zip(place[recurs][earliest].tolist(), docs[row[recurs][earliest]].tolist()):
            automaton.add_word(tuple(words[begin : begin + length]), doc)
        automaton.make_automaton()
        # locate: every occurrence in every slice
        found = []
        for i in np.unique(row[recurs]).tolist():
            found += [(i, end - length + 1, doc) for end, doc in automaton.iter(tuple(words[firsts[i] : firsts[i + 1]]))]
        return tuple(np.array(found, np.int64).reshape(-1, 3).T)

    return compare


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, group_slices: int = GROUP_SLICES) -> DataFrame:
    """Documents without the words of ``length``-word phrases that a document with a smaller doc_id holds.

    Recurring passages are confirmed first, compiled into automata sharded by a hash
    that equal phrases share, and located in all text that can hold them. Words are
    separated by ASCII white space and compared unchanged; phrases are judged on the
    input. Returns doc_id, kept (words joined by one space), n_words and n_removed. A
    NULL text has no words; rows with one doc_id never remove each other's words; a NULL
    doc_id counts as the largest and stays NULL. Other input columns are ignored.
    """
    what = Windows(length=length, gram=max(1, length * 2 // 5), words=True, earlier=True)
    marked = repeated_windows(docs, what, located(length), "repeated-passages", group_slices)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, at = utf8(piece.column("text"))
            starts, ends, firsts = word_bounds(data, at)
            gone = covered(firsts, piece.column("spans"), length)
            removed = np.diff(np.r_[0, np.cumsum(gone)][firsts])
            raw, stay = data.tobytes(), ~gone
            words = [raw[a:b] for a, b in zip(starts[stay].tolist(), ends[stay].tolist())]
            left = np.r_[0, np.cumsum(stay)][firsts]
            kept = [b" ".join(words[a:b]) for a, b in zip(left[:-1], left[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(firsts)), pa.array(removed)],
                                             names=["doc_id", "kept", "n_words", "n_removed"])

    out = marked.select("doc_id", "text", "spans").mapInArrow(strip, "doc_id long, kept string, n_words long, n_removed long")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document an earlier one holds, and a digest of what is left."""
    kept = remove_repeated_passages(read(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
