"""Toxicity by multiple-instance learning: labels of documents teach a model that scores sentences."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import rolling
from chainlens.llm.batches import pieces, read, utf8, with_text, written
from chainlens.session import ship_package, work_dir

#: Labelled documents the model is fitted on, at most.
SAMPLE = 8_000
#: Words that carry a weight, at most: those whose document share differs most between the labels,
#: by this many standard errors at least, and that stand in this many documents.
VOCABULARY = 4096
ERRORS = 5.0
SUPPORT = 5
ROUNDS = 400
THRESHOLD = 0.7

# byte classes: letters (all bytes beyond ASCII count as letters) in lower case, and ends of sentences
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True
_END = np.zeros(256, bool)
_END[[10, 33, 46, 63]] = True


def _distinct(groups: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where each word stands first within its group."""
    return np.unique(rolling.mixed(groups.astype(np.uint64) + np.uint64(1)) ^ words, return_index=True)[1]


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds that a sentence is toxic: ``bias`` plus the weight of each distinct known word, by sorted word hash."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, words: np.ndarray, sentences: np.ndarray, count: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == words)
        known = known[_distinct(sentences[known], words[known])]
        return self.bias + np.bincount(sentences[known], self.weights[at[known]], count)


def sentence_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, the sentence of each, and the document and first byte of each sentence.

    A sentence ends at a line end, full stop, question or exclamation mark; every text has one at least.
    """
    data, at = utf8(column)
    folded = _FOLD[data]
    letter = _LETTER[folded]
    cut = at[:-1][at[:-1] < len(data)]
    first, last = letter.copy(), letter.copy()
    first[1:] &= ~letter[:-1]
    last[:-1] &= ~letter[1:]
    first[cut] = letter[cut]
    last[cut[cut > 0] - 1] = letter[cut[cut > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    begins = np.unique(np.r_[at[:-1], np.flatnonzero(_END[data]) + 1])
    # empty texts begin where the next one does and get a sentence of their own
    docs = np.searchsorted(at, begins[begins < len(data)], side="right") - 1
    begins = begins[begins < len(data)]
    empty = np.flatnonzero(np.diff(at) == 0)
    sentence = np.searchsorted(begins, starts, side="right") - 1
    docs, begins = np.r_[docs, empty], np.r_[begins, at[empty]]
    return rolling.spans_hash(rolling.prefix_sums(rolling.BYTE_VALUES[folded]), starts, ends), sentence, docs, begins


def _fit(labels: np.ndarray, owner: np.ndarray, words: np.ndarray, sentences: np.ndarray, docs: np.ndarray) -> SentenceModel:
    """Weights by which the noisy-or of a document's sentences best explains its label (Adam on the whole sample)."""
    n, positive = len(labels), labels.sum()
    once = _distinct(owner, words)
    names, inverse = np.unique(words[once], return_inverse=True)
    toxic = labels[owner[once]]
    yes = np.bincount(inverse, toxic, len(names))
    no = np.bincount(inverse, 1 - toxic, len(names))
    share = (yes + no) / max(n, 1)
    spread = np.sqrt(share * (1 - share) * (1 / max(positive, 1) + 1 / max(n - positive, 1))) + 1e-9
    z = np.abs(yes / max(positive, 1) - no / max(n - positive, 1)) / spread
    z[yes + no < SUPPORT] = 0
    chosen = np.sort(np.argsort(-z, kind="stable")[: min(VOCABULARY, int((z > ERRORS).sum()))])
    names = names[chosen] if len(chosen) else np.zeros(1, np.uint64)
    at = np.minimum(np.searchsorted(names, words), len(names) - 1)
    known = names[at] == words
    # sentences without a known word all score the bias: only their number matters
    some, sentence = np.unique(sentences[known], return_inverse=True)
    feature, active = at[known], docs[some]
    plain = np.bincount(docs, minlength=n) - np.bincount(active, minlength=n)
    weights = np.zeros(len(names) + 1)
    weights[-1] = -5.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, ROUNDS + 1):
        bias = weights[-1]
        score = bias + np.bincount(sentence, weights[feature], len(active))
        # minus the log-probability that no sentence is toxic
        clean = np.bincount(active, np.logaddexp(0, score), n) + plain * np.logaddexp(0, bias)
        pull = np.where(labels > 0, -1 / np.expm1(np.maximum(clean, 1e-6)), 1.0) / max(n, 1)
        slope = pull[active] / (1 + np.exp(-score))
        gradient = np.r_[np.bincount(feature, slope[sentence], len(names)), slope.sum() + pull @ plain / (1 + np.exp(-bias))]
        gradient[:-1] += 1e-6 * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(names, weights[:-1], float(weights[-1]))


def fit_sentence_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    """The sentence model for ``docs`` (doc_id, text) and ``labels`` (doc_id, label), from at most ``sample`` labels chosen by a hash of doc_id."""
    ship_package(docs.sparkSession)
    chosen = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    rows = with_text(docs.select("doc_id", "text")).join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label"))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words, sentence, docs, _ = sentence_words(piece.column("text"))
            # a word counts once in a sentence
            once = _distinct(sentence, words)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (
                piece.column("label").to_numpy().astype(np.int32), docs.astype(np.int32), sentence[once].astype(np.int32), words[once])], names=["labels", "docs", "sentences", "words"])

    labels, owner, words, sentences, docs, n, m = [], [], [], [], [], 0, 0
    # written first by all tasks at once; what is left to read one by one is small
    prepared = written(rows.mapInArrow(prepare, "labels binary, docs binary, sentences binary, words binary"), work_dir(rows.sparkSession, "toxicity-sample"))
    for row in prepared.coalesce(4).toLocalIterator():
        label, doc, sentence = (np.frombuffer(row[c], np.int32) for c in ("labels", "docs", "sentences"))
        labels.append(label)
        docs.append(doc + n)
        owner.append(doc[sentence] + n)
        sentences.append(sentence + m)
        words.append(np.frombuffer(row["words"], np.uint64))
        n, m = n + len(label), m + len(doc)
    join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
    return _fit(join(labels, np.int32), join(owner, np.int32), join(words, np.uint64), join(sentences, np.int32), join(docs, np.int32))


#: Columns that scoring adds.
MADE = ("score", "worst_sentence", "worst_score")


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """``docs`` with score, the probability that any sentence is toxic, and the sentence most likely to be, with its own score.

    NULL and empty texts are one empty sentence. All input columns stay, except
    that ``score``, ``worst_sentence`` and ``worst_score`` are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop(*MADE)
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in docs.schema)}, score double, worst_sentence string, worst_score double"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces((b.set_column(b.schema.get_field_index("text"), "text", b.column("text").fill_null("")) if b.column("text").null_count else b for b in batches)):
            data, at = utf8(piece.column("text"))
            words, sentence, owner, begins = sentence_words(piece.column("text"))
            odds = shared.value.sentence_scores(words, sentence, len(owner))
            total = -np.expm1(-np.bincount(owner, np.logaddexp(0, odds), len(piece)))
            order = np.lexsort((begins, -odds, owner))
            worst = order[np.r_[True, np.diff(owner[order]) != 0][: len(order)]]
            ends = np.r_[np.sort(begins), len(data)]
            stop = np.minimum(ends[np.searchsorted(ends[:-1], begins[worst], side="right")], at[owner[worst] + 1])
            raw = data.tobytes()
            text = [raw[a:b].decode("utf-8", "replace").strip() for a, b in zip(begins[worst], stop)]
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(total), pa.array(text, pa.string()), pa.array(1 / (1 + np.exp(-odds[worst])))],
                                             names=[*piece.schema.names, *MADE])

    return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def trained_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SentenceModel:
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    return fit_sentence_model(docs, known, sample)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict for every document, and the sentence that weighs most."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, trained_model(docs, read(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "worst_sentence", "worst_score")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents scored below the threshold, with all their columns as they are.

    A NULL text becomes an empty one; repeated rows are scored alike.
    """
    model = trained_model(read(spark, root, "documents"), read(spark, root, "labels"))
    own = {c: f"_{c}_in" for c in docs.columns if c in MADE}
    scored = score_toxicity(docs.withColumnsRenamed(own), model).where(F.col("score") < THRESHOLD)
    return scored.drop(*MADE).withColumnsRenamed({b: a for a, b in own.items()}).select(docs.columns)
