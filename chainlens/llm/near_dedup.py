"""Groups of near-duplicate documents by DartMinHash signatures and banded joining."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import rolling
from chainlens.llm.batches import offsets, pieces, read, utf8, with_text, word_bounds, written
from chainlens.llm.repeats import whole_groups
from chainlens.operators.graph import link_components
from chainlens.session import ship_package, work_dir

SHINGLE = 5
SIMILARITY = 0.8
#: With 50 bands of 8 coordinates, a pair at similarity 0.8 shares no band once in 10,000 times.
BANDS = 50
ROWS = 8
#: Members of a band that one task compares with as many others.
BLOCK = 2000
#: Ids of one long each that may be broadcast.
BROADCAST_IDS = 1_000_000

_STEP = np.uint64(0x9E3779B97F4A7C15)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """DartMinHash of weighted sets given end to end: one row of ``coordinates`` dart ids for each set.

    Darts fall on every element at random ranks, the same for every set that holds
    it. A set keeps those that land within the element's weight, and of these the
    earliest at each coordinate. Ranks are thrown only as far as the set's total
    weight needs, so the work is about ``coordinates * log(coordinates)`` darts for a
    set of any size. Two sets agree in a coordinate with the probability of their
    weighted Jaccard similarity. An empty set gets zeros.
    """
    signature = np.full((len(sizes), coordinates), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    cells = np.ceil(weights).astype(np.int64)  # darts fall on unit cells of the weight axis
    part = np.repeat(np.arange(len(elements)), cells)
    level = np.arange(len(part)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed, owner = rolling.mixed(elements[part] + (level.astype(np.uint64) + np.uint64(1)) * _STEP), owner[part]
    reach = weights[part] - level
    total = np.bincount(owner, reach.clip(max=1), len(sizes))
    whole = bool((reach >= 1).all())
    limit = coordinates * (np.log(coordinates) + 2) / np.maximum(total, 1e-9)
    todo = total > 0
    while todo.any():
        rows = np.flatnonzero(todo[owner])
        rank, thrown = np.zeros(len(rows)), np.zeros(len(rows), np.uint64)
        while len(rows):
            until = limit[owner[rows]]
            ahead = until - rank
            count = np.maximum(1, ahead + 3 * np.sqrt(ahead) - 2).astype(np.int64)
            start = np.cumsum(count) - count
            if len(rows) == count.sum():
                each = slice(None)
                dart = seed[rows] ^ (thrown + np.uint64(1)) * _STEP
            else:
                each = np.repeat(np.arange(len(rows)), count)
                dart = seed[rows][each] ^ (thrown[each] + (np.arange(len(each)) - start[each]).astype(np.uint64) + np.uint64(1)) * _STEP
            dart = rolling.mixed(dart)
            when = -np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / (1 << 53))
            if isinstance(each, slice):
                when += rank
            else:
                gap = when[start]
                when = np.cumsum(when)
                when += (rank - when[start] + gap)[each]
            good = when < until[each]
            if not whole:
                place = rolling.mixed(dart + _STEP)
                good &= (place >> np.uint64(40)).astype(float) / (1 << 24) < reach[rows][each]
            good = np.flatnonzero(good)
            dart = rolling.mixed(dart[good] ^ _STEP)
            order = when[good].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
            spot = ((dart & np.uint64(0xFFFFFFFF)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64)
            base = owner[rows] * coordinates
            np.minimum.at(signature.reshape(-1), (base[good] if isinstance(each, slice) else base[each[good]]) + spot, order)
            rank, thrown = when[start + count - 1], thrown + count.astype(np.uint64)
            on = rank < until
            rows, rank, thrown = rows[on], rank[on], thrown[on]
        todo &= (signature == np.iinfo(np.uint64).max).any(1)
        limit = limit * 2
    return signature & np.uint64(0xFFFFFFFF)


def _shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words (of all its words if it has fewer), their number, and a hash of all words."""
    data, at = utf8(column)
    starts, ends, firsts = word_bounds(data, at)
    sums = rolling.prefix_sums(rolling.spans_hash(rolling.prefix_sums(rolling.BYTE_VALUES[data]), starts, ends))
    words = np.diff(firsts)
    count = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    row = np.repeat(np.arange(len(words)), count)
    begin = firsts[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    whole = rolling.spans_hash(sums, firsts[:-1], firsts[1:]) ^ rolling.mixed(words.astype(np.uint64) * _STEP)
    return rolling.spans_hash(sums, begin, np.minimum(begin + size, firsts[row + 1])), count, whole


def _counted(hashes: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each stands there, and how many distinct ones there are."""
    row = np.repeat(np.arange(len(count)), count)
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.r_[True, (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])][: len(row)]
    begin = np.flatnonzero(new)
    return hashes[begin], np.diff(np.append(begin, len(row))), np.bincount(row[begin], minlength=len(count))


def _similarity(a: Column, b: Column) -> Column:
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def _joining(similarity: float):
    """Links that join different classes of one band, from exact similarities of all its members; never more than it has members."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shingles"):
            keys, ids, classes = (table.column(c).to_numpy() for c in ("key", "doc_id", "class"))
            lists = table.column("shingles").chunk(0)
            at, flat = offsets(lists), lists.flatten().to_numpy()
            at, found = at - at[0], []
            edges = np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)]
            for a, b in zip(edges[:-1], edges[1:]):
                group, sizes = classes[a:b].copy(), np.diff(at[a : b + 1])
                names, element = np.unique(flat[at[a] : at[b]], return_inverse=True)
                starts = at[a:b] - at[a]
                for i in range(b - a - 1):
                    if (group == group[0]).all():
                        break
                    has = np.zeros(len(names), np.int32)
                    own = element[starts[i] : starts[i] + sizes[i]]
                    has[own] = 1
                    both = np.add.reduceat(has[element], starts)
                    near = np.flatnonzero((both >= similarity * (sizes + sizes[i] - both)) & (group != group[i]))
                    for j in near:
                        if group[j] != group[i]:
                            found.append((ids[a + i], ids[a + j]))
                            group[group == group[j]] = group[i]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.array(found, np.int64).reshape(-1, 2).T], names=["a", "b"])

    return join


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS, shingle: int = SHINGLE) -> DataFrame:
    """The class of every document: documents linked, directly or through others, by near-equal texts.

    Two texts are linked if the weighted Jaccard similarity of their ``shingle``-word
    runs, weighted by count, is at least ``similarity``. Candidates share a band of
    their DartMinHash signatures and are then compared exactly. Copies are folded
    first, so their number never multiplies pairs. Within a band each document is
    compared with one leader; bands whose members stay in different classes after that
    are compared whole within tasks, which return only links that join classes. Returns doc_id and class_id, the smallest doc_id of the class.
    A text of fewer words is one shingle; NULL, empty and blank texts form one class;
    rows with a NULL doc_id are classes of their own with a NULL id. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "near-duplicates")
    docs = with_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, rows=400):  # every text, however short, takes thousands of darts
            hashes, count, whole = _shingles(piece.column("text"), shingle)
            element, weight, sizes = _counted(hashes, count)
            signature = dart_signatures(element, weight, sizes, bands * rows).reshape(len(piece), bands, rows)
            keys = np.zeros((len(piece), bands), np.uint64)
            for i in range(rows):
                keys = rolling.mixed((keys ^ signature[:, :, i]) * _STEP + np.uint64(i + 1))
            keys = keys ^ np.arange(bands, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(whole.view(np.int64)),
                                              pa.ListArray.from_arrays(np.arange(len(piece) + 1, dtype=np.int32) * bands, keys.reshape(-1).view(np.int64))], names=["doc_id", "copy", "bands"])

    signed = written(docs.where("doc_id is not null").mapInArrow(sign, "doc_id long, copy long, bands array<long>"), f"{folder}/signed")
    texts = signed.groupBy("copy").agg(F.min(F.struct("doc_id", "bands")).alias("one")).select("one.*")
    in_band = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    in_band = written(in_band.join(shared, "band"), f"{folder}/bands")

    ids = in_band.select("doc_id").distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            hashes, count, _ = _shingles(piece.column("text"), shingle)
            element, weight, sizes = _counted(hashes, count)
            # a shingle that stands in a text n times is n elements
            part = np.repeat(np.arange(len(element)), weight)
            level = np.arange(len(part)) - np.repeat(np.cumsum(weight) - weight, weight)
            each = rolling.mixed(element[part] + level.astype(np.uint64) * _STEP)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.ListArray.from_arrays(np.r_[0, np.cumsum(count)].astype(np.int32), each.view(np.int64))], names=["doc_id", "shingles"])

    sets = docs.join(ids, "doc_id", "left_semi").mapInArrow(list_shingles, "doc_id long, shingles array<long>")
    sets = written(sets.dropDuplicates(["doc_id"]), f"{folder}/shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those pairs (a, b) whose texts are similar enough."""
        one, two = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
        return pairs.join(one, "a").join(two, "b").where(_similarity(F.col("a_set"), F.col("b_set")) >= similarity).select("a", "b")

    # the leader a document shares most bands with is the likeliest to be similar
    lead = in_band.groupBy("band").agg(F.min("doc_id").alias("b"))
    meets = in_band.join(lead, "band").where("doc_id != b").groupBy(F.col("doc_id").alias("a"), "b").agg(F.count("*").alias("n"))
    links = written(linked(meets.groupBy("a").agg(F.max(F.struct("n", "b")).alias("best")).select("a", "best.b")), f"{folder}/leaders")
    roots = link_components(links).withColumnsRenamed({"a": "doc_id", "b": "root"})
    member = in_band.join(roots, "doc_id", "left").select("doc_id", "band", F.coalesce("root", "doc_id").alias("class"))
    apart = member.groupBy("band").agg(F.min("class").alias("lo"), F.max("class").alias("hi"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("lo < hi")
    # a large band is cut into blocks, and every two blocks meet in a task of their own
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    rest = member.join(apart.select("band", "blocks"), "band").withColumn("block", block).select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    rest = rest.select("doc_id", "class", F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("key"))
    rest = written(rest.join(sets, "doc_id").repartition("key").sortWithinPartitions("key", "doc_id").mapInArrow(_joining(similarity), "a long, b long"), f"{folder}/members")
    links = written(links.unionByName(rest).distinct(), f"{folder}/links")
    roots = link_components(links).withColumnsRenamed({"a": "first", "b": "root"})

    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("first")).join(roots, "first", "left")
    classes = signed.select("doc_id", "copy").join(firsts, "copy").select("doc_id", F.coalesce("root", "first").alias("class_id"))
    return classes.unionByName(docs.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read(spark, root, "documents"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without near-duplicates: of each class the document with the smallest doc_id stays.

    Rows that repeat doc_id and text count once; a NULL text is an empty one. Rows without doc_id stay, and
    so do those that share an id but not a text, as their class cannot be told by the id.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    texts = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("a"), F.max(text).alias("b"))
    unclear = written(texts.where("a != b").select("doc_id"), work_dir(spark, "shared-ids"))
    named, rest = docs.where("doc_id is not null"), docs.where("doc_id is null")
    if not unclear.isEmpty():
        rest = rest.unionByName(named.join(unclear, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))
        named = named.join(unclear, "doc_id", "left_anti").select(docs.columns)
    gone = near_duplicate_classes(named).where("doc_id != class_id").select("doc_id").distinct()
    return named.dropDuplicates(["doc_id"]).join(gone, "doc_id", "left_anti").select(docs.columns).unionByName(rest)
