"""The stages from raw documents to token files, over a small corpus made up for this test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainlens.llm import decontamination, mixing, near_dedup, personal_data, toxicity
from chainlens.llm.language import visible_text

PICK = random.Random(11)
GOOD = [f"clear{i}" for i in range(60)]
POOR = [f"junk{i}" for i in range(60)]
VILE = [f"vile{i}" for i in range(20)]
COMMON = [f"word{i}" for i in range(300)]
LEAK = " ".join(f"secret{i}" for i in range(40))


def text(own: list[str], words: int = 60) -> str:
    return ". ".join(" ".join(PICK.choice(own if PICK.random() < 0.4 else COMMON) for _ in range(10)) for _ in range(words // 10)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """300 good, 200 poor and 100 toxic documents; then a near copy of 0, one with a benchmark item, an empty and a NULL text."""
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = [text(GOOD) for _ in range(300)] + [text(POOR) for _ in range(200)] + [text(VILE) for _ in range(100)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(700, texts[0] + " more"), (701, f"{text(GOOD)} {LEAK} {text(GOOD)}"), (702, ""), (703, None)]
    docs = spark.createDataFrame([(i, t, "en", "made", len(t or ""), 7.5, "kept", "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double, _copy string, _times string").repartition(5)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < 300), int(i >= 500)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, LEAK), (2, "not in any document at all but long enough to be looked for")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, spark.read.parquet(f"{root}/documents.parquet")


def ids(df) -> set:
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_toxic_documents_go_and_columns_stay(spark, corpus):
    root, docs = corpus
    kept = toxicity.drop_toxic(spark, docs, root)
    assert ids(kept) == ids(docs) - set(range(500, 600))
    assert kept.columns == docs.columns and {tuple(r) for r in kept.select("score", "_copy").distinct().collect()} == {(7.5, "kept")}
    assert kept.where("doc_id = 703").first().text == ""


def test_one_of_each_class_stays(spark, corpus):
    root, docs = corpus
    again = docs.where("doc_id = 5").unionByName(docs.where("doc_id = 6").withColumn("text", F.lit("another text under a known id, not a copy of it")))
    kept = near_dedup.keep_one_of_each(spark, docs.unionByName(again).unionByName(docs.where("doc_id = 7").withColumn("doc_id", F.lit(None).cast("long"))), root)
    assert kept.columns == docs.columns
    count = {r.doc_id: r["count"] for r in kept.groupBy("doc_id").count().collect()}
    assert 700 not in count and count[0] == count[5] == 1 and count[6] == 2 and count[None] == 1
    assert 703 not in count and 702 in count  # a NULL text is a copy of the empty one
    assert set(count) - {None} == ids(docs) - {700, 703}


def test_documents_with_benchmark_items_go(spark, corpus):
    root, docs = corpus
    kept = decontamination.drop_leaks(spark, docs, root)
    assert ids(kept) == ids(docs) - {701} and kept.columns == docs.columns


def test_mixing_repeats_documents_up_to_their_share(spark, corpus):
    root, docs = corpus
    clean = docs.where("doc_id < 500 or doc_id > 600").where("doc_id >= 200")  # poor text prevails
    mixed = mixing.repeat_to_shares(spark, clean, root)
    assert mixed.columns == docs.columns and ids(mixed) == ids(clean)
    good, poor = (mixed.where(c).count() for c in ("doc_id < 300", "doc_id between 300 and 499"))
    assert good / (good + poor) == pytest.approx(0.9, abs=0.03)


def test_soft_domains_reach_their_targets_or_raise(spark, corpus):
    root, docs = corpus
    labelled = mixing.labelled_domains(docs, spark.read.parquet(f"{root}/labels.parquet"))
    shares = {"good": 0.2, "poor": 0.5, "toxic": 0.3}
    rates = mixing.mixing_rates(docs, labelled, shares).toPandas()
    used = rates.tokens * rates.rate
    for domain, share in shares.items():
        assert (used * rates[domain]).sum() / used.sum() == pytest.approx(share, abs=1e-3)
    # every document speaks for both domains alike, so no rates can tell them apart
    same = labelled.where("domain != 'toxic'").withColumn("text", F.lit("word1 word2"))
    with pytest.raises(ValueError):
        mixing.mixing_rates(docs, same, {"good": 0.9, "poor": 0.1}, most_off=0.01)


def test_whole_pipeline(spark, corpus):
    root, docs = corpus
    rows = corpus_pipeline.run(spark, root).orderBy("start").collect()
    assert {r.doc_id for r in rows} == ids(docs) - set(range(500, 600)) - {700, 701, 703}
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]


def test_long_runs_take_no_longer():
    assert personal_data.fixed_spans("7" * 1_000_000) == []
    assert personal_data.fixed_spans("a" * 300_000 + "@@ b@c.de_f@g.hi") == [(0, 300_003, 300_009), (0, 300_009, 300_016)]
    assert visible_text("a<!--b-->c<script>d</SCRIPT >e" + "<!--" * 500_000)[:6] == "a c e<"
