"""Rates at which to repeat documents so that soft domains reach target shares of the tokens."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.batches import read, spread_sample, written
from chainlens.session import work_dir

#: Labelled documents that train the classifier, about.
SAMPLE = 20_000
#: Words are counted by this many hash values.
BUCKETS = 1 << 20
#: A word speaks for a domain if its share of documents there differs from the rest by so many standard errors.
ERRORS = 6.0
#: How near to its target each domain should come, as a share of all tokens, and how many steps may bring nothing.
TOLERANCE = 1e-4
PATIENCE = 12
#: A domain below this share of the tokens cannot be raised to a target.
LEAST_MASS = 1e-3

#: Domains that the labels define, and their shares of the tokens after mixing.
SHARES = {"good": 0.85, "poor": 0.10, "toxic": 0.05}
#: Shares when nothing may be dropped.
CLEAN_SHARES = {"good": 0.9, "poor": 0.1}


def _words() -> Column:
    """The words of ``text``; one empty word if it has none."""
    return F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")


def _bucket_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int")


def domain_model(labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, dict[str, float]]:
    """Log-likelihood ratios of telling words in each domain against all others, and the domains' priors.

    ``labelled`` has text and domain, and may have weight: how many documents of its domain
    each row stands for, the same for all of a domain. A word's share in a domain is smoothed
    towards its share in all, so that few labels tell little. The table has a row for each
    word bucket that tells any domain apart, ``BUCKETS`` at most.
    """
    known = labelled.where(F.col("domain").isin(domains))
    weight = F.max("weight") if "weight" in labelled.columns else F.lit(1.0)
    found = {r.domain: (r.n, r.weight) for r in known.groupBy("domain").agg(F.count("*").alias("n"), weight.alias("weight")).collect()}
    sizes, weights_of = ({d: found.get(d, (0, 1.0))[k] for d in domains} for k in (0, 1))
    full = {d: sizes[d] * weights_of[d] for d in domains}
    total = sum(full.values())
    seen = known.select("domain", F.explode(F.array_distinct(_words())).alias("w")).select("domain", _bucket_of(F.col("w")).alias("word"))
    counts = seen.groupBy("word").agg(F.count("*").alias("all"), *(F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)))
    everywhere = reduce(lambda a, b: a + b, (F.col(f"n{i}") * weights_of[d] for i, d in enumerate(domains)))
    share = everywhere / max(total, 1)
    tells, weights = [], []
    for i, d in enumerate(domains):
        n, rest = sizes[d], sum(sizes.values()) - sizes[d]
        inside = (F.col(f"n{i}") + share) / (n + 1)
        outside = (everywhere - F.col(f"n{i}") * weights_of[d] + share) / (total - full[d] + 1)
        error = F.sqrt(share * (1 - share) * (1 / (n + 1) + 1 / (rest + 1)) + 1e-12)
        tells.append((F.abs(inside - outside) > ERRORS * error) & (F.col("all") >= 5))
        weights.append(F.when(tells[-1], F.log(inside / outside)).otherwise(0.0))
    model = counts.where(reduce(lambda a, b: a | b, tells)).select("word", *(w.alias(f"w{i}") for i, w in enumerate(weights)))
    return model, {d: (full[d] + 1) / (total + len(domains)) for d in domains}


def domain_posteriors(docs: DataFrame, model: DataFrame, priors: Mapping[str, float]) -> DataFrame:
    """doc_id, tokens (words) and the probability of each domain, one row for each doc_id; several rows of one id count by their mean.

    The words of a document meet the model where they lie and are summed there, so that about one row for each is shuffled.
    """
    domains = list(priors)
    found = docs.where("doc_id is not null").select("doc_id", _words().alias("w"))
    # an empty text has one empty word
    words = found.select("doc_id", F.when(F.col("w")[0] != "", F.size("w")).otherwise(0).alias("tokens"), F.posexplode(F.array_distinct(F.transform("w", _bucket_of))).alias("at", "word"))
    told = words.join(F.broadcast(model), "word", "left").groupBy("doc_id").agg(
        F.count(F.when(F.col("at") == 0, 1)).alias("rows"), F.sum(F.when(F.col("at") == 0, F.col("tokens"))).alias("tokens"),
        *(F.sum(f"w{i}").alias(f"s{i}") for i in range(len(domains))))
    scores = [F.coalesce(F.col(f"s{i}"), F.lit(0.0)) / F.col("rows") + math.log(priors[d]) for i, d in enumerate(domains)]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    powers = told.select("doc_id", "tokens", *(F.exp(s - top).alias(d) for s, d in zip(scores, domains)))
    whole = reduce(lambda a, b: a + b, (F.col(d) for d in domains))
    return powers.select("doc_id", "tokens", *((F.col(d) / whole).alias(d) for d in domains))


def _total(parts: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, parts)


def _fit(table: DataFrame, domains: list[str], target: list[float], least: float) -> tuple[float, Column]:
    """The rate, as an expression over the posteriors, that brings domain totals nearest to ``target``, and the share of tokens it is off.

    Gradient steps add up and are projected together: a document's rate is 1 less the slope of
    its domains, but at least ``least``. Each step is scaled by how much the totals respond to it, and halved as
    long as it leads further away. Every step is one aggregation to a few sums. Where no rates meet the targets,
    the fit ends when ``PATIENCE`` steps in a row have brought less than a hundredth.
    """
    size, n = sum(target), len(domains)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    slope, step, best, found, waited = np.zeros(n), np.zeros(n), np.inf, F.lit(1.0), 0
    while best > TOLERANCE and waited < PATIENCE:
        free = 1 - _total([F.col(d) * float(x) for d, x in zip(domains, slope + step)])
        rate = F.greatest(F.lit(float(least)), free)
        row = table.agg(*(F.sum(F.col("tokens") * F.col(d) * rate) for d in domains),
                        *(F.sum(F.when(free >= least, F.col("tokens") * F.col(domains[i]) * F.col(domains[j])).otherwise(0.0)) for i, j in pairs)).first()
        off = np.array(row[:n], float) - target
        miss = float(np.abs(off).max() / size)
        waited = 0 if miss < 0.99 * best else waited + 1
        if miss < best:
            slope, best, found = slope + step, miss, rate
            response = np.zeros((n, n))
            for (i, j), x in zip(pairs, row[n:]):
                response[i, j] = response[j, i] = x
            step = np.linalg.lstsq(response + 1e-9 * size * np.eye(n), off, rcond=None)[0]
        else:
            step = step / 2
    return best, found


def mixing_rates(docs: DataFrame, labelled: DataFrame, shares: Mapping[str, float], least: float = 0.0, most_off: float = 1.0) -> DataFrame:
    """How often to use each document so that every domain gets its share of the tokens.

    ``labelled`` (text, domain) trains a classifier; its posteriors spread each document
    over the domains. Starting from using every document once, projected-gradient
    least squares moves the rates, never below ``least``, until expected domain totals
    match their targets: the present total split by ``shares``, or with ``least`` the first of ever larger
    totals that allows them. Only a few sums for each domain reach the driver. Where no rates meet the targets, since most
    documents seem to belong a little to each domain, the nearest found count; a domain that then is
    further from its target than ``most_off``, a share of all tokens, raises ValueError.

    Returns doc_id, tokens, a posterior for each domain, and rate. Rows with one doc_id count
    as one document; rows without doc_id are left out; texts without words get the priors and
    carry no tokens. Domains without labelled documents keep next to no mass, and a domain with less than
    ``LEAST_MASS`` of all tokens is left out of the targets. Other columns are ignored.
    """
    domains = list(shares)
    folder = work_dir(docs.sparkSession, "mixing")
    model, priors = domain_model(labelled, domains)
    table = written(domain_posteriors(docs, written(model, f"{folder}/model"), priors), f"{folder}/posteriors")
    now = {d: float(x or 0) for d, x in zip(domains, table.agg(*(F.sum(F.col("tokens") * F.col(d)) for d in domains)).first())}
    size = sum(now.values())
    held = [d for d in domains if now[d] > LEAST_MASS * size]
    if not held:
        return table.withColumn("rate", F.lit(1.0))
    wanted = {d: shares[d] / sum(shares[x] for x in held) for d in held}
    size = sum(now[d] for d in held)
    if least > 0:
        size = max([size, *(least * now[d] / wanted[d] for d in held if wanted[d] > 0)])
    # documents lean towards several domains, so that no rate below ``least`` may need a larger total
    off, rate = 2.0, F.lit(1.0)
    for growth in (1.0, 1.02, 1.1, 1.5) if least > 0 else (1.0,):
        miss, found = _fit(table, held, [growth * size * wanted[d] for d in held], least)
        if miss < off:
            off, rate = miss, found
        if off <= TOLERANCE:
            break
    if off > most_off:
        raise ValueError(f"no rates of at least {least} give the shares {dict(shares)}: {off:.1%} of the tokens are off; the documents hold {now}")
    return table.withColumn("rate", rate)


def labelled_domains(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts with the domain that their labels define and its weight, for about ``sample`` labels; rare domains keep all of theirs."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    chosen = spread_sample(labels.select("doc_id", domain.alias("domain")), "domain", sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain", "weight")


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """Posteriors and rate of every document for the default shares."""
    docs = read(spark, root, "documents")
    return mixing_rates(docs, labelled_domains(docs, read(spark, root, "labels")), SHARES)


def repeat_to_shares(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated so that good and poor text reach their shares; each stays at least once.

    The fraction of a rate decides by a hash of doc_id. Rows without doc_id stay once.
    """
    rates = mixing_rates(docs, labelled_domains(read(spark, root, "documents"), read(spark, root, "labels")), CLEAN_SHARES, least=1.0)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("rate")), F.lit(1 << 30)) / (1 << 30)
    times = rates.select(F.col("doc_id").alias("id"), F.floor(F.col("rate") + chance).cast("int").alias("times"))
    many = docs.select(F.struct("*").alias("row")).join(times, F.col("row.doc_id") == F.col("id"), "left")
    copies = F.sequence(F.lit(1), F.greatest(F.coalesce("times", F.lit(1)), F.lit(1)))
    return many.select("row", F.explode(copies)).select("row.*")
