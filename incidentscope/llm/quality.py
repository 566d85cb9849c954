"""Document quality by hierarchical empirical Bayes.

The evidence of a text (how many capitals and symbols it has, how often it repeats its words)
gives a likelihood ratio of good to bad. The prior comes from where the document was found:
each path is shrunk toward its host and each host toward the whole corpus, by strengths that
are estimated from how much sites really differ. A site with few labelled documents therefore
says little, and an unknown one counts as average.

All counts are grouped aggregations over every labelled document. What reaches the driver is
a fixed number of evidence bins and the moments of the sites.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentscope.session import stored

SHARES = 10
LENGTHS = 24
SMOOTHING = 1.0
BROADCAST_SITES = 200_000


def site_columns(source: Column) -> tuple[Column, Column]:
    """Host and first path segment of a source such as ``https://host/path/page`` or ``host``."""
    bare = F.regexp_replace(F.coalesce(source, F.lit("")), r"^[A-Za-z]+://", "")
    return F.substring_index(bare, "/", 1), F.coalesce(F.try_element_at(F.split(bare, "/"), F.lit(2)), F.lit(""))


def _share_bin(part: Column, whole: Column) -> Column:
    return F.least(F.lit(SHARES - 1), F.floor(SHARES * part / F.greatest(whole, F.lit(1)))).cast("int")


def evidence_bins(text: Column) -> dict[str, tuple[Column, int]]:
    """The bins of a text's evidence, each with how many bins there are.

    Repetition depends on length, so it is binned together with the number of words.
    """
    text = F.coalesce(text, F.lit(""))
    n_chars = F.length(text)
    words = F.split(text, r"\s+")
    length = F.least(F.lit(LENGTHS - 1), F.floor(F.log2(F.size(words)))).cast("int")
    distinct = _share_bin(F.size(F.array_distinct(words)), F.size(words))
    return {
        "capitals": (_share_bin(F.regexp_count(text, F.lit(r"\p{Lu}")), n_chars), SHARES),
        "symbols": (_share_bin(4 * F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]")), n_chars), SHARES),
        "repetition": (length * SHARES + distinct, LENGTHS * SHARES),
    }


@dataclass(frozen=True)
class QualityModel:
    """Log likelihood ratios by evidence bin, the corpus prior, and the sites' posteriors."""

    ratios: dict[str, list[float]]
    prior: float
    sites: DataFrame
    n_sites: int


def _shrinkage(groups: DataFrame, toward: Column) -> float:
    """How many documents the parent's rate is worth: method of moments for beta-binomial groups."""
    rate = F.col("k") / F.col("n")
    m = groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (rate - toward) ** 2).alias("spread"),
        F.sum(F.col("n") * toward * (1 - toward)).alias("noise"),
    ).first()
    if not m.n or m.n * m.n == m.squares:
        return 1.0
    noise = m.noise / m.n
    between = (m.spread - (m.groups - 1) * noise) / (m.n - m.squares / m.n)
    return float(m.n) if between <= 0 else max(1.0, noise / between - 1)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) on ``docs`` (``doc_id``, ``text``, ``source``).

    Labels that are null or belong to no document are ignored. Without labels every document
    has a probability of one half.
    """
    host, path = site_columns(F.col("source"))
    bins = evidence_bins(F.col("text"))
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    labelled = (
        docs.select("doc_id", host.alias("host"), path.alias("path"), *(b.alias(name) for name, (b, _) in bins.items()))
        .join(known, "doc_id")
        .groupBy("host", "path", *bins)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("quality").alias("k"))
    )
    labelled = stored(labelled, "labelled")
    stacked = F.explode(F.array(*(F.struct(F.lit(name).alias("name"), F.col(name).alias("bin")) for name in bins)))
    counted = (
        labelled.select(stacked.alias("e"), "n", "k").groupBy("e.name", "e.bin").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    ).collect()
    total, good = (sum(r[c] for r in counted if r["name"] == "capitals") for c in ("n", "k"))
    prior = (good + 0.5) / (total + 1)
    ratios = {}
    for name, (_, size) in bins.items():
        ratios[name] = [0.0] * size
        for r in (r for r in counted if r["name"] == name):
            share = r.n / total
            ratios[name][r.bin] = math.log((r.k + SMOOTHING * share) / (good + SMOOTHING)) - math.log(
                (r.n - r.k + SMOOTHING * share) / (total - good + SMOOTHING)
            )
    paths = labelled.groupBy("host", "path").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    m = _shrinkage(hosts, F.lit(prior))
    hosts = hosts.select("host", ((F.col("k") + m * prior) / (F.col("n") + m)).alias("host_rate"))
    paths = paths.join(hosts, "host")
    m = _shrinkage(paths, F.col("host_rate"))
    sites = paths.select("host", "path", ((F.col("k") + m * F.col("host_rate")) / (F.col("n") + m)).alias("rate"))
    sites = sites.withColumnRenamed("rate", "path_rate").join(hosts, "host")
    return QualityModel(ratios, prior, sites, sites.count())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a document is good.

    A text without any letter, digit or symbol (null, empty or white space) has nothing to
    train on and scores 0. An input column named ``quality_score`` is replaced.
    """
    host, path = site_columns(F.col("source"))
    sites = F.broadcast(model.sites) if model.n_sites <= BROADCAST_SITES else model.sites
    by_path = sites.select("host", "path", "path_rate")
    by_host = sites.groupBy("host").agg(F.first("host_rate").alias("host_rate"))
    by_host = F.broadcast(by_host) if model.n_sites <= BROADCAST_SITES else by_host
    ratio = sum(
        (F.element_at(F.array(*map(F.lit, model.ratios[name])), b + 1) for name, (b, _) in evidence_bins(F.col("text")).items()),
        F.lit(0.0),
    )
    filled = F.coalesce("text", F.lit("")).rlike(r"\S")
    rate = F.coalesce("path_rate", "host_rate", F.lit(model.prior))
    score = F.when(F.col("filled"), 1 / (1 + F.exp(-(F.col("ratio") + F.log(rate / (1 - rate)))))).otherwise(0.0)
    # The document's own columns stay in one struct, so that none can clash with the model's.
    return (
        docs.drop("quality_score")
        .select(F.struct("*").alias("doc"), host.alias("host"), path.alias("path"), ratio.alias("ratio"), filled.alias("filled"))
        .join(by_path, ["host", "path"], "left")
        .join(by_host, "host", "left")
        .select("doc.*", score.alias("quality_score"))
    )
