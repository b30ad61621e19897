"""Judge documents by their text together with the record of the site that they come from.

A logistic model of simple text measures gives each document its own evidence.
Sites differ in how much of their content is good, so each level of a site (host,
then section) gets a posterior share of good documents: the labelled documents
and the model's probabilities for the others are summed per site, and sites with
few documents are shrunk toward the level above, the hosts toward the whole
corpus. How strongly is estimated from the data: the less the sites of a level
differ beyond chance, the more they share (empirical Bayes by moments). The
final probability is the document's evidence with its section's share as prior.

All counts are grouped sums over all documents, combined before they are
shuffled, so a host with a third of the corpus is no special case. Only the
model is fitted on a sample.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanpulse.config import ensure_checkpoint_dir
from loanpulse.llm.quality_rules import STOP_WORDS

#: Labelled documents that the text model is fitted on, about so many at most.
SAMPLE = 20_000
#: Probability from which a document counts as good.
LEAST_PROBABILITY = 0.5
#: Documents' worth of evidence that the level above counts for, at least and at most.
WEIGHT_RANGE = (1.0, 1000.0)

MEASURES = ("log_words", "word_length", "symbols", "capitals", "distinct_words", "stop_words")


def _measured(documents: DataFrame) -> DataFrame:
    """Add the model's measures from ``text``; a text without words has zeros."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.withColumn("_words", F.filter(F.split(text, r"[ \t\n\x0B\f\r]+"), lambda w: w != ""))
    n = F.greatest(F.size("_words"), F.lit(1))
    return rows.withColumns(
        {
            "log_words": F.log1p(F.size("_words")),
            "word_length": F.least(F.length(text) / n, F.lit(50.0)),
            "symbols": F.least(F.length(F.regexp_replace(text, r"[^#*$%&|<>{}\[\]=!]+", "")) / n, F.lit(5.0)),
            "capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")) / F.greatest(F.length(text), F.lit(1)),
            "distinct_words": F.size(F.array_distinct("_words")) / F.pow(n, 0.75),
            "stop_words": F.size(F.array_intersect("_words", F.array(*map(F.lit, STOP_WORDS)))) / F.log1p(n),
        }
    ).drop("_words", "text")


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(sites: DataFrame, keys: list[str], above: str, name: str) -> DataFrame:
    """Add the posterior share ``name`` of each site, given its sums and the share of the level above it.

    The weight of the level above is worked out by moments: the variance of the
    sites' shares beyond what chance explains.
    """
    share, n = F.col("good") / F.col("n"), F.col("n")
    spread = F.sum(n * F.pow(share - F.col(above), 2) - F.col(above) * (1 - F.col(above)))
    row = sites.agg(spread.alias("spread"), F.sum(n).alias("n"), F.count(F.lit(1)).alias("sites"), F.sum(n * F.col(above) * (1 - F.col(above))).alias("within")).first()
    excess = (row["spread"] or 0.0) / max(1.0, (row["n"] or 0.0) - (row["sites"] or 0))
    within = (row["within"] or 0.0) / max(1.0, row["n"] or 0.0)
    low, high = WEIGHT_RANGE
    weight = high if excess <= 0 else min(high, max(low, within / excess - 1))
    return sites.withColumn(name, (F.col("good") + weight * F.col(above)) / (n + weight)).select(*keys, name)


def classify_quality(documents: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """``(doc_id, evidence, host_share, section_share, probability, kept)`` per row of ``documents``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); null labels
    are ignored. ``host`` and ``section`` name the columns that hold the two site
    levels; nulls are a site of their own. With labels of one kind only, the
    evidence is 0 and the labels' share decides. An empty table gives an empty
    result.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    given = documents.select("doc_id", F.coalesce(F.col(f"`{host}`").cast("string"), F.lit("")).alias("_host"), F.coalesce(F.col(f"`{section}`").cast("string"), F.lit("")).alias("_section"), "text")
    rows = _measured(given).join(known, "doc_id", "left")
    vectors = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    rows = rows.checkpoint()

    labelled = rows.where("label IS NOT NULL")
    n_labelled, n_good = labelled.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    average = min(0.999, max(0.001, (n_good + 1) / (n_labelled + 2)))
    evidence = F.lit(0.0)
    if 0 < n_good < n_labelled:
        sample = vectors.transform(labelled.sample(min(1.0, SAMPLE / n_labelled), seed=5)).select("features", "label")
        model = LogisticRegression(maxIter=50, regParam=1e-3).fit(sample)
        terms = [F.col(m) * float(w) for m, w in zip(MEASURES, model.coefficients, strict=True)]
        evidence = sum(terms, F.lit(float(model.intercept))) - _log_odds(F.lit(average))
    scored = rows.select("doc_id", "_host", "_section", "label", F.greatest(F.least(evidence, F.lit(30.0)), F.lit(-30.0)).alias("evidence"))

    guess = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.lit(average)))))
    sums = scored.groupBy("_host", "_section").agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.coalesce("label", guess)).alias("good")).checkpoint()
    hosts = sums.groupBy("_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = sums.agg(F.sum("good") / F.sum("n")).first()[0] or average
    hosts = _shrunk(hosts.withColumn("_all", F.lit(min(0.999, max(0.001, overall)))), ["_host"], "_all", "host_share")
    sections = _shrunk(sums.join(hosts, "_host"), ["_host", "_section", "host_share"], "host_share", "section_share")

    prior = F.least(F.greatest(F.col("section_share"), F.lit(0.001)), F.lit(0.999))
    judged = scored.join(sections, ["_host", "_section"]).withColumn("probability", 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(prior)))))
    return judged.select("doc_id", "evidence", "host_share", "section_share", "probability", (F.col("probability") >= LEAST_PROBABILITY).alias("kept"))
