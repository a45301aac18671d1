"""Document quality from a text classifier and from the record of the site that a document comes from."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import stored, unused
from airspark.llm.rules import bind
from airspark.llm.toxicity import in_held_out_fold

#: Labelled documents that the classifier learns from at most, drawn by a hash of their ids.
SAMPLE_DOCUMENTS = 20_000
#: Documents below this probability of being good are rejected.
THRESHOLD = 0.5
#: Documents that a site's or path's prior weighs as much as. The fewer it has, the nearer it stays to what is above it.
PRIOR_DOCUMENTS = 50.0
FEATURES = ("marks", "new_words", "new_lines", "length", "repeats")


def text_features(text: Column) -> Column:
    """Struct of ``FEATURES``: symbols and exclamation marks by length, shares of words and lines not seen before, and length.

    ``repeats`` is what a text of this length should not have in repeated words.
    """
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    marks = F.least(F.lit(1.0), 10 * F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]~^=\\_@!?]")) / chars)

    def distinct(items: Column) -> Column:
        return F.size(F.array_distinct(items)) / F.greatest(F.size(items), F.lit(1))

    def features(words: Column, lines: Column) -> Column:
        length = F.log1p(chars) / 10
        return F.struct(
            marks.alias("marks"), words.alias("new_words"), lines.alias("new_lines"), length.alias("length"), ((1 - words) * (1 - words)).alias("repeats")
        )

    return bind(distinct(F.split(text, " ")), lambda words: features(words, distinct(F.split(text, "\n"))))


def train(docs: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text") -> tuple[float, list[float]]:
    """Bias and weight of each feature in the log-odds that a document is good, from ``SAMPLE_DOCUMENTS`` labelled ones at most.

    Without labels of both kinds the text tells nothing, and the bias is the smoothed share of good ones.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~in_held_out_fold(F.col(id_column)))
    known = known.groupBy(F.col(id_column).cast("bigint").alias("id")).agg(F.min(label_column).cast("double").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS))  # two numbers a row
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).join(sample, "id")
    seen = stored(texts.select("label", text_features(F.col("text")).alias("f")).select("label", "f.*"), "quality-features")
    size = seen.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good")).first()
    if not 0 < size["good"] < size["n"]:
        return math.log((size["good"] + 1) / (size["n"] - size["good"] + 1)), [0.0] * len(FEATURES)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(seen)
    model = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50).fit(vectors)
    return float(model.intercept), [float(w) for w in model.coefficients]


def log_odds(share: Column) -> Column:
    share = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))
    return F.log(share / (1 - share))


def site_priors(scored: DataFrame, levels: list[str], evidence: str) -> DataFrame:
    """(levels..., prior, overall): the share of good documents to expect at each path of each site.

    ``levels`` name the columns from the site down. Each level's share is its documents' mean probability,
    drawn towards the level above as if that had ``PRIOR_DOCUMENTS`` documents there. Sums are taken in each
    task first, so a site with most of the documents is no burden.
    """
    sums = stored(scored.groupBy(*levels).agg(F.sum(evidence).alias("good"), F.count(evidence).alias("n")), "sites")
    total = sums.agg(((F.coalesce(F.sum("good"), F.lit(0.0)) + 0.5) / (F.coalesce(F.sum("n"), F.lit(0)) + 1)).alias("share")).first()["share"]
    priors, above = sums, F.lit(total)
    for depth in range(1, len(levels) + 1):
        keys, (good, n, share) = levels[:depth], (f"{x}_{depth}" for x in ("good", "n", "share"))
        level = sums.groupBy(*(F.col(k).alias(f"{k}_{depth}") for k in keys)).agg(F.sum("good").alias(good), F.sum("n").alias(n))
        match = [F.col(k).eqNullSafe(F.col(f"{k}_{depth}")) for k in keys]
        priors = priors.join(level, match).withColumn(share, (F.col(good) + PRIOR_DOCUMENTS * above) / (F.col(n) + PRIOR_DOCUMENTS))
        above = F.col(share)
    return stored(priors.select(*levels, above.alias("prior"), F.lit(total).alias("overall")), "site-priors")


def with_evidence(docs: DataFrame, model: tuple[float, list[float]], name: str, text_column: str = "text") -> DataFrame:
    """``docs`` with the log-odds, in column ``name``, that each document is good by its text alone."""
    bias, weights = model
    total = lambda f: sum((w * f[feature] for feature, w in zip(FEATURES, weights, strict=True)), F.lit(bias))
    return docs.withColumn(name, bind(text_features(F.col(text_column)), total))


def with_quality(judged: DataFrame, levels: list[str], evidence: str, name: str) -> DataFrame:
    """``judged`` with the probability, in column ``name``, that each document is good by its text and its site.

    The text's evidence, relative to the overall share of good documents, is added to the log-odds of its path's
    prior. Null levels form a group of their own. Null and empty texts are judged like any other. Priors have one row
    for each path; Spark broadcasts them only if their stored size is below its limit.
    """
    prior, overall, *keys = unused(judged, "prior", "overall", *(f"{c}_key" for c in levels))
    scored = judged.select(*levels, (1 / (1 + F.exp(-F.col(evidence)))).alias("evidence"))
    priors = site_priors(scored, levels, "evidence").toDF(*keys, prior, overall)
    match = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(levels, keys, strict=True)]
    odds = F.col(evidence) - log_odds(F.col(overall)) + log_odds(F.col(prior))
    return judged.join(priors, match).withColumn(name, 1 / (1 + F.exp(-odds))).select(*judged.columns, name)


def good_documents(docs: DataFrame, labels: DataFrame, levels: list[str], threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those whose probability of being good is below ``threshold``."""
    evidence, quality = unused(docs, "evidence", "quality")
    judged = with_quality(with_evidence(docs, train(docs, labels), evidence), levels, evidence, quality)
    return judged.where(F.col(quality) >= threshold).select(docs.columns)
