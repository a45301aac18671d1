"""Corpus jobs of ``(spark, data_dir)`` over the tables documents, pages and labels."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.llm import bpe, html, merkle, mixing, packing, quality, rules, secrets, simhash, toxicity, urls
from airspark.llm.common import stored
from airspark.sources.tables import read_table

#: Weights that sources take in turn, in the order of their names.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
#: Verdicts for parts of the web: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


#: Toxicity score from which a document is called toxic.
TOXIC_SCORE = 0.7
#: Columns that name a document's site, and the part of the site it is in.
SITE_LEVELS = ["source", "lang"]


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that the held-out third of the labels had no part in."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score(docs, toxicity.train(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", toxicity.in_held_out_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, by its text and its site, and whether that suffices to keep it."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    judged = stored(quality.with_evidence(docs, model, "evidence").select("doc_id", *SITE_LEVELS, "evidence"), "evidence")
    judged = quality.with_quality(judged, SITE_LEVELS, "evidence", "quality")
    return judged.select("doc_id", *SITE_LEVELS, "quality", (F.col("quality") >= quality.THRESHOLD).alias("kept"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return rules.judge_documents(read_table(spark, data_dir, "documents")).drop("clean_text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy, with their likeness."""
    return merkle.edit_report(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids.

    ``tokenizer_dir`` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    packed = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by ``SOURCE_WEIGHTS`` takes."""
    return mixing.mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).withColumnRenamed("id", "doc_id").drop("source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all their places."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in secrets.SURE]
    return found.select("doc_id", *counts, F.sha2(secrets.spans_text(F.col("sure")), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of ``URL_RULES`` for every page."""
    rows = F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in zip(("host", "path", "verdict"), rule, strict=True))) for rule in URL_RULES))
    table = spark.range(1).select(F.inline(rows))
    return urls.judge_urls(read_table(spark, data_dir, "pages"), table)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text that they decode to.

    ``tokenizer_dir`` defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = posixpath.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], packing.DESCRIPTION)
    tokens = bpe.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary)
    back = bpe.decode(tokens.drop("text"), vocabulary)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return back.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
