"""From raw documents to packed training sequences: quality, near-duplicates, secrets, source mix, packing.

Each stage is a function of (spark, docs, sf_dir) that works on all documents the stage before kept. ``run`` applies
them to the table ``documents`` and stores what each returns in the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from airspark.llm import mixing, packing, quality, secrets, simhash
from airspark.llm.common import stored
from airspark.llm.queries import SITE_LEVELS, SOURCE_WEIGHTS
from airspark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that their text and site show to be junk."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"), SITE_LEVELS)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks credentials in the texts; keeps every document."""
    return secrets.without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and shortens the sources' shares to their target weights."""
    return mixing.mixed_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
