"""Toxicity scores of documents from a factorization machine over hashed terms."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.common import stored

#: Labelled documents that the model learns from at most, drawn by a hash of their ids.
SAMPLE_DOCUMENTS = 12_000
#: Values of a term's hash, and how many of them, the most telling, are features.
HASHES = 1 << 24
FEATURES = 1024
FACTORS = 8
EPOCHS = 30
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Model:
    """A bias, and for each feature (a term's hash) its weight and its factors."""

    bias: float
    hashes: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, features: np.ndarray) -> float:
        """Probability of the label for a document that has these features (their places)."""
        own = self.factors[features]
        pairs = 0.5 * (own.sum(axis=0) ** 2 - (own**2).sum(axis=0)).sum()
        return float(_sigmoid(self.bias + self.weights[features].sum() + pairs))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_hashes(word: str) -> list[int]:
    """Hashes of a word and of its beginnings, which stand for words of the same stem."""
    terms = [word, *(f"{word[:n]}~" for n in (4, 6) if len(word) > n)]
    return [crc32(term.encode()) % HASHES for term in terms]


def in_held_out_fold(id_column: Column) -> Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label_column: str = "toxic", id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Learns a 0/1 label from a sample of ``SAMPLE_DOCUMENTS`` labelled documents outside the held-out fold.

    Spark finds the terms whose shares in both classes differ most; only these features of the sample, at most
    ``SAMPLE_DOCUMENTS`` x ``FEATURES`` bits, reach the driver. Documents without a text or a label teach nothing; with one
    class only, every score is its smoothed share.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull() & ~in_held_out_fold(F.col(id_column)))
    known = known.groupBy(F.col(id_column).cast("bigint").alias("id")).agg(F.max(label_column).cast("int").alias("label"))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_DOCUMENTS))  # two numbers a row

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({h for w in set(_WORD.findall(text.lower())) for h in word_hashes(w)}) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["label", "hashes"])

    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("text is not null").join(sample, "id")
    terms = stored(texts.select("label", "text").mapInArrow(hashed, "label int, hashes array<int>"), "terms")
    size = terms.agg(F.count("label").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("ones")).first()
    ones, zeros = int(size["ones"]), int(size["n"] - size["ones"])
    if not ones or not zeros:
        return Model(float(np.log((ones + 1) / (zeros + 1))), np.empty(0, np.int64), np.empty(0), np.empty((0, FACTORS)))
    seen = terms.select("label", F.explode("hashes").alias("hash")).groupBy("hash").agg(F.sum("label").alias("a"), F.count("label").alias("n"))
    share = F.col("n") / (ones + zeros)
    gap = F.abs(F.col("a") / ones - (F.col("n") - F.col("a")) / zeros) / F.sqrt(share * (1 - share) + 1e-9)
    best = np.sort([r["hash"] for r in seen.where("n >= 4").orderBy(gap.desc(), "hash").limit(FEATURES).collect()]).astype(np.int64)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(np.isin(best, h)).tobytes() for h in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], names=["label", "bits"])

    # In a fixed order, so that a rerun learns the same.
    rows = sorted(map(tuple, terms.mapInArrow(features, "label int, bits binary").collect()))
    x = np.unpackbits(np.frombuffer(b"".join(bytes(b) for _, b in rows), np.uint8).reshape(len(rows), -1), axis=1)[:, : len(best)]
    return _fit(x.astype(np.float32), np.array([label for label, _ in rows], np.float32), best)


def _fit(x: np.ndarray, y: np.ndarray, hashes: np.ndarray, rate: float = 0.3, decay: float = 1e-4) -> Model:
    """Adaptive gradient descent on the logistic loss, with both classes weighing the same."""
    rng = np.random.default_rng(1)
    weights, factors, bias = np.zeros(x.shape[1], np.float32), rng.normal(0, 0.02, (x.shape[1], FACTORS)).astype(np.float32), 0.0
    steps = [np.full(weights.shape, 1e-2, np.float32), np.full(factors.shape, 1e-2, np.float32), 1e-2]
    class_weight = np.where(y == 1, (y == 0).sum() / (y == 1).sum(), 1).astype(np.float32)
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for start in range(0, len(x), 256):
            rows = order[start : start + 256]
            part, own = x[rows], x[rows] @ factors
            pairs = 0.5 * ((own**2).sum(axis=1) - part @ (factors**2).sum(axis=1))
            error = (_sigmoid(bias + part @ weights + pairs) - y[rows]) * class_weight[rows] / class_weight[rows].sum()
            slope = part.T @ error
            moves = slope + decay * weights, part.T @ (error[:, None] * own) - slope[:, None] * factors + decay * factors, error.sum()
            steps = [s + m**2 for s, m in zip(steps, moves, strict=True)]
            weights = weights - rate * moves[0] / np.sqrt(steps[0])
            factors = factors - rate / 2 * moves[1] / np.sqrt(steps[1])
            bias -= rate * moves[2] / np.sqrt(steps[2])
    return Model(float(bias), hashes, weights, factors)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every document: how likely the model's label is 1, 0 to 1.

    A null or empty text is scored like a document without any telling term; repeated rows come back as often as they occur.
    """
    places = {int(h): i for i, h in enumerate(model.hashes)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in batches:
            scores = []
            for text in batch.column(1).to_pylist():
                features: set[int] = set()
                for word in set(_WORD.findall((text or "").lower())):
                    found = known.get(word)
                    if found is None:
                        if len(known) > 500_000:
                            known.clear()
                        known[word] = found = tuple(places[h] for h in word_hashes(word) if h in places)
                    if found:
                        features.update(found)
                scores.append(model.score(np.array(sorted(features), int)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(run, "doc_id bigint, score double")
