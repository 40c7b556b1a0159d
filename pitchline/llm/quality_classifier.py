"""Document quality scored by a factorisation machine.

A document is a sparse vector of hashed words, structure statistics and
metadata, the last two as ranges. The machine adds up a weight per feature and
the products of all feature pairs' low-rank vectors. The pairs are never
listed: their sum is half of (sum of vectors) squared minus the sum of squared
vectors, so scoring takes time in proportion to the features.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.text import free_name, held_out, labelled_sample, pieces, read_corpus_table

_WORD_SLOTS = 1 << 16
_RANGES = 24
_STATISTICS = 8
THRESHOLD = 0.3
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""


def document_features(text: str | None, size: int | None) -> np.ndarray:
    """Features of a whole text and its recorded ``size``: statistics first, then distinct hashed words.

    A missing size has a range of its own. A null text is an empty one.
    """
    chars = capitals = symbols = lines = repeats = n_words = 0
    distinct: set[bytes] = set()
    for piece in pieces(text or ""):
        b = piece.encode()
        words = b.lower().split()
        chars += sum(map(len, words))
        capitals += len(b) - len(b.translate(None, _CAPITALS))
        symbols += len(b) - len(b.translate(None, _SYMBOLS))
        lines += b.count(b"\n")
        repeats += sum(map(eq, words, words[1:]))
        n_words += len(words)
        distinct.update(words)
    per_word = 1 / max(n_words, 1)
    shares = [capitals / max(chars, 1), symbols / max(chars, 1), len(distinct) * per_word, chars * per_word / 30,
              lines * per_word, repeats * per_word, math.log2(n_words + 1) / 24, math.log2(max(size or 0, 0) + 1) / 64]
    ranges = [min(int(math.sqrt(s) * (_RANGES - 1)), _RANGES - 2) for s in shares]
    if size is None:
        ranges[-1] = _RANGES - 1
    statistics = [_WORD_SLOTS + i * _RANGES + r for i, r in enumerate(ranges)]
    return np.array(statistics + sorted({zlib.crc32(w) % _WORD_SLOTS for w in distinct}), np.int32)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def forward(self, documents: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Log-odds of every document, with the parts that training needs."""
        sizes = np.array([len(d) for d in documents])
        features = np.concatenate(documents)
        # Words share one unit of length, however many there are; each statistic has its own.
        x = np.repeat(1 / np.sqrt(np.maximum(sizes - _STATISTICS, 1)), sizes).astype(np.float32)
        x[features >= _WORD_SLOTS] = 1
        starts = np.cumsum(sizes) - sizes
        vx = self.vectors[features] * x[:, None]
        total = np.add.reduceat(vx, starts)
        pairs = (total ** 2 - np.add.reduceat(vx ** 2, starts)).sum(axis=1) / 2
        z = self.bias + np.add.reduceat(self.weights[features] * x, starts) + pairs
        return z, features, x, vx, total, sizes

    def score(self, documents: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.forward(documents)[0].astype(float)))


def fit(documents: list[np.ndarray], good: np.ndarray, rank: int = 8, epochs: int = 12, batch: int = 256,
        rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss; without examples every score is one half."""
    n = _WORD_SLOTS + _STATISTICS * _RANGES
    rng = np.random.default_rng(11)
    m = FactorisationMachine(0.0, np.zeros(n, np.float32), rng.normal(0, 0.02, (n, rank)).astype(np.float32))
    if not len(documents):
        m.vectors[:] = 0
        return m
    share = np.clip(good.mean(), 0.01, 0.99)
    m.bias = float(np.log(share / (1 - share)))
    seen_w, seen_v = np.full(n, 1e-3, np.float32), np.full((n, rank), 1e-3, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            z, features, x, vx, total, sizes = m.forward([documents[i] for i in some])
            error = (1 / (1 + np.exp(-z)) - good[some]).astype(np.float32)
            push = np.repeat(error, sizes) * x
            used, place = np.unique(features, return_inverse=True)
            step = np.bincount(place, push) / len(some) + decay * m.weights[used]
            seen_w[used] += step ** 2
            m.weights[used] -= rate * step / np.sqrt(seen_w[used])
            pull = push[:, None] * (np.repeat(total, sizes, axis=0) - vx)
            step = np.stack([np.bincount(place, p) for p in pull.T], axis=1) / len(some) + decay * m.vectors[used]
            seen_v[used] += step ** 2
            m.vectors[used] -= rate / 4 * step / np.sqrt(seen_v[used])
    return m


def train_quality_model(rows: DataFrame) -> FactorisationMachine:
    """Fit a model on rows of (text, n_chars, label), which the caller has bounded; label 1 is good."""

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array([document_features(*r) for r in zip(texts.to_pylist(), sizes.to_pylist())], pa.list_(pa.int32()))

    table = rows.select(features("text", "n_chars").alias("f"), "label").toArrow()
    found = [f.values.to_numpy() for f in table.column(0)]
    return fit(found, table.column(1).to_numpy().astype(float))


def quality_score(text: Column, size: Column, model: FactorisationMachine, spark: SparkSession) -> Column:
    """Probability, from 0 to 1, that a document is good; null and empty texts are scored too."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        m = FactorisationMachine(**shared.value)
        for texts, sizes in batches:
            for at in range(0, len(texts), 256):
                rows = zip(texts[at:at + 256].to_pylist(), sizes[at:at + 256].to_pylist())
                yield pa.array(m.score([document_features(*r) for r in rows]))

    return score(text, size)


def score_quality(docs: DataFrame, model: FactorisationMachine, text: str = "text", size: str = "n_chars",
                  threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on) added, underscores appended if taken."""
    score, predicted = free_name(docs, "score"), free_name(docs, "predicted")
    docs = docs.withColumn(score, quality_score(F.col(text), F.col(size), model, docs.sparkSession))
    return docs.withColumn(predicted, (F.col(score) >= threshold).cast("int"))


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    model = train_quality_model(labelled_sample(spark, folder, "quality"))
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", held_out("doc_id").alias("held_out"), "text", "n_chars")
    return score_quality(docs, model).drop("text", "n_chars")
