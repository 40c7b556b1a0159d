"""Toxic documents found by a linear classifier over character n-grams.

Each n-gram is weighed by its naive Bayes log-count ratio: how much more often
it occurs in toxic training documents than in others. N-grams that are equally
common in both drop out; a logistic regression then learns how far to trust
each ratio. A document's score depends on which n-grams it has, not how often.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.text import (
    blocks,
    code_points,
    free_name,
    held_out,
    labelled_sample,
    ngram_hashes,
    read_corpus_table,
)

NGRAM = 5
_SLOTS = 1 << 20
THRESHOLD = 0.5


def document_ngrams(texts: Iterable[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (number of the text, n-gram slot) pairs of whole texts in lower case, in order.

    With ``wanted``, only n-grams whose slot is set there.
    """
    found = [np.empty(0, np.int64)]
    for owners, parts in blocks(texts):
        grams, owner = ngram_hashes(*code_points(owners, [f" {p.lower()} " for p in parts]), NGRAM)
        slot = (grams % np.uint64(_SLOTS)).astype(np.int64)
        if wanted is not None:
            slot, owner = slot[wanted[slot]], owner[wanted[slot]]
        found.append(np.unique(owner * _SLOTS + slot))
    pairs = np.unique(np.concatenate(found))
    return pairs // _SLOTS, pairs % _SLOTS


@dataclass
class ToxicityModel:
    """``weights`` holds, by slot, the learnt weight times the log-count ratio."""

    bias: float
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        owner, slot = document_ngrams(texts, self.weights != 0)
        return 1 / (1 + np.exp(-self.bias - np.bincount(owner, self.weights[slot], minlength=len(texts))))


def fit(documents: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray, epochs: int = 30, batch: int = 256,
        rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Logistic regression on n-grams scaled by ``ratio``; starts from trusting every ratio a little."""
    share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-4, 1 - 1e-4)
    bias, trust = float(np.log(share / (1 - share))), np.full(len(ratio), 0.05)
    seen, seen_bias, rng = np.full(len(ratio), 1e-3), 1e-3, np.random.default_rng(5)
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            slots = np.concatenate([documents[i] for i in some])
            owner = np.repeat(np.arange(len(some)), [len(documents[i]) for i in some])
            z = bias + np.bincount(owner, trust[slots] * ratio[slots], minlength=len(some))
            error = 1 / (1 + np.exp(-z)) - toxic[some]
            used, place = np.unique(slots, return_inverse=True)
            step = np.bincount(place, error[owner] * ratio[slots], minlength=len(used)) / len(some) + decay * trust[used]
            seen[used] += step ** 2
            trust[used] -= rate * step / np.sqrt(seen[used])
            seen_bias += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(seen_bias)
    return ToxicityModel(float(bias), (trust * ratio).astype(np.float32))


def train_toxicity_model(rows: DataFrame, min_documents: int = 10, min_ratio: float = 1.0) -> ToxicityModel:
    """Fit a model on rows of (text, label), which the caller has bounded; label 1 is toxic.

    Kept are n-grams of at least ``min_documents`` documents whose log-count
    ratio is at least ``min_ratio`` either way.
    """
    spark = rows.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, slot = document_ngrams(batch.column(0).to_pylist())
            toxic = np.bincount(slot, batch.column(1).to_numpy()[owner], minlength=_SLOTS).astype(np.int64)
            every = np.bincount(slot, minlength=_SLOTS)
            at = np.flatnonzero(every)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(toxic[at]), pa.array(every[at])], ["slot", "toxic", "n"])

    rows = rows.select("text", "label")
    n_toxic, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    counts = rows.mapInArrow(count, "slot long, toxic long, n long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    ratios = counts.where(F.col("n") >= min_documents).select("slot", F.log(
        (F.col("toxic") + 1) / (n_toxic + 2) / ((F.col("n") - F.col("toxic") + 1) / (n - n_toxic + 2))).alias("ratio"))
    found = ratios.where(F.abs("ratio") >= min_ratio).toArrow()
    ratio = np.zeros(_SLOTS)
    ratio[found.column(0).to_numpy()] = found.column(1).to_numpy()
    shared = spark.sparkContext.broadcast(np.flatnonzero(ratio))

    @F.arrow_udf("array<int>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = np.zeros(_SLOTS, bool)
        wanted[shared.value] = True
        for texts in batches:
            owner, slot = document_ngrams(texts.to_pylist(), wanted)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(slot.astype(np.int32)))

    table = rows.select(features("text").alias("f"), "label").toArrow()
    return fit([f.values.to_numpy() for f in table.column(0)], table.column(1).to_numpy().astype(float), ratio)


def toxicity_score(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Probability, from 0 to 1, that a text is toxic; null and empty texts get what no n-gram gives."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = ToxicityModel(**shared.value)
        for texts in batches:
            yield pa.array(m.score(texts.to_pylist()))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on) added, underscores appended if taken."""
    score, predicted = free_name(docs, "score"), free_name(docs, "predicted")
    docs = docs.withColumn(score, toxicity_score(F.col(text), model, docs.sparkSession))
    return docs.withColumn(predicted, (F.col(score) >= threshold).cast("int"))


def document_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    model = train_toxicity_model(labelled_sample(spark, folder, "toxic"))
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", held_out("doc_id").alias("held_out"), "text")
    return score_toxicity(docs, model).drop("text")
