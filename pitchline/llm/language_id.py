"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams that are common in its
training text. The filters are stored side by side: slot s holds one bit per
language, so the bitwise AND of an n-gram's slots names at once all languages
that know the n-gram. A text's language is the one that knows the largest
share of its n-grams, after taking off the hits that a Bloom filter gives by
chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.llm.text import (
    blocks,
    bounded_sample_of_each,
    code_points,
    free_name,
    held_out,
    ngram_hashes,
    read_corpus_table,
)
from pitchline.session import checkpointed

UNKNOWN = "und"
NGRAM = 4
_NOT_LETTERS = r"[^\p{L}\p{M}]+"


@dataclass
class LanguageFilters:
    """Bit-sliced filters: ``masks[slot, language // 64]`` holds the language's bit."""

    languages: list[str]
    masks: np.ndarray
    hashes: int
    false_positive: np.ndarray

    def slots(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        step = (grams >> np.uint64(32)) | np.uint64(1)
        for k in range(self.hashes):
            yield (grams + np.uint64(k) * step) % np.uint64(len(self.masks))

    def known_by(self, grams: np.ndarray) -> np.ndarray:
        """One row of language bits per n-gram."""
        found = np.full((len(grams), self.masks.shape[1]), ~np.uint64(0))
        for slot in self.slots(grams):
            found &= self.masks[slot]
        return found


def _letter_ngrams(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of the lower-cased letters of ``texts``, one blank for all else between them."""
    split = regex.compile(_NOT_LETTERS)
    for owners, parts in blocks(texts):
        plain = [f" {split.sub(' ', p.lower()).strip()} " for p in parts]
        yield ngram_hashes(*code_points(owners, plain), NGRAM)


def train_language_filters(rows: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                           max_documents: int = 20_000, min_share: float = 2e-5,
                           slots: int = 1 << 20, hashes: int = 2) -> LanguageFilters:
    """Learn the filters from rows with a language.

    About ``max_documents`` rows of every language are read (whole texts), so
    a rare language keeps all of its rows; their n-grams are counted in Spark.
    An n-gram enters a language's filter if it makes up at least ``min_share``
    of the language's n-grams, so at most 1 / min_share n-grams a language
    come to the driver. Rows without text or language are left out; without
    any row the model knows no language.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = bounded_sample_of_each(rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull()), "lang", "key", max_documents)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            names = sorted(set(langs))
            number = np.array([names.index(x) for x in langs])
            for grams, owner in _letter_ngrams(batch.column(1).to_pylist()):
                of = number[owner] if len(owner) else owner
                for i, name in enumerate(names):
                    gram, n = np.unique(grams[of == i], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(gram), pa.string()), pa.array(gram.view(np.int64)), pa.array(n)],
                        ["lang", "gram", "n"])

    counts = rows.select("lang", "text").mapInArrow(count, "lang string, gram long, n long")
    counts = checkpointed(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # One row a language.
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = (counts.join(F.broadcast(totals), "lang").where(F.col("n") >= min_share * F.col("total"))
              .groupBy("lang", "total").agg(F.collect_list("gram").alias("g")))
    found = [(r["lang"], r["g"]) for r in sorted(common.collect(), key=lambda r: (-r["total"], r["lang"]))]

    model = LanguageFilters([name for name, _ in found],
                            np.zeros((slots, max(1, -(-len(found) // 64))), np.uint64), hashes, np.zeros(len(found)))
    for i, (_, grams) in enumerate(found):
        bit, before = np.uint64(1 << i % 64), model.masks[:, i // 64]
        for slot in model.slots(np.array(grams, np.int64).view(np.uint64)):
            before[slot] |= bit
        model.false_positive[i] = np.mean((before & bit) != 0) ** hashes
    return model


def language_of(text: Column, model: LanguageFilters, spark: SparkSession) -> Column:
    """Struct (lang, score) of a text column; see :func:`identify_languages`."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = LanguageFilters(**shared.value)
        letter = regex.compile(r"\p{L}")
        for batch in batches:
            texts = batch.to_pylist()
            hits = np.zeros((len(m.languages), len(texts)))
            total = np.zeros(len(texts))
            for grams, owner in _letter_ngrams(texts):
                known = m.known_by(grams)
                total += np.bincount(owner, minlength=len(texts))
                for i in range(len(m.languages)):
                    bit = known[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
                    hits[i] += np.bincount(owner[bit == 1], minlength=len(texts))
            by_chance = m.false_positive[:, None]
            rate = np.clip(((hits + 0.5) / (total + 1) - by_chance) / (1 - by_chance), 0, 1)
            langs, scores = [], []
            for j, text in enumerate(texts):
                known = bool(m.languages) and text is not None and letter.search(text) is not None
                best = int(rate[:, j].argmax()) if known else 0
                langs.append(m.languages[best] if known else UNKNOWN)
                scores.append(float(rate[best, j]) if known else 0.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (underscores appended if taken).

    ``score`` is the share of the text's n-grams that the language knows,
    from 0 to 1; the fewer n-grams there are, the closer it stays to one
    half. A null text, a text without letters, or any text under a model that
    knows no language gets ``und`` and 0. Ties go to the language with the
    most training text. Every row is kept, repeated ones too.
    """
    found = free_name(docs, "found")
    return (docs.withColumn(found, language_of(F.col(text), model, docs.sparkSession))
            .withColumns({free_name(docs, "lang_pred"): F.col(found)["lang"],
                          free_name(docs, "score"): F.col(found)["score"]}).drop(found))


def trained_on(spark: SparkSession, folder: str) -> LanguageFilters:
    """Filters learnt from the documents under ``folder`` that are not held out."""
    docs = read_corpus_table(spark, folder, "documents")
    return train_language_filters(docs.where(~held_out("doc_id")))


def document_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    return identify_languages(docs, trained_on(spark, folder)).drop("text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, min_score: float = 0.2) -> DataFrame:
    """The documents whose text is in a known language; columns as given.

    Rejected are texts without letters and texts of which no language knows
    at least ``min_score`` of the n-grams, such as encoded data.
    """
    found = language_of(F.col("text"), trained_on(spark, folder), spark)
    return docs.where((found["lang"] != UNKNOWN) & (found["score"] >= min_score))
