"""Phrases that occur far more often than their parts would suggest, per language.

Phrases are counted level by level, by one pass over the texts for each length.
Inside a block of texts the words get ids by their frequency, so that the ids of
common neighbours are small: pairs of ids are dealt to square tiles, crowded
tiles are counted by direct addressing, and the pairs of all others are sorted.
Pairs that are frequent in the whole corpus are then ranked in the same way and
paired with the word after them, which gives phrases of three words, and so on.
Spark adds up the blocks' counts.

A phrase can only be frequent if all its parts are. Frequent phrases are known
to the next pass by a table of bits of fixed size, so what is sent to the tasks
does not grow with the corpus; a full table lets more phrases through, which
costs time and changes no count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm.text import read_corpus_table
from pitchline.session import checkpointed

MAX_WORDS = 3
MIN_COUNT = 10
TOP = 2000
_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_TOKEN = re.compile(rb"[^ \t\n]+|\n")
_WORDS_AT_ONCE = 1 << 19
_TILE = 256
_BITS = 1 << 27
_UNKNOWN = "und"


def count_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids: the number of each given pair, both ids of every distinct one, and its count."""
    width = int(b.max(initial=0)) + 1
    tile = a // _TILE * (width // _TILE + 1) + b // _TILE
    which, found, n_found = np.empty(len(a), np.int64), [], 0
    crowded = np.flatnonzero(np.bincount(tile) >= _TILE * _TILE // 4)
    for t in crowded:
        at = np.flatnonzero(tile == t)
        first = t // (width // _TILE + 1) * _TILE, t % (width // _TILE + 1) * _TILE
        cell = (a[at] - first[0]) * _TILE + b[at] - first[1]
        n = np.bincount(cell, minlength=_TILE * _TILE)
        used = np.flatnonzero(n)
        which[at] = (np.cumsum(n > 0) - 1)[cell] + n_found
        found.append((used // _TILE + first[0], used % _TILE + first[1], n[used]))
        n_found += len(used)
    at = np.flatnonzero(~np.isin(tile, crowded))
    used, inverse, n = np.unique(a[at] * width + b[at], return_inverse=True, return_counts=True)
    which[at] = inverse + n_found
    found.append((used // width, used % width, n))
    return which, *(np.concatenate(x) for x in zip(*found))


def _maybe_frequent(phrases: pa.Array, lang: str, bits: np.ndarray) -> np.ndarray:
    """Whether the bit of each phrase is set."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    slot = np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in phrases.to_pylist()), np.uint64, len(phrases))
    slot &= np.uint64(_BITS - 1)
    return bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1


def phrases_of(tokens: list[bytes], size: int, lang: str, frequent: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``size`` words in a run of tokens, where a newline ends a piece of text, and their counts.

    ``frequent`` has the tables of frequent phrases of 1, 2, ... words; a
    phrase with a part that is in none of them is left out.
    """
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    phrases, at = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    n = np.bincount(at, minlength=len(phrases))
    usable = np.array(pc.not_equal(phrases, b"\n"))
    for length in range(1, size):
        usable &= _maybe_frequent(phrases, lang, frequent[length - 1])
        ranked = np.flatnonzero(usable)
        ranked = ranked[np.argsort(-n[ranked], kind="stable")]
        rank = np.full(len(phrases) + 1, -1)
        rank[ranked] = np.arange(len(ranked))
        phrases, at = phrases.take(pa.array(ranked)), rank[at]
        if length == 1:
            words, word_at = phrases, at
        both = np.flatnonzero((at[:-1] >= 0) & (at[1:] >= 0))
        which, a, b, n = count_pairs(at[both], word_at[both + length])
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(a)), words.take(pa.array(b)), b" ")
        at = np.full(max(0, len(at) - 1), -1)
        at[both] = which
        usable = np.ones(len(phrases), bool)
    return phrases.filter(pa.array(usable)), n[usable]


def _count(docs: DataFrame, size: int, tables: list[bytes]) -> DataFrame:
    """(lang, phrase, n) of all phrases of ``size`` words whose parts may all be frequent."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = [np.frombuffer(t, np.uint8) for t in shared.value]
        waiting: dict[str, list[bytes]] = {}
        held = 0

        def counts() -> Iterator[pa.RecordBatch]:
            for lang, tokens in waiting.items():
                phrases, n = phrases_of(tokens, size, lang, frequent)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases.cast(pa.string()),
                                                  pa.array(n, pa.int64())], ["lang", "phrase", "n"])
                # Phrases that start in the last words go on in the next block.
                waiting[lang] = tokens[len(tokens) - size + 1:]

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = waiting.setdefault(lang, [])
                found = (m[0] for m in _TOKEN.finditer(text.encode().lower().translate(_ENDS)))
                while some := list(islice(found, _WORDS_AT_ONCE - held)):
                    tokens += some
                    held += len(some)
                    if held == _WORDS_AT_ONCE:
                        yield from counts()
                        tokens, held = waiting[lang], 0
                tokens.append(b"\n")
        yield from counts()

    counted = docs.mapInArrow(scan, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bit_table(phrases: DataFrame) -> bytes:
    """A table of ``_BITS`` bits in which those of the given phrases are set."""
    value = F.pmod(F.xxhash64("lang", "phrase"), F.lit(_BITS)) + 1
    parts = (phrases.groupBy(F.bitmap_bucket_number(value).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits")).collect())
    table = bytearray(_BITS // 8)
    for r in parts:
        table[(r["part"] - 1) * len(r["bits"]):r["part"] * len(r["bits"])] = r["bits"]
    return bytes(table)


def _inner_phrases(words: Column) -> Column:
    """All shorter phrases of at least two words inside a phrase of three or more."""
    length = F.size(words)
    return F.flatten(F.transform(F.sequence(F.lit(2), length - 1), lambda n: F.transform(
        F.sequence(F.lit(1), length - n + 1), lambda start: F.array_join(F.slice(words, start, n), " "))))


def find_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", max_words: int = MAX_WORDS,
                      min_count: int = MIN_COUNT, top: int = TOP, covered_percent: int = 50) -> DataFrame:
    """The strongest phrases of every language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has 2 to ``max_words`` words of one piece of text; pieces end at
    line ends and at ``.,;:!?``. Only A-Z are lower-cased. ``a`` counts the phrase, ``l`` and ``r`` the two
    parts of its weakest cut, and ``n`` all words of the language; ``score``
    is a million times a * a / (l * r), rounded down. Phrases that occur fewer
    than ``min_count`` times do not count, and neither do those that lie
    inside a longer one with at least ``covered_percent`` of their
    occurrences. Of equal scores the more frequent phrase is first, then the
    first in byte order.

    Texts without a language count as "und"; null and empty texts have no
    words; repeated rows count each time. Without phrases there are no rows.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(_UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    rows = rows.where(F.col("text").isNotNull())
    levels, tables = [], []
    for size in range(1, max_words + 1):
        counted = _count(rows, size, tables)
        if size == 1:
            counted = checkpointed(counted)
            totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
        levels.append(checkpointed(counted.where(F.col("n") >= min_count)))
        if size < max_words:
            tables.append(_bit_table(levels[-1]))
    known = reduce(DataFrame.unionByName, levels).withColumnRenamed("n", "a")

    words = F.split("phrase", " ")
    phrases = known.where(F.contains("phrase", F.lit(" ")))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, 1, F.col("cut")), " "))
    cuts = cuts.withColumn("right", F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " "))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    big = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    score = F.expr("(1000000 * big_a * big_a) div (big_l * big_r)")
    cuts = cuts.withColumns({f"big_{c}": x for c, x in big.items()}).withColumn("score", score)
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("w"))

    longer = phrases.where(F.size(words) > 2).select("lang", "a", F.explode(_inner_phrases(words)).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    left = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("inside").isNull() | (100 * F.col("inside") < covered_percent * F.col("w.a")))
    left = left.select("lang", "phrase", "w.a", "w.l", "w.r", "w.score")

    # The best of each share of a language first, so that no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    left = left.withColumn("share", F.pmod(F.hash("phrase"), F.lit(64)))
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    left = left.where(F.col("rank") <= top)
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return (left.where(F.col("rank") <= top).join(F.broadcast(totals.where(F.col("total") > 0)), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score"))


def document_collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    return find_collocations(read_corpus_table(spark, folder, "documents"))
