"""Finding benchmark text inside documents by winnowing.

A text's fingerprints are the hashes of some of its k-word runs: in every
stretch of ``WINDOW - RUN + 1`` neighbouring runs the one with the smallest
hash is kept. Two texts that share ``WINDOW`` words in a row therefore keep the
same run inside them, wherever they stand, so joining fingerprints finds every
such span. Each match is then extended word by word to the left and right, and
counts only if the shared span is long enough.

Items shorter than a window must occur whole; all runs of their length are
fingerprints.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm.text import free_name, mix, numbered, read_corpus_table
from pitchline.session import checkpointed

WINDOW = 10
RUN = 5
_WORD = rb"[0-9a-z\x80-\xff]+"
_WORDS_AT_ONCE = 1 << 18
# Fingerprints of the benchmark are first looked up in a table of fixed size.
_SLOTS = 1 << 23
_PRINTS = "hash long, at int, length int, words array<string>, first int"


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words, from their first eight bytes, last eight bytes and length."""
    n = len(words)
    head = np.array(words, "S8").view(np.uint64) if n else np.empty(0, np.uint64)
    tail = np.array([w[-8:] for w in words], "S8").view(np.uint64) if n else head
    length = np.fromiter(map(len, words), np.uint64, n)
    return mix(mix(head) * np.uint64(3) + mix(tail + length))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words."""
    m = len(hashes) - size + 1
    out = np.zeros(max(m, 0), np.uint64)
    for k in range(size if m > 0 else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + m]
    return mix(out)


def winnow(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs kept from a text's word hashes; none if it has no full window."""
    runs, span = _runs(hashes, RUN), WINDOW - RUN + 1
    if len(runs) < span:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    starts = np.arange(len(runs) - span + 1)
    kept = np.unique(starts + np.lib.stride_tricks.sliding_window_view(runs, span).argmin(axis=1))
    return kept, runs[kept]


def _prints(words: list[bytes], short: Iterable[int], known: np.ndarray | None) -> Iterator[tuple]:
    """(hash, position, length, words around, position of the first of these) of a text's fingerprints.

    ``short`` lists the lengths of items below a window. With ``known``, only
    fingerprints whose slot is set are given.
    """
    step = _WORDS_AT_ONCE
    for start in range(0, max(1, len(words) - WINDOW + 1), step):
        part = words[start:start + step + WINDOW - 1]
        hashes = _word_hashes(part)
        found = [(RUN, *winnow(hashes))]
        for size in short:
            runs = _runs(hashes, size)
            found.append((-size, np.arange(len(runs)), runs))
        for size, at, value in found:
            value = value ^ np.uint64(size & 0xFF)
            if known is not None:
                hit = known[value % np.uint64(_SLOTS)]
                at, value = at[hit], value[hit]
            around = WINDOW - RUN if size > 0 else 0
            for p, h in zip(at.tolist(), value.view(np.int64).tolist()):
                first = max(0, start + p - around)
                near = words[first:start + p + abs(size) + around]
                yield h, start + p, abs(size), [w.decode("utf-8", "replace") for w in near], first


def _words(text: str | None) -> list[bytes]:
    return re.findall(_WORD, (text or "").encode().lower())


def item_prints(items: DataFrame, item: str, text: str) -> DataFrame:
    """Fingerprints of the benchmark items: (item, hash, at, length, words, first)."""

    @F.arrow_udf(f"array<struct<{_PRINTS.replace(' ', ':')}>>".replace(",:", ","))
    def prints(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            words = _words(t)
            short = [len(words)] if 0 < len(words) < WINDOW else []
            out.append([dict(zip(("hash", "at", "length", "words", "first"), p)) for p in _prints(words, short, None)])
        return pa.array(out, _print_type())

    return (items.select(F.col(item).alias("item"), F.explode(prints(F.col(text))).alias("p"))
            .select("item", "p.*").distinct())


def _print_type() -> pa.DataType:
    return pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("length", pa.int32()),
                               ("words", pa.list_(pa.string())), ("first", pa.int32())]))


def find_benchmark_text(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                        item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark words in every row of ``docs``: (key, n_words, n_hit, items).

    ``n_hit`` counts the words inside any run of ``WINDOW`` words that an item
    also has, or inside a whole shorter item; ``items`` lists these items'
    ids as sorted text. Case of A-Z is ignored. Null and empty texts have no
    words, and repeated rows are judged one by one. Items without id or text
    are ignored.
    """
    spark = docs.sparkSession
    known = checkpointed(item_prints(items.where(F.col(item).isNotNull()), item, item_text))
    short = [r[0] for r in known.where(F.size("words") == F.col("length")).select("length").distinct().collect()]
    # At most _SLOTS numbers, however large the benchmark is.
    slots = known.select(F.col("hash").alias("h")).select(
        (F.expr(f"pmod(h, {_SLOTS})")).cast("int")).distinct().toArrow().column(0).to_numpy()
    table = np.zeros(_SLOTS, bool)
    table[slots] = True
    shared = spark.sparkContext.broadcast(np.packbits(table))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        have = np.unpackbits(shared.value).view(bool)
        for batch in batches:
            counts, prints = [], []
            for t in batch.column(1).to_pylist():
                words = _words(t)
                counts.append(len(words))
                prints.append([dict(zip(("hash", "at", "length", "words", "first"), p))
                               for p in _prints(words, short, have)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, _print_type())],
                ["key", "n_words", "prints"])

    scanned = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = scanned.schema["key"].dataType.simpleString()
    fields = "hash:bigint,at:int,length:int,words:array<string>,first:int"
    scanned = scanned.mapInArrow(scan, f"key {kind}, n_words long, prints array<struct<{fields}>>")
    scanned = checkpointed(scanned.withColumn("row", F.monotonically_increasing_id()))

    found = scanned.select("row", F.explode("prints").alias("d")).select("row", "d.*").alias("d")
    pairs = found.join(known.alias("b"), (F.col("d.hash") == F.col("b.hash")) & (F.col("d.length") == F.col("b.length")))
    hits = pairs.select("row", "item", *_shared_span()).where(
        (F.col("end") - F.col("start") >= WINDOW) | F.col("whole")).distinct()

    # Words in the union of a row's spans: each span adds what lies beyond all spans before it.
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("row", "start", "end").distinct().withColumn("seen", F.coalesce(F.max("end").over(before), F.lit(0)))
    words = spans.groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "seen"))).alias("n_hit"))
    named = hits.select("row", F.col("item").cast("string").alias("item")).distinct()
    named = named.groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return (scanned.select("row", "key", "n_words").join(words, "row", "left").join(named, "row", "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def _shared_span() -> list:
    """Start and end, in words of the document, of the span around a matching run that both sides share."""
    d_at, b_at = F.col("d.at") - F.col("d.first"), F.col("b.at") - F.col("b.first")
    length, d_words, b_words = F.col("d.length"), F.col("d.words"), F.col("b.words")

    def same(a, b):
        """How many words of two arrays agree from the start."""
        unlike = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
        return F.when(unlike == 0, F.least(F.size(a), F.size(b))).otherwise(unlike - 1)

    run = F.slice(d_words, d_at + 1, length) == F.slice(b_words, b_at + 1, length)
    left = same(F.reverse(F.slice(d_words, F.lit(1), d_at)), F.reverse(F.slice(b_words, F.lit(1), b_at)))
    right = same(F.slice(d_words, d_at + length + 1, F.lit(WINDOW)), F.slice(b_words, b_at + length + 1, F.lit(WINDOW)))
    start = F.when(run, F.col("d.at") - left).otherwise(0).cast("long").alias("start")
    end = F.when(run, F.col("d.at") + length + right).otherwise(0).cast("long").alias("end")
    return [start, end, (run & (F.size(b_words) == length)).alias("whole")]


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in every document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated."""
    found = find_benchmark_text(read_corpus_table(spark, folder, "documents"),
                                read_corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without benchmark text; columns as given.

    Every row is judged by its own text, also if its id is missing or repeated.
    """
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    found = find_benchmark_text(rows, read_corpus_table(spark, folder, "benchmark"), key=row)
    return rows.join(found.where(F.col("n_hit") > 0).select(row), row, "left_anti").select(docs.columns)
