"""Ranked lexical search turned round: documents stream past an index of the queries.

The items searched for are few and the documents many, so the inverted index is
built over the items' terms and sent to every task. Each document's term counts
run through it once and give its score for every item that shares a term. A
task keeps a heap of the best documents for each item; the heaps are merged at
the end, so no document is shuffled.

Items are taken in blocks whose index has a bounded size, each with passes of
its own over the documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heapreplace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchline.llm.text import numbered, read_corpus_table

TOP = 10
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
# Entries of an index, terms of documents and scores held at a time.
_INDEX_ENTRIES, _TERMS_AT_ONCE, _SCORES_AT_ONCE = 1 << 20, 1 << 20, 1 << 22


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and all other characters beyond ASCII; only A-Z are lower-cased."""
    return _TERM.findall((text or "").encode().lower())


def _index_blocks(items: DataFrame, entries: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The items' numbers and distinct terms, in blocks of about ``entries`` terms."""
    block, held = [], 0
    for no, text in items.toLocalIterator():
        own = list(dict.fromkeys(terms(text)))
        if block and held + len(own) > entries:
            yield block
            block, held = [], 0
        block.append((no, own))
        held += len(own)
    if block:
        yield block


def _term_counts(batches: Iterator[pa.RecordBatch], known: dict[bytes, int],
                 rows: int) -> Iterator[tuple[np.ndarray, list[int], np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of documents with terms: their ids, lengths, and which of them holds which known term how often."""
    ids, lengths, found, held = [], [], [], 0

    def block() -> tuple:
        code = np.concatenate(found)
        code, n = np.unique(code[code >= 0], return_counts=True)
        return np.array(ids), lengths, code // len(known), code % len(known), n

    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own := terms(text):
                which = np.fromiter(map(known.get, own, repeat(-1)), np.int64, len(own))
                found.append(np.where(which >= 0, which + len(ids) * len(known), -1))
                ids.append(i)
                lengths.append(len(own))
                held += len(own)
                if held >= _TERMS_AT_ONCE or len(ids) >= rows:
                    yield block()
                    ids, lengths, found, held = [], [], [], 0
    if ids:
        yield block()


def _statistics(docs: DataFrame, known: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with terms, their terms in all, and in how many of them each known term occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value) + 2, np.int64)
        for _, lengths, _, term, _ in _term_counts(batches, shared.value, 1 << 16):
            counts[:-2] += np.bincount(term, minlength=len(shared.value))
            counts[-2:] += len(lengths), sum(lengths)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["of", "n"])

    total = np.zeros(len(known) + 2, np.int64)
    for of, n in docs.mapInArrow(scan, "of long, n long").groupBy("of").agg(F.sum("n")).collect():
        total[of] = n
    return int(total[-2]), int(total[-1]), total[:-2]


def _best_of_tasks(docs: DataFrame, block: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    """Every task's ``top`` documents for each item of a block: (no, doc_id, score)."""
    known = {t: i for i, t in enumerate(dict.fromkeys(t for _, own in block for t in own))}
    n_docs, n_terms, df = _statistics(docs, known)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    # The items of each term, one term after the other.
    term = np.array([known[t] for _, own in block for t in own], np.int64)
    item = np.repeat(np.arange(len(block)), [len(own) for _, own in block])[np.argsort(term, kind="stable")]
    size = np.bincount(term, minlength=len(known))
    numbers = np.array([no for no, _ in block])
    shared = docs.sparkSession.sparkContext.broadcast((known, weight, item, size, numbers))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight, item, size, numbers = shared.value
        start, n_items = np.cumsum(size) - size, len(numbers)
        heaps: list[list[tuple[int, int]]] = [[] for _ in numbers]
        # The least of each full heap: a document must beat its score, or have that score and a smaller id.
        least, its_id = np.zeros(n_items, np.int64), np.full(n_items, np.iinfo(np.int64).min)
        for ids, lengths, doc, term, tf in _term_counts(batches, known, max(1, _SCORES_AT_ONCE // n_items)):
            length = np.array([10 + 90 * n * n_docs // n_terms for n in lengths], np.int64)
            share = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
            scores = np.zeros((len(ids), n_items), np.int64)
            step = max(1, _SCORES_AT_ONCE // max(1, int(size.max(initial=0))))
            for at in range(0, len(term), step):
                t, d, s = (x[at:at + step] for x in (term, doc, share))
                n = size[t]
                place = np.arange(n.sum()) + np.repeat(start[t] - np.cumsum(n) + n, n)
                np.add.at(scores.reshape(-1), np.repeat(d * n_items, n) + item[place], np.repeat(s, n))
            better = (scores > least) | ((scores == least) & (ids[:, None] < its_id))
            for d, i in zip(*(x.tolist() for x in np.nonzero(better))):
                heap, entry = heaps[i], (int(scores[d, i]), -int(ids[d]))
                if len(heap) < top:
                    heappush(heap, entry)
                elif entry > heap[0]:
                    heapreplace(heap, entry)
                if len(heap) == top:
                    least[i], its_id[i] = heap[0][0], -heap[0][1]
        found = [(no, -i, s) for no, heap in zip(numbers.tolist(), heaps) for s, i in heap]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in range(3)],
                                         ["no", "doc_id", "score"])

    return docs.where(F.col("doc_id").isNotNull()).mapInArrow(search, "no long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text",
                     item: str = "item_id", item_text: str = "text", index_entries: int = _INDEX_ENTRIES) -> DataFrame:
    """The ``top`` documents for the text of every item: (item, rank, key, score).

    A document scores for each distinct term that it shares with the item:
    the more, the rarer the term, the more often it occurs in the document
    and the shorter the document. Only scores above 0 count, and equal scores
    are ranked by the smaller key. Null and empty texts have no terms and give no rows. Repeated rows are ranked
    one by one. Keys are integers; documents without one count in the
    statistics but are not found.
    """
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = numbered(items.select(F.col(item).alias("item"), F.col(item_text).alias("text")), "no")
    blocks = _index_blocks(asked.where(F.col("text").isNotNull()).select("no", "text"), index_entries)
    found = [_best_of_tasks(docs, block, top) for block in blocks if any(own for _, own in block)]
    if not found:
        found = [docs.sparkSession.createDataFrame([], "no long, doc_id long, score long")]
    order = Window.partitionBy("no").orderBy(F.desc("score"), "doc_id")
    best = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(asked.select("no", "item"), "no").select(F.col("item").alias(item), "rank", F.col("doc_id").alias(key), "score")


def benchmark_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark item: item_id, rank, doc_id, score."""
    return search_documents(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
