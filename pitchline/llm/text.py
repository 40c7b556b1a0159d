"""Helpers shared by the corpus operators: reading tables, choosing training
rows, and turning a batch of texts into numpy arrays block by block."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.session import run_dir

# Characters of text turned into arrays at a time; bounds a worker's memory.
BLOCK_CHARS = 1 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(c.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of ``rows``, or all of them if there are fewer.

    Rows are chosen by the hash of ``key``, so the same rows are taken
    however the table is partitioned, and from every part of it.
    """
    n = rows.count()
    if n <= max_rows:
        return rows
    share = int(max_rows / n * (1 << 32))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 32)) < share)


def bounded_sample_of_each(rows: DataFrame, group: str, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the rows of every group, or all of a group's rows if it has fewer.

    Rows are chosen as by :func:`bounded_sample`, so a rare group stays whole however large the table is.
    """
    large = rows.groupBy(F.col(group).alias("of")).agg(F.count("*").alias("n")).where(F.col("n") > max_rows)
    share = {r["of"]: int(max_rows / r["n"] * (1 << 32)) for r in large.collect()}
    if not share:
        return rows
    shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 32))
    return rows.where(place < F.coalesce(F.element_at(shares, F.col(group)), F.lit(1 << 32)))


def labelled_sample(spark: SparkSession, folder: str, label: str, max_documents: int = 20_000) -> DataFrame:
    """About ``max_documents`` labelled documents with their ``label``, none of them held out.

    The chosen labels are sent to the documents, whose texts are not
    shuffled; their number is what ``max_documents`` bounds.
    """
    labels = read_corpus_table(spark, folder, "labels").where(F.col(label).isNotNull() & ~held_out("doc_id"))
    chosen = bounded_sample(labels.select("doc_id", F.col(label).alias("label")), "doc_id", max_documents)
    return read_corpus_table(spark, folder, "documents").drop("label").join(F.broadcast(chosen), "doc_id")


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number of their own in column ``name``, read back from the shared folder so that it stays."""
    path = run_dir(rows.sparkSession, "numbered")
    rows.withColumn(name, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def pieces(text: str, size: int = BLOCK_CHARS) -> Iterator[str]:
    """``text`` in pieces of at most ``size`` characters, cut at a blank where there is one."""
    start = 0
    while len(text) - start > size:
        end = text.rfind(" ", start, start + size) + 1
        if end <= start:
            end = start + size
        yield text[start:end]
        start = end
    yield text[start:]


def blocks(texts: Iterable[str | None], size: int = BLOCK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Group a batch of texts into blocks of about ``size`` characters.

    Yields the number of the text that each piece belongs to, and the
    pieces. Texts longer than a block are cut at a blank, so counts taken
    per piece add up to the text's own.
    """
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        for part in pieces(text or "", size):
            if held + len(part) > size and parts:
                yield owners, parts
                owners, parts, held = [], [], 0
            owners.append(i)
            parts.append(part)
            held += len(part)
    if parts:
        yield owners, parts


def code_points(owners: list[int], parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all parts, each followed by a newline, and the owner of every code point."""
    codes = np.frombuffer(("\n".join(parts) + "\n").encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    return codes, np.repeat(np.asarray(owners, np.int64), lengths)


def ngram_hashes(codes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of ``n`` code points inside one text, and their owners."""
    m = len(codes) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = np.zeros(m, np.uint64)
    for k in range(n):
        h *= np.uint64(0x100000001B3)
        h += codes[k:k + m]
    own = owner[:m]
    inside = own == owner[n - 1:]
    return mix(h[inside]), own[inside]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a slot."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))
