"""Prepares a document corpus for language-model training, stage by stage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitchline.llm import bpe, decontamination, language_id, quality_rules, simhash
from pitchline.llm.text import read_corpus_table
from pitchline.session import run_dir

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", language_id.keep_known_languages),
    ("quality rules", quality_rules.keep_good_quality),
    ("near-duplicates", simhash.keep_one_of_each_group),
    ("decontamination", decontamination.keep_uncontaminated),
    ("encoding", bpe.encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each reads what the one before has written."""
    docs, folder = read_corpus_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
