"""Reading the football tables with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pitchline.schema import SCHEMAS, SUPPLEMENTS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir/<name>.parquet`` with its declared schema.

    The declared schema, not the file's, decides the column types, so a
    file with extra columns or narrower types still reads the same way.
    """
    return spark.read.schema((SCHEMAS | SUPPLEMENTS)[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, d).match_result``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name in SUPPLEMENTS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
