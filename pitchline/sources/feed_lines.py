"""Typed tables from the text lines in which feeds are delivered."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.functions import typed_date, typed_instant, typed_whole_number
from pitchline.schema import SCHEMAS
from pitchline.session import run_dir
from pitchline.sources.tables import Tables

#: The feeds that are delivered as text lines.
LINE_FEEDS = ["match_result", "player", "player_stat", "transfer", "article"]


def _typed(text: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.DateType):
        return typed_date(text)
    if isinstance(kind, T.TimestampType):
        return typed_instant(text)
    return text if isinstance(kind, T.StringType) else typed_whole_number(text, kind.simpleString())


def type_feed_lines(raw_line: DataFrame) -> DataFrame:
    """Every line as the typed row of its feed's table: (line_id, feed, one struct per feed, bad_columns, fields).

    ``fields`` pairs column names with text, in any order. ``bad_columns``
    lists the columns whose text does not convert, that are missing or that are
    named twice; only a line without any has its feed's struct. The only bad
    column of a line of an unknown feed, null included, is ``feed``. A line
    without ``fields`` lacks every column. Of bad lines, ``fields`` is kept as delivered.
    """
    names = F.coalesce(F.transform("fields", lambda f: f["column"]), F.array().cast("array<string>"))
    cells = F.col("fields")

    def table(feed: str) -> tuple[Column, Column]:
        typed, bad = [], []
        for field in SCHEMAS[feed]:
            once = F.size(F.filter(names, lambda n: n == field.name)) == 1
            text = F.get(cells["value"], F.array_position(names, field.name).cast("int") - 1)
            value = _typed(text, field.dataType)
            typed.append(value.alias(field.name))
            bad.append(F.when(~once | (text.isNotNull() & value.isNull()), F.lit(field.name)))
        return F.struct(*typed), F.array_compact(F.array(*bad))

    tables = {feed: table(feed) for feed in LINE_FEEDS}
    bad = reduce(lambda rest, feed: F.when(F.col("feed") == feed, tables[feed][1]).otherwise(rest), LINE_FEEDS,
                 F.array(F.lit("feed")))
    lines = raw_line.select("line_id", "feed", "fields", bad.alias("bad_columns"))
    good = F.size("bad_columns") == 0
    return lines.select("line_id", "feed", *(F.when(good & (F.col("feed") == feed), tables[feed][0]).alias(feed)
                                             for feed in LINE_FEEDS),
                        "bad_columns", F.when(~good, F.col("fields")).alias("fields"))


def load_feed_lines(raw_line: DataFrame, folder: str) -> DataFrame:
    """Write each feed's good lines as a typed table and the bad ones to a quarantine; returns all lines, typed.

    ``folder/tables/<feed>`` holds the typed lines, ``folder/quarantine``
    the bad lines as delivered with their ``bad_columns``.
    """
    spark, typed = raw_line.sparkSession, os.path.join(folder, "lines")
    lines = type_feed_lines(raw_line)
    lines.write.parquet(typed)
    lines = spark.read.schema(lines.schema).parquet(typed)
    for feed in LINE_FEEDS:
        lines.where(F.col(feed).isNotNull()).select("line_id", f"{feed}.*").write.parquet(os.path.join(folder, "tables", feed))
    (lines.where(F.size("bad_columns") > 0).select("line_id", "feed", "fields", "bad_columns")
     .write.parquet(os.path.join(folder, "quarantine")))
    return lines.drop("fields")


def load_feed_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_feed_lines(Tables(spark, base_dir).raw_line, run_dir(spark, "feed_lines"))
