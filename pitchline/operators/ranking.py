"""Ranks and neighbours in sorted order, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.session import checkpointed


def top_k_with_ties(df: DataFrame, group: list[str], value: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose rank within ``group`` by ``value`` descending is <= k.

    rank = 1 + number of rows of the group with a larger value, so ties share
    a rank and may give more than k rows. Instead of a window over each whole
    group (one task per group, which fails when one group holds a large part
    of the data), rows are first counted per (group, value) with a partial
    aggregation. Ranks are computed over that small histogram and the rows
    are kept by a join with the surviving (group, value) pairs.
    """
    hist = df.groupBy(*group, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*group).orderBy(F.desc(value)).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = (hist.withColumn(rank_col, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int"))
              .where(F.col(rank_col) <= k).drop("_n"))
    return df.join(ranked, [*group, value], "inner")


def global_rank(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """``df`` with 1 + the number of rows that have a larger ``value``; equal values share a rank.

    The distinct values are dealt in ranges and counted within each; a range
    then only needs the number of rows in the higher ranges.
    """
    values = checkpointed(df.groupBy(value).agg(F.count("*").alias("_n")).repartitionByRange(F.desc(value))
                          .withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    higher = values.groupBy("_range").agg(F.sum("_n").alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_higher"))
    within = Window.partitionBy("_range").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("_above", F.coalesce(F.sum("_n").over(within), F.lit(0))).join(higher, "_range")
    return df.join(ranked.select(value, (F.col("_above") + F.col("_higher") + 1).cast("int").alias(rank_col)), value)


def with_previous(df: DataFrame, group: str, order: list[Column], columns: list[str]) -> DataFrame:
    """``df`` with ``previous``: a struct of ``columns`` of the row before in the same group; null for the first.

    Rows are dealt in ranges of group and order, so a group of any size is
    spread over several tasks. The first row of a group in a range takes the
    last one of the range before.
    """
    rows = checkpointed(df.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()))
    kept = F.struct(*columns)
    w = Window.partitionBy("_range", group).orderBy(*order)
    rows = rows.withColumn("_before", F.lag(kept).over(w)).withColumn("_row", F.row_number().over(w))
    ends = rows.withColumn("_next", F.lead("_range").over(w)).where(F.col("_next").isNull())
    across = ends.select(group, F.lead("_range").over(Window.partitionBy(group).orderBy("_range")).alias("_range"),
                         kept.alias("_carried"), F.lit(1).alias("_row")).where(F.col("_range").isNotNull())
    return (rows.join(across, [group, "_range", "_row"], "left")
            .withColumn("previous", F.coalesce("_before", "_carried")).drop("_range", "_row", "_before", "_carried"))
