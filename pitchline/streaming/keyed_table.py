"""A stored table with one row per key, merged with batch after batch."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

PART, BATCH = "part", "batch_id"


class KeyedTable:
    """Current rows in folders ``part=<p>``, of which a batch replaces those it touches.

    ``reduce`` turns any rows of the table's columns into one row per key. It
    must give the same result for rows merged earlier, later or twice, as
    "the latest report of each key" does. ``part`` is an integer that depends on
    the key alone.

    A batch's new parts are first written in full beside the table and marked
    complete, then published over the old ones. If a job stops while it
    publishes, the repeated batch publishes the complete copy again, so rows
    of earlier batches are never lost. A batch whose parts hold no rows yet has
    none to lose and is published at once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 reduce: Callable[[DataFrame], DataFrame], part: Column):
        self.spark, self.path, self.schema, self.reduce = spark, path, schema, reduce
        self.part = F.coalesce(part, F.lit(0)).cast("int").alias(PART)
        parent, name = os.path.split(path.rstrip("/"))
        self.merged, self.mark = (os.path.join(parent, f"_{name}_{what}") for what in ("merged", "complete"))

    def _rows(self, path: str, *columns: tuple[str, T.DataType]) -> DataFrame:
        schema = T.StructType([T.StructField(n, t) for n, t in columns])
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException:  # nothing has been written there
            return self.spark.createDataFrame([], schema)

    def _stored(self) -> DataFrame:
        return self._rows(self.path, *((f.name, f.dataType) for f in self.schema), (PART, T.IntegerType()))

    def read(self) -> DataFrame:
        return self._stored().select(*self.schema.names)

    def parts_of(self, rows: DataFrame) -> list[int]:
        return [r[0] for r in rows.select(self.part).distinct().collect()]

    def read_parts(self, parts: list[int]) -> DataFrame:
        """The current rows of some parts; the others are not read."""
        return self._stored().where(F.col(PART).isin(parts)).select(*self.schema.names)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the rows of a batch into the table."""
        if self._rows(self.mark, (BATCH, T.LongType())).where(F.col(BATCH) == batch_id).isEmpty():
            batch = batch.select(*self.schema.names)
            stored = self.read_parts(self.parts_of(batch))
            if stored.isEmpty():
                self.replace(self.reduce(batch))
                return
            rows = stored.unionByName(batch)
            (self.reduce(rows).select(*self.schema.names, self.part).hint("rebalance", PART)
             .write.mode("overwrite").partitionBy(PART).parquet(self.merged))
            self.spark.range(batch_id, batch_id + 1, 1, 1).toDF(BATCH).write.mode("overwrite").parquet(self.mark)
        self._publish(self._rows(self.merged, *((f.name, f.dataType) for f in self.schema), (PART, T.IntegerType())))

    def replace(self, rows: DataFrame) -> None:
        """Put ``rows``, which are not read from this table, in place of the parts they fall in."""
        self._publish(rows.select(*self.schema.names, self.part).hint("rebalance", PART))

    def _publish(self, parts: DataFrame) -> None:
        (parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(self.path))
