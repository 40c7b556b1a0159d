"""The cluster's shared folder: where checkpoints and written tables go."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir``, as given. On a local master with no such
    setting a fresh temporary folder is taken and set as the context's
    checkpoint folder; on a cluster the setting must be given, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="pitchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared folder, without its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def merged_cache_partitions(spark: SparkSession) -> Iterator[None]:
    """Let adaptive execution merge the small partitions of tables persisted meanwhile.

    By default a persisted table keeps every shuffle partition, however few rows
    it has, and each later write of it runs as many tasks and leaves as many files.
    """
    name = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
