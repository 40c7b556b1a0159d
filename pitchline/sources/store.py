"""Writing the football tables: validated bulk loads, all-or-nothing batch
appends, score-clustered layout, per-season publishing, catalog resets and
parallel reads from a relational database."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchline.functions import trim_id
from pitchline.operators.current import latest_per_key
from pitchline.operators.validation import first_failure, flag_match_reports
from pitchline.schema import (
    BIRTH_DATES,
    DATE_ORDER,
    ENUMS,
    FOREIGN_KEYS,
    LOAD_ORDER,
    PERSON_IDS,
    PRIMARY_KEYS,
    SCHEMAS,
    WIDTHS,
    required_columns,
)
from pitchline.session import merged_cache_partitions, run_dir
from pitchline.sources.tables import Tables, read_table, table_path

MATCH_COLUMNS = [f.name for f in SCHEMAS["match_result"].fields]


# ---------------------------------------------------------------- reset

def reset_tables(spark: SparkSession, schemas: dict, database: str = "football",
                 location: str | None = None, views: tuple[str, ...] = ()) -> DataFrame:
    """Drop and recreate the tables of ``database`` empty, idempotently.

    Dependent views go first, then tables children before parents; tables
    are created parents first. Returns (table, columns, row_count).
    """
    location = location or os.path.join(run_dir(spark, "store"), database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for v in views:
        spark.catalog.dropTempView(v)
        spark.sql(f"DROP VIEW IF EXISTS `{database}`.`{v}`")
    for name in reversed(LOAD_ORDER):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    for name in LOAD_ORDER:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas[name].fields)
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({cols}) USING parquet")
    parts = [spark.table(f"`{database}`.`{n}`").agg(F.count("*").alias("row_count"))
             .select(F.lit(n).alias("table"), F.lit(len(schemas[n].fields)).alias("columns"), "row_count")
             for n in LOAD_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reset_football_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reset the eleven tables, taking column names and types from the given tables."""
    schemas = {n: spark.read.parquet(table_path(base_dir, n)).schema for n in LOAD_ORDER}
    from pitchline.plans.seasons import DRAWS_VIEW, SEASON_VIEW, WINS_VIEW
    return reset_tables(spark, schemas, views=(DRAWS_VIEW, WINS_VIEW, SEASON_VIEW))


# ---------------------------------------------------------------- validated load

def row_rules(table: str, as_of: dt.date) -> list[tuple[str, object]]:
    """Per-row rules of a table, in the order they are reported."""
    rules = []
    req = required_columns(table)
    if req:
        missing = F.lit(False)
        for c in req:
            missing = missing | F.col(c).isNull()
        rules.append(("not_null", missing))
    for (t, c), labels in ENUMS.items():
        if t == table:
            rules.append((f"enum:{c}", ~F.col(c).isin(labels)))
    for (t, c), w in WIDTHS.items():
        if t == table:
            rules.append((f"length:{c}", F.char_length(F.rtrim(F.col(c))) > w))
    if table in DATE_ORDER:
        s, e = DATE_ORDER[table]
        rules.append(("date_order", F.col(s) >= F.col(e)))
    if table in BIRTH_DATES:
        rules.append(("birth_date", F.col("birth_date") >= F.lit(as_of)))
    if table == "player":
        rules.append(("market_value", F.col("market_value") <= 0))
    if table == "match_result":
        rules.append(("self_match", F.col("home_team") == F.col("away_team")))
    return rules


_LATEST = {
    "match_result": (["recorded_at", "home_score", "away_score", "away_team"]),
    "transfer": (["reported_at", "status", "offer"]),
}


def load_tables(raw: dict[str, DataFrame], out_dir: str, as_of: dt.date) -> DataFrame:
    """Validate raw tables into clean tables, quarantining every broken row.

    For each table, parents first: ids are unpadded and exact repeats kept
    once; row rules (required, labels, widths, date order, birth date,
    positive value, distinct clubs) flag rows; the feeds keep their latest
    report per key; rows sharing a key with different content are
    quarantined; then every row whose reference finds no loaded parent.
    Each row carries the first rule it fails through one left join per
    reference. Rows that pass the row rules are persisted with their verdict and
    written twice: clean rows to ``clean/<table>``, the others to
    ``quarantine/<table>``, together with the rows that break a row rule, each
    with its table and first failed rule. Both are in a new folder of
    ``out_dir``. That folder is published once all tables are written, so a
    failed load leaves the tables of the one before in place: see
    ``published_load``. Returns (table, loaded, quarantined), counted while the
    rows are written.
    """
    spark = next(iter(raw.values())).sparkSession
    load = f"load-{uuid.uuid4().hex[:12]}"
    folder = os.path.join(out_dir, load)
    loaded: dict[str, DataFrame] = {}
    report: dict[str, tuple[str, int, int]] = {}

    def load_one(name: str) -> None:
        df = raw[name]
        for c in [c for (t, c) in PERSON_IDS if t == name]:
            df = df.withColumn(c, trim_id(c))
        cols = df.columns
        flagged = df.withColumn("rule", first_failure(row_rules(name, as_of)))
        broken = flagged.where(F.col("rule").isNotNull()).distinct()
        ok = flagged.where(F.col("rule").isNull())
        key = PRIMARY_KEYS[name]
        if name in _LATEST:  # leaves one row per key, so no two can conflict
            rest = [c for c in cols if c not in key and c not in _LATEST[name]]
            ok = (latest_per_key(ok, key, _LATEST[name], rest)
                  .select(*cols, F.lit(None).cast("string").alias("rule")))
        else:
            versions = F.count("*").over(Window.partitionBy(*key))
            ok = ok.select(*cols).distinct().withColumn("rule", F.when(versions > 1, F.lit("primary_key")))
        for i, fk in enumerate(f for f in FOREIGN_KEYS if f.child == name and f.parent != name):
            fcols = list(fk.columns)
            found = f"_found{i}"
            parent = (loaded[fk.parent]
                      .select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, fcols)])
                      .distinct().withColumn(found, F.lit(True)))
            present = F.lit(True)
            for c in fcols:
                present = present & F.col(c).isNotNull()
            ok = (ok.join(parent, fcols, "left")
                  .withColumn("rule", F.coalesce(
                      F.col("rule"), F.when(present & F.col(found).isNull(),
                                            F.lit("foreign_key:" + ",".join(fcols)))))
                  .drop(found))
        decided = ok.select(*cols, "rule").persist(StorageLevel.MEMORY_AND_DISK)
        clean_path = os.path.join(folder, "clean", name)
        clean = write_counted(decided.where(F.col("rule").isNull()).select(*cols), clean_path)
        bad = write_counted(broken.unionByName(decided.where(F.col("rule").isNotNull()))
                            .select(F.lit(name).alias("table"), "rule", F.to_json(F.struct(*cols)).alias("row")),
                            os.path.join(folder, "quarantine", name))
        decided.unpersist()
        loaded[name] = spark.read.parquet(clean_path)
        report[name] = (name, clean, bad)

    # Tables whose parents are all loaded are independent Spark jobs; each
    # level of the reference graph is submitted at once from a thread pool.
    with merged_cache_partitions(spark):
        for level in load_levels():
            with ThreadPoolExecutor(max_workers=len(level)) as pool:
                list(pool.map(load_one, level))
    (spark.range(1).select(F.lit(load).alias("load"), F.current_timestamp().alias("published_at"))
     .write.mode("append").parquet(os.path.join(out_dir, "published")))
    return spark.createDataFrame([report[name] for name in LOAD_ORDER], "table string, loaded bigint, quarantined bigint")


def write_counted(rows: DataFrame, path: str) -> int:
    """Write ``rows`` to ``path`` in place of what is there; returns how many there are without reading them again."""
    count = Observation()
    rows.observe(count, F.count("*").alias("rows")).write.mode("overwrite").parquet(path)
    return count.get["rows"]


def published_load(spark: SparkSession, out_dir: str) -> str:
    """Folder of the latest load under ``out_dir`` that wrote all its tables."""
    published = spark.read.parquet(os.path.join(out_dir, "published"))
    return os.path.join(out_dir, published.agg(F.max_by("load", "published_at")).first()[0])


def load_levels() -> list[list[str]]:
    """Tables grouped so that every table's parents are in an earlier group."""
    level: dict[str, int] = {}
    for name in LOAD_ORDER:
        parents = [fk.parent for fk in FOREIGN_KEYS if fk.child == name and fk.parent != name]
        level[name] = 1 + max((level[p] for p in parents), default=-1)
    return [[t for t in LOAD_ORDER if level[t] == i] for i in range(max(level.values()) + 1)]


def read_raw_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Read all eleven tables with their declared schema, failing before any write
    if a file is missing or stores a column under an incompatible type."""
    out = {}
    for name in LOAD_ORDER:
        stored = spark.read.parquet(table_path(base_dir, name)).schema
        have = {f.name: f.dataType for f in stored.fields}
        for f in SCHEMAS[name].fields:
            if f.name not in have:
                raise ValueError(f"{name}: column {f.name} is missing")
            if have[f.name] != f.dataType:
                raise ValueError(f"{name}: column {f.name} is {have[f.name].simpleString()}, "
                                 f"declared {f.dataType.simpleString()}")
        out[name] = read_table(spark, base_dir, name)
    return out


def load_football_tables_job(spark: SparkSession, base_dir: str,
                             as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    raw = read_raw_tables(spark, base_dir)
    return load_tables(raw, run_dir(spark, "load_football_tables"), as_of)


# ---------------------------------------------------------------- clean match table

def clean_match_reports(reports: DataFrame, team: DataFrame, competition: DataFrame) -> DataFrame:
    """The clean match table: per (match_date, home_team) the latest valid report."""
    valid = flag_match_reports(reports, team, competition).where(F.col("reason").isNull()).drop("reason")
    cur = latest_per_key(valid, ["match_date", "home_team"],
                         ["recorded_at", "home_score", "away_score", "away_team"],
                         ["zone_name", "division"])
    return cur.select(*MATCH_COLUMNS)


def batch_rejections(batch: DataFrame, stored: DataFrame, team: DataFrame,
                     competition: DataFrame) -> DataFrame:
    """Why a batch of match reports may not be appended: one row per broken row."""
    nulls = F.lit(False)
    for c in MATCH_COLUMNS:
        nulls = nulls | F.col(c).isNull()
    flagged = (flag_match_reports(batch, team, competition)
               .withColumn("reason", F.when(nulls, F.lit("null_column")).otherwise(F.col("reason"))))
    bad_rows = flagged.where(F.col("reason").isNotNull()).select("match_date", "home_team", "reason")
    dup = (batch.groupBy("match_date", "home_team").count().where("count > 1")
           .select("match_date", "home_team", F.lit("repeated_key").alias("reason")))
    clash = (batch.select("match_date", "home_team").distinct()
             .join(stored.select("match_date", "home_team"), ["match_date", "home_team"], "left_semi")
             .select("match_date", "home_team", F.lit("key_already_stored").alias("reason")))
    return bad_rows.unionByName(dup).unionByName(clash)


def append_batch(stored_path: str, batch: DataFrame, team: DataFrame, competition: DataFrame) -> bool:
    """Append ``batch`` to the table at ``stored_path`` only if every row is valid.

    The whole batch is validated before anything is written; a rejected
    batch leaves the table untouched. Returns whether it was appended.
    """
    spark = batch.sparkSession
    stored = spark.read.parquet(stored_path)
    if batch_rejections(batch, stored, team, competition).limit(1).count() > 0:
        return False
    batch.select(*MATCH_COLUMNS).write.mode("append").parquet(stored_path)
    return True


def bulk_insert_batch_job(spark: SparkSession, base_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Store the clean table of reports before ``cutoff`` (default: the last match
    day), then append every later report as one all-or-nothing batch."""
    t = Tables(spark, base_dir)
    feed = t.match_result
    if cutoff is None:
        cutoff = feed.agg(F.max("match_date")).first()[0]
    path = os.path.join(run_dir(spark, "bulk_insert_batch"), "match")
    clean_match_reports(feed.where(F.col("match_date") < F.lit(cutoff)), t.team, t.competition) \
        .write.parquet(path)
    append_batch(path, feed.where(F.col("match_date") >= F.lit(cutoff)), t.team, t.competition)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- layout

def write_score_clustered(match_result: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write the match feed range-partitioned and sorted by (home_score, away_score).

    The match key extends the range key so that a very common score (1-0)
    spreads over several files instead of one; each file then covers a
    narrow score range and its row groups carry tight min/max statistics,
    which lets a lookup of a given score skip almost every file.
    """
    n = max(1, -(-match_result.count() // rows_per_file))
    keys = ["home_score", "away_score", "match_date", "home_team"]
    (match_result.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").parquet(path))


def score_clustered_layout_job(spark: SparkSession, base_dir: str) -> DataFrame:
    path = os.path.join(run_dir(spark, "score_clustered_layout"), "match_result")
    write_score_clustered(Tables(spark, base_dir).match_result, path)
    return spark.read.schema(SCHEMAS["match_result"]).parquet(path)


# ---------------------------------------------------------------- publishing

def publish_season_tables(tables: DataFrame, path: str) -> None:
    """Write league tables to one folder per (zone_name, division, season).

    Dynamic partition overwrite replaces only the folders present in
    ``tables``; Spark's commit protocol stages the files and moves each
    folder into place at job commit, so a stopped run leaves no partial one.
    """
    (tables.repartition("zone_name", "division", "season")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("zone_name", "division", "season").parquet(path))


def read_season_tables(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Published league tables, in the columns and types of ``schema``; no rows if none were published."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def publish_season_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from pitchline.plans.seasons import all_season_standings
    t = Tables(spark, base_dir)
    path = os.path.join(run_dir(spark, "publish_season_tables"), "standings")
    standings = all_season_standings(t.match_result, t.competition)
    publish_season_tables(standings, path)
    return read_season_tables(spark, path, standings.schema)


# ---------------------------------------------------------------- relational source

def read_relational_table(spark: SparkSession, url: str, table: str, column: str,
                          lower, upper, num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a relational table in ``num_partitions`` parallel slices of ``column``.

    ``column`` is numeric, date or timestamp; ``lower`` and ``upper`` set the
    slice width only, every row is read. Each slice is one query run by one
    task, so the database sees ``num_partitions`` concurrent readers.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=str(lower), upperBound=str(upper),
                           numPartitions=num_partitions, properties=properties or {})
