"""Schema rules as violation reports.

Parquet tables do not enforce keys, references or checks, so every rule of
the schema is a job that returns the rows breaking it. Each report reads a
table once; references are checked after the child side is aggregated to
one row per referenced value, so a club named by a third of all rows does
not gather those rows in one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions import date_text, key_text, trim_id, typed_date, typed_whole_number
from pitchline.schema import (
    BIRTH_DATES,
    DATE_ORDER,
    ENUMS,
    FOREIGN_KEYS,
    PERSON_IDS,
    PRIMARY_KEYS,
    SCHEMAS,
    WIDTHS,
    required_columns,
)
from pitchline.sources.tables import Tables, table_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unpadded(df: DataFrame, table: str) -> DataFrame:
    """``df`` with the table's person ids stripped of trailing blanks."""
    for (t, c) in PERSON_IDS:
        if t == table and c in df.columns:
            df = df.withColumn(c, trim_id(c))
    return df


def _text(c: str, table: str) -> Column:
    """A key part as text: dates yyyy-MM-dd, ids unpadded."""
    dtype = SCHEMAS[table][c].dataType.simpleString()
    if dtype == "date":
        return date_text(c)
    return F.col(c).cast("string")


def _key_value(table: str, cols: list[str]) -> Column:
    return key_text(*[_text(c, table) for c in cols])


def _unpivot_counts(agg: DataFrame, table: str, names: list[str], value_name: str) -> DataFrame:
    """One-row aggregate with a column per name -> rows (table, column_name, value)."""
    stack = F.expr("stack({}, {})".format(
        len(names), ", ".join(f"'{n}', `{n}`" for n in names))).alias("column_name", value_name)
    return agg.select(F.lit(table).alias("table"), stack).where(F.col(value_name) > 0)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls in required columns: (table, column_name, null_rows)."""
    out = []
    for name, df in tables.items():
        cols = required_columns(name)
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        out.append(_unpivot_counts(agg, name, cols, "null_rows"))
    return _union(out)


def _versions(df: DataFrame, table: str) -> DataFrame:
    """Distinct full rows (ids unpadded) with their repeat counts and key text."""
    d = unpadded(df, table)
    rows = d.groupBy(*d.columns).agg(F.count("*").alias("_copies"))
    return rows.withColumn("key_value", _key_value(table, PRIMARY_KEYS[table]))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values carried by two or more rows: (table, key_value, n_rows, n_versions)."""
    out = []
    for name, df in tables.items():
        v = _versions(df, name)
        g = (v.groupBy(*PRIMARY_KEYS[name]).agg(F.first("key_value").alias("key_value"),
                                                F.sum("_copies").alias("n_rows"), F.count("*").alias("n_versions"))
             .where(F.col("n_rows") > 1))
        out.append(g.select(F.lit(name).alias("table"), "key_value", "n_rows", "n_versions"))
    return _union(out)


def duplicate_report_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, distinct keys, keys with several versions."""
    out = []
    for name, df in tables.items():
        v = _versions(df, name)
        per_key = v.groupBy(*PRIMARY_KEYS[name]).agg(F.sum("_copies").alias("r"), F.count("*").alias("n"))
        out.append(per_key.agg(
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_distinct"),
            F.count("*").alias("n_keys"),
            F.count_if(F.col("n") >= 2).alias("n_multi_version_keys"),
        ).select(F.lit(name).alias("table"), "*"))
    return _union(out)


def _missing_parents(tables: dict[str, DataFrame], fk) -> DataFrame:
    """Child key values with no parent: (key columns..., n_rows), child pre-aggregated."""
    child = unpadded(tables[fk.child], fk.child)
    parent = unpadded(tables[fk.parent], fk.parent)
    cols = list(fk.columns)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    counts = child.where(present).groupBy(*cols).agg(F.count("*").alias("n_rows"))
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(fk.parent_columns, cols)]).distinct()
    return counts.join(keys, cols, "left_anti")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Single-column references without a parent: (table, column_name, value, n_rows)."""
    out = []
    for fk in FOREIGN_KEYS:
        if len(fk.columns) != 1 or fk.child not in tables or fk.parent not in tables:
            continue
        c = fk.columns[0]
        miss = _missing_parents(tables, fk)
        out.append(miss.select(F.lit(fk.child).alias("table"), F.lit(c).alias("column_name"),
                               F.col(c).cast("string").alias("value"), "n_rows"))
    return _union(out)


def check_composite_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Two-column references without a parent: (table, key_value, n_rows)."""
    out = []
    for fk in FOREIGN_KEYS:
        if len(fk.columns) != 2 or fk.child not in tables or fk.parent not in tables:
            continue
        miss = _missing_parents(tables, fk)
        out.append(miss.select(F.lit(fk.child).alias("table"),
                               _key_value(fk.child, list(fk.columns)).alias("key_value"), "n_rows"))
    return _union(out)


def check_enum(tables: dict[str, DataFrame]) -> DataFrame:
    """Values outside their closed label set: (table, column_name, value, n_rows)."""
    out = []
    for (t, c), labels in ENUMS.items():
        if t not in tables:
            continue
        bad = tables[t].where(F.col(c).isNotNull() & ~F.col(c).isin(labels))
        out.append(bad.groupBy(F.col(c).alias("value")).agg(F.count("*").alias("n_rows"))
                   .select(F.lit(t).alias("table"), F.lit(c).alias("column_name"), "value", "n_rows"))
    return _union(out)


def check_length(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer than its declared width: (table, column_name, n_rows)."""
    out = []
    for name, df in tables.items():
        cols = [(c, w) for (t, c), w in WIDTHS.items() if t == name]
        if not cols:
            continue
        agg = df.agg(*[F.count_if(F.char_length(F.rtrim(F.col(c))) > w).alias(c) for c, w in cols])
        out.append(_unpivot_counts(agg, name, [c for c, _ in cols], "n_rows"))
    return _union(out)


CHECKED_TYPES = {
    "date": ["match_date", "birth_date", "contract_start", "contract_end", "period_start", "period_end", "published"],
    "smallint": ["home_score", "away_score", "division", "shirt_number", "market_value", "goals", "assists",
                 "yellow_cards", "red_cards", "goals_conceded", "offer"],
    "bigint": ["article_id"],
}


def check_type(raw_line: DataFrame) -> DataFrame:
    """Raw text values that do not convert to the type of their column.

    ``raw_line`` holds feed lines as delivered: ``feed`` and ``fields``, an
    array of (column, value). Blanks around a value are ignored. Dates must
    read as yyyy-MM-dd and name a real day; integers are an optional sign and
    digits within the type's range. One scan checks every feed and column.
    Returns (table, column_name, value, n_rows).
    """
    cells = raw_line.select(F.col("feed").alias("table"), F.inline("fields").alias("column_name", "value"))
    text, column = F.col("value"), F.col("column_name")
    good = F.when(column.isin(CHECKED_TYPES["date"]), typed_date(text).isNotNull())
    for kind in ("smallint", "bigint"):
        good = good.when(column.isin(CHECKED_TYPES[kind]), typed_whole_number(text, kind).isNotNull())
    return (cells.where(F.col("value").isNotNull() & ~F.coalesce(good, F.lit(True)))
            .groupBy("table", "column_name", "value").agg(F.count("*").alias("n_rows")))


def check_date_order(tables: dict[str, DataFrame]) -> DataFrame:
    """Start not strictly before end: (table, key_value, start_date, end_date)."""
    out = []
    for name, (s, e) in DATE_ORDER.items():
        if name not in tables:
            continue
        d = unpadded(tables[name], name)
        bad = d.where(F.col(s).isNotNull() & F.col(e).isNotNull() & (F.col(s) >= F.col(e)))
        out.append(bad.select(F.lit(name).alias("table"),
                              _key_value(name, PRIMARY_KEYS[name]).alias("key_value"),
                              F.col(s).alias("start_date"), F.col(e).alias("end_date")).distinct())
    return _union(out)


def check_birth_date(tables: dict[str, DataFrame], as_of: dt.date) -> DataFrame:
    """Birth dates not before ``as_of``: (table, person_id, birth_date)."""
    out = []
    for name, idc in BIRTH_DATES.items():
        if name not in tables:
            continue
        bad = tables[name].where(F.col("birth_date") >= F.lit(as_of))
        out.append(bad.select(F.lit(name).alias("table"), trim_id(idc).alias("person_id"),
                              "birth_date").distinct())
    return _union(out)


def check_positive(player: DataFrame) -> DataFrame:
    """Market values present but not positive: (player_id, market_value)."""
    return (player.where(F.col("market_value") <= 0)
            .select(trim_id("player_id").alias("player_id"), "market_value").distinct())


def check_distinct_teams(match_result: DataFrame) -> DataFrame:
    """Match reports of a club playing itself."""
    return (match_result.where(F.col("home_team") == F.col("away_team"))
            .groupBy("match_date", "home_team", "recorded_at").agg(F.count("*").alias("n_rows")))


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, base_dir: str, names=None) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return {n: t.get(n) for n in (names or SCHEMAS)}


def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_not_null(_tables(spark, base_dir))


def check_primary_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_primary_key(_tables(spark, base_dir))


def duplicate_report_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_report_audit(_tables(spark, base_dir))


def check_foreign_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_foreign_key(_tables(spark, base_dir))


def check_composite_foreign_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_composite_foreign_key(_tables(spark, base_dir))


def check_enum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_enum(_tables(spark, base_dir))


def check_length_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_length(_tables(spark, base_dir))


def check_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_type(spark.read.parquet(table_path(base_dir, "raw_line")))


def check_date_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_date_order(_tables(spark, base_dir, list(DATE_ORDER)))


def check_birth_date_job(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    return check_birth_date(_tables(spark, base_dir, list(BIRTH_DATES)), as_of)


def check_positive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_positive(Tables(spark, base_dir).player)


def check_distinct_teams_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_distinct_teams(Tables(spark, base_dir).match_result)


# ---------------------------------------------------------------- result SQL
# DuckDB SQL; tables are views under their names. Built from the schema
# rules so each statement lists every table and column it covers.

def _dq(table: str, c: str) -> str:
    t = SCHEMAS[table][c].dataType.simpleString()
    if t == "date":
        return f"strftime({c}, '%Y-%m-%d')"
    if (table, c) in PERSON_IDS:
        return f"rtrim({c})"
    return f"CAST({c} AS VARCHAR)"


def _dq_key(table: str, cols) -> str:
    return "concat_ws('|', {})".format(", ".join(_dq(table, c) for c in cols))


def _dq_rows(table: str) -> str:
    cols = ", ".join(f"rtrim({f.name}) AS {f.name}" if (table, f.name) in PERSON_IDS else f.name
                     for f in SCHEMAS[table].fields)
    return f"SELECT {cols} FROM {table}"


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, count(*) AS null_rows FROM {t} "
    f"WHERE {c} IS NULL HAVING count(*) > 0"
    for t in SCHEMAS for c in required_columns(t))

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", {_dq_key(t, k)} AS key_value, count(*) AS n_rows, "
    f"count(DISTINCT r) AS n_versions FROM (SELECT *, x AS r FROM ({_dq_rows(t)}) x) "
    f"GROUP BY key_value HAVING count(*) > 1"
    for t, k in PRIMARY_KEYS.items())

DUPLICATE_REPORT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST(coalesce(sum(r), 0) AS BIGINT) AS n_rows, "
    f"CAST(coalesce(sum(v), 0) AS BIGINT) AS n_distinct, count(*) AS n_keys, "
    f"count_if(v >= 2) AS n_multi_version_keys FROM ("
    f"SELECT {_dq_key(t, k)} AS kv, count(*) AS r, count(DISTINCT x) AS v FROM ({_dq_rows(t)}) x GROUP BY kv)"
    for t, k in PRIMARY_KEYS.items())


def _fk_sql(fk) -> str:
    cc = ", ".join(_dq(fk.child, c) if (fk.child, c) in PERSON_IDS else c for c in fk.columns)
    pc = ", ".join(_dq(fk.parent, c) if (fk.parent, c) in PERSON_IDS else c for c in fk.parent_columns)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in fk.columns)
    return f"SELECT ({cc}) AS k, count(*) AS n_rows FROM {fk.child} WHERE {nn} AND ({cc}) NOT IN (SELECT ({pc}) FROM {fk.parent}) GROUP BY k"


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.child}' AS \"table\", '{fk.columns[0]}' AS column_name, CAST(k AS VARCHAR) AS value, n_rows "
    f"FROM ({_fk_sql(fk)})"
    for fk in FOREIGN_KEYS if len(fk.columns) == 1)

CHECK_COMPOSITE_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{fk.child}' AS \"table\", {_dq_key(fk.child, fk.columns)} AS key_value, count(*) AS n_rows "
    f"FROM {fk.child} WHERE {' AND '.join(c + ' IS NOT NULL' for c in fk.columns)} "
    f"AND ({', '.join(fk.columns)}) NOT IN (SELECT ({', '.join(fk.parent_columns)}) FROM {fk.parent}) "
    f"GROUP BY key_value"
    for fk in FOREIGN_KEYS if len(fk.columns) == 2)

CHECK_ENUM_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(x) for x in labels)}) GROUP BY {c}"
    for (t, c), labels in ENUMS.items())

CHECK_LENGTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", '{c}' AS column_name, count(*) AS n_rows FROM {t} "
    f"WHERE length(rtrim({c})) > {w} HAVING count(*) > 0"
    for (t, c), w in WIDTHS.items())

CHECK_DATE_ORDER_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS \"table\", {_dq_key(t, PRIMARY_KEYS[t])} AS key_value, "
    f"{s} AS start_date, {e} AS end_date FROM {t} WHERE {s} >= {e}"
    for t, (s, e) in DATE_ORDER.items())

CHECK_BIRTH_DATE_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS \"table\", rtrim({i}) AS person_id, birth_date FROM {t} "
    f"WHERE birth_date >= current_date"
    for t, i in BIRTH_DATES.items())

CHECK_POSITIVE_SQL = """
SELECT DISTINCT rtrim(player_id) AS player_id, market_value FROM player WHERE market_value <= 0"""

CHECK_DISTINCT_TEAMS_SQL = """
SELECT match_date, home_team, recorded_at, count(*) AS n_rows FROM match_result
WHERE home_team = away_team GROUP BY ALL"""
