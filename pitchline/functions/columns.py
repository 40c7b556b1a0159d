"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_id(c: str | Column) -> Column:
    """A person id without its trailing blanks (fixed-width codes are padded)."""
    return F.rtrim(F.col(c) if isinstance(c, str) else c)


def month_day(c: str | Column) -> Column:
    """Month and day of a date as one comparable number, e.g. 8 Aug -> 808."""
    d = F.col(c) if isinstance(c, str) else c
    return F.month(d) * 100 + F.dayofmonth(d)


def utc_date(c: str | Column) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    ts = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(ts)
    day = F.expr("86400000000")
    days = (micros - F.pmod(micros, day)) / day
    return F.date_from_unix_date(days.cast("int"))


def date_text(c: str | Column) -> Column:
    """A date as yyyy-MM-dd text, year padded to four digits."""
    d = F.col(c) if isinstance(c, str) else c
    return F.date_format(d, "yyyy-MM-dd")


def normalize_text(c: str | Column) -> Column:
    """Lower-cased text with every whitespace run replaced by one space."""
    s = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(s), r"(?U)\s+", " ")


def word_count(c: str | Column) -> Column:
    """Number of maximal runs of non-whitespace characters."""
    s = F.col(c) if isinstance(c, str) else c
    return F.regexp_count(s, F.lit(r"(?U)\S+"))


def points(scored: Column, conceded: Column) -> Column:
    """League points a side takes from one match: 3 a win, 1 a draw."""
    return F.when(scored > conceded, 3).when(scored == conceded, 1).otherwise(0)


def result_letter(scored: Column, conceded: Column) -> Column:
    return F.when(scored > conceded, "W").when(scored == conceded, "D").otherwise("L")


def key_text(*cols: Column) -> Column:
    """Key values joined by '|' for violation reports."""
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def typed_date(text: Column) -> Column:
    """A date delivered as yyyy-MM-dd text, blanks around it ignored; null if it names no real day."""
    t = F.trim(text)
    return F.when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def typed_whole_number(text: Column, kind: str) -> Column:
    """An optional sign and ASCII digits as integer type ``kind``, blanks around them ignored; null if out of range."""
    t = F.trim(text)
    return F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast(kind))


def typed_instant(text: Column) -> Column:
    """A UTC time delivered as yyyy-MM-dd HH:mm:ss with up to six decimals, blanks around it ignored; else null."""
    t = F.trim(text)
    day = typed_date(F.substring(t, 1, 10))
    clock = [F.substring(t, at, 2).try_cast("bigint") for at in (12, 15, 18)]
    micros = F.rpad(F.regexp_extract(t, r"\.([0-9]+)\z", 1), 6, "0").try_cast("bigint")
    seconds = F.unix_date(day).cast("bigint") * 86400 + clock[0] * 3600 + clock[1] * 60 + clock[2]
    real = (t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z")
            & (clock[0] < 24) & (clock[1] < 60) & (clock[2] < 60))
    return F.when(real, F.timestamp_micros(seconds * 1000000 + micros))
