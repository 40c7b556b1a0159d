"""Column expressions used across the jobs."""

from pitchline.functions.columns import (
    date_text,
    key_text,
    month_day,
    normalize_text,
    points,
    result_letter,
    trim_id,
    typed_date,
    typed_instant,
    typed_whole_number,
    utc_date,
    word_count,
)

__all__ = [
    "date_text", "key_text", "month_day", "normalize_text", "points",
    "result_letter", "trim_id", "typed_date", "typed_instant",
    "typed_whole_number", "utc_date", "word_count",
]
