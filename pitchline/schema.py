"""Declared schema of the eleven football tables, with their rules as data.

Every rule the validation, loading and referential jobs enforce is listed
here once: column types, required columns, widths, closed label sets,
primary keys, foreign keys and date-order pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S = T.StringType()
SH = T.ShortType()
I = T.IntegerType()
L = T.LongType()
D = T.DateType()
TS = T.TimestampType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "competition": _struct(
        ("zone_name", S), ("division", SH), ("kind", S),
        ("season_start", D), ("season_end", D), ("name", S)),
    "stadium": _struct(("name", S), ("city", S), ("capacity", I)),
    "coach": _struct(
        ("coach_id", S), ("first_name", S), ("last_name", S),
        ("birth_date", D), ("nationality", S)),
    "team": _struct(
        ("name", S), ("founded", D), ("stadium", S), ("city", S), ("coach_id", S)),
    "player": _struct(
        ("player_id", S), ("first_name", S), ("last_name", S), ("birth_date", D),
        ("nationality", S), ("shirt_number", SH), ("role", S), ("market_value", SH),
        ("team", S), ("contract_start", D), ("contract_end", D)),
    "player_stat": _struct(
        ("period_start", D), ("player_id", S), ("period_end", D), ("goals", SH),
        ("assists", SH), ("yellow_cards", SH), ("red_cards", SH), ("goals_conceded", SH)),
    "transfer": _struct(
        ("player_id", S), ("team", S), ("status", S), ("offer", SH), ("reported_at", TS)),
    "match_result": _struct(
        ("match_date", D), ("home_team", S), ("away_team", S), ("home_score", SH),
        ("away_score", SH), ("zone_name", S), ("division", SH), ("recorded_at", TS)),
    "referee": _struct(
        ("referee_id", S), ("first_name", S), ("last_name", S), ("birth_date", D),
        ("nationality", S), ("licence_level", SH)),
    "officiating": _struct(
        ("referee_id", S), ("match_date", D), ("home_team", S), ("role", S)),
    "article": _struct(
        ("article_id", L), ("published", D), ("body", S), ("author", S), ("team", S)),
}

# Tables beside the eleven that are loaded and checked: they are only read.
SUPPLEMENTS: dict[str, T.StructType] = {
    "valuation": _struct(("player_id", S), ("valued_on", D), ("market_value", I)),
    "request": _struct(("request_id", L), ("menu_item", SH), ("zone_name", S),
                       ("start_year", I), ("argument", S)),
    "raw_line": _struct(("line_id", L), ("feed", S),
                        ("fields", T.ArrayType(_struct(("column", S), ("value", S))))),
}

# Tables in load order: every parent comes before its children.
LOAD_ORDER = [
    "competition", "stadium", "coach", "referee", "team", "player", "article",
    "player_stat", "transfer", "match_result", "officiating",
]

# Columns that may hold nulls; every other column is required.
OPTIONAL = {
    ("team", "founded"), ("team", "coach_id"),
    ("player", "market_value"), ("player", "team"),
    ("player", "contract_start"), ("player", "contract_end"),
    ("player_stat", "goals_conceded"),
}

# Person ids are fixed-width codes: trailing blanks carry no meaning.
PERSON_IDS = {
    ("coach", "coach_id"), ("team", "coach_id"), ("player", "player_id"),
    ("player_stat", "player_id"), ("transfer", "player_id"),
    ("referee", "referee_id"), ("officiating", "referee_id"),
}

PRIMARY_KEYS: dict[str, list[str]] = {
    "competition": ["zone_name", "division"],
    "stadium": ["name", "city"],
    "coach": ["coach_id"],
    "team": ["name"],
    "article": ["article_id"],
    "player": ["player_id"],
    "player_stat": ["period_start", "player_id"],
    "transfer": ["player_id", "team"],
    "match_result": ["match_date", "home_team"],
    "referee": ["referee_id"],
    "officiating": ["referee_id", "match_date", "home_team"],
}

# Declared text widths in characters (trailing blanks do not count).
WIDTHS: dict[tuple[str, str], int] = {
    ("coach", "coach_id"): 16, ("team", "coach_id"): 16, ("player", "player_id"): 16,
    ("player_stat", "player_id"): 16, ("transfer", "player_id"): 16,
    ("referee", "referee_id"): 16, ("officiating", "referee_id"): 16,
    ("coach", "first_name"): 20, ("coach", "last_name"): 20,
    ("player", "first_name"): 20, ("player", "last_name"): 20,
    ("referee", "first_name"): 20, ("referee", "last_name"): 20,
    ("competition", "name"): 20,
    ("coach", "nationality"): 30, ("player", "nationality"): 30,
    ("referee", "nationality"): 30,
    ("competition", "zone_name"): 30, ("match_result", "zone_name"): 30,
    ("team", "name"): 30, ("player", "team"): 30, ("article", "team"): 30,
    ("transfer", "team"): 30, ("match_result", "home_team"): 30,
    ("match_result", "away_team"): 30, ("officiating", "home_team"): 30,
    ("stadium", "city"): 40, ("team", "city"): 40, ("article", "author"): 40,
    ("stadium", "name"): 50, ("team", "stadium"): 50,
}

# Closed label sets of the four enumerated columns.
PLAYER_ROLES = ["POR", "DIF", "CEN", "ATT"]  # goalkeeper, defender, midfielder, forward
TRANSFER_STATUSES = ["SALTATO", "FAKE", "POSSIBILE", "EFFETTUATO"]  # fell through, fake, possible, completed
COMPETITION_KINDS = ["LEGA", "COPPA", "TORNEOINT"]  # league, cup, international
OFFICIAL_ROLES = ["DIR", "GL", "VAR", "QUARTO"]  # referee, assistant, video, fourth official

ENUMS: dict[tuple[str, str], list[str]] = {
    ("player", "role"): PLAYER_ROLES,
    ("transfer", "status"): TRANSFER_STATUSES,
    ("competition", "kind"): COMPETITION_KINDS,
    ("officiating", "role"): OFFICIAL_ROLES,
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    on_delete: str = "no action"
    on_update: str = "no action"


FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("team", ("coach_id",), "coach", ("coach_id",), on_delete="set null"),
    ForeignKey("team", ("stadium", "city"), "stadium", ("name", "city"), on_update="cascade"),
    ForeignKey("article", ("team",), "team", ("name",)),
    ForeignKey("player", ("team",), "team", ("name",), on_delete="cascade"),
    ForeignKey("player_stat", ("player_id",), "player", ("player_id",)),
    ForeignKey("transfer", ("player_id",), "player", ("player_id",)),
    ForeignKey("transfer", ("team",), "team", ("name",)),
    ForeignKey("match_result", ("home_team",), "team", ("name",)),
    ForeignKey("match_result", ("away_team",), "team", ("name",)),
    ForeignKey("match_result", ("zone_name", "division"), "competition", ("zone_name", "division")),
    ForeignKey("officiating", ("referee_id",), "referee", ("referee_id",)),
    ForeignKey("officiating", ("match_date", "home_team"), "match_result", ("match_date", "home_team")),
]

# Start/end pairs whose start must come strictly before the end.
DATE_ORDER: dict[str, tuple[str, str]] = {
    "player": ("contract_start", "contract_end"),
    "player_stat": ("period_start", "period_end"),
    "competition": ("season_start", "season_end"),
}

# Birth dates that must lie before the reference day.
BIRTH_DATES: dict[str, str] = {"coach": "coach_id", "player": "player_id", "referee": "referee_id"}


def required_columns(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table].fields if (table, f.name) not in OPTIONAL]


def person_id_columns(table: str) -> list[str]:
    return [c for (t, c) in PERSON_IDS if t == table]
