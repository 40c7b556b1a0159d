"""pitchline: football statistics as Spark jobs.

Season calendars, league tables, cup winners, transfer-rumour analyses,
news and officiating reports, schema validation and referential actions
over eleven football tables, written with the DataFrame API.
"""

__version__ = "0.1.0"
