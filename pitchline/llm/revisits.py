"""Web-archive revisit records resolved to the response they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Its content is that of the latest earlier full response for the same canonical
address, provided that the validators agree; a few headers of the revisit
replace those of the response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that a "304 Not Modified" answer may update in a stored response (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical_url(url: Column) -> Column:
    """An address without fragment and default port, scheme and host in lower case, with a path."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substr(bare, F.length(host) + 1)
    host = F.regexp_replace(F.regexp_replace(host, "^(http://.*):80$", "$1"), "^(https://.*):443$", "$1")
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _one_of_each(headers: Column) -> Column:
    """Headers by lower-case name. The values of a repeated header are joined by commas, in the order of their names as given."""
    entries = F.array_sort(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    values = lambda name: F.transform(F.filter(entries, lambda e: (F.lower(e["key"]) == name) & e["value"].isNotNull()),
                                      lambda e: e["value"])
    return F.map_from_arrays(names, F.transform(names, lambda name: F.when(
        F.size(values(name)) > 0, F.array_join(F.array_distinct(values(name)), ", "))))


def resolve_revisits(captures: DataFrame, slice_seconds: int = 86_400) -> DataFrame:
    """The response behind every revisit: (capture_id, response_id, outcome, headers).

    ``captures`` has capture_id, url, captured_at (timestamp), revisit
    (boolean) and headers (map, names in any case). Different values of a
    header that is named more than once are joined by commas. ``outcome`` is
    "resolved"; "changed" if the latest earlier response has another ETag, or,
    where either has none, another Last-Modified; or "missing" without an
    earlier response. Only resolved revisits have a response_id and headers.
    Of responses at one moment the greatest capture_id counts; one at the
    revisit's own moment is not earlier. Revisits without address or time are
    missing; other incomplete records are ignored.

    Each address is searched in slices of time, with the last response of
    earlier slices carried in, so an address captured very often does not
    gather in one task. Bodies are not read.
    """
    at = F.unix_micros("captured_at")
    c = captures.select("capture_id", canonical_url(F.col("url")).alias("url"), at.alias("at"), "revisit",
                        _one_of_each(F.col("headers")).alias("headers"))
    c = c.withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))
    usable = c.where(F.col("url").isNotNull() & F.col("at").isNotNull())
    response = F.when(~F.col("revisit"), F.struct("at", "capture_id", F.map_entries("headers").alias("headers")))

    # The last response of each slice, carried over the later slices of the address.
    ends = usable.groupBy("url", "slice").agg(F.max(response).alias("last"))
    earlier = Window.partitionBy("url").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("url", "slice", F.max("last").over(earlier).alias("carried"))
    inside = Window.partitionBy("url", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = usable.withColumn("near", F.max(response).over(inside)).where("revisit")
    found = near.join(carried, ["url", "slice"]).withColumn("r", F.coalesce("near", "carried"))

    old = F.map_from_entries(F.col("r")["headers"])
    tags = [F.regexp_replace(h["etag"], "^W/", "") for h in (F.col("headers"), old)]
    dates = [h["last-modified"] for h in (F.col("headers"), old)]
    same = F.when(tags[0].isNotNull() & tags[1].isNotNull(), tags[0] == tags[1]).otherwise(
        F.coalesce(dates[0] == dates[1], F.lit(True)))
    outcome = F.when(F.col("r").isNull(), "missing").when(same, "resolved").otherwise("changed")
    new = F.map_filter("headers", lambda k, v: k.isin(UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(new), k)), new)
    done = found.withColumn("outcome", outcome).select(
        "capture_id", F.when(F.col("outcome") == "resolved", F.col("r")["capture_id"]).alias("response_id"), "outcome",
        F.when(F.col("outcome") == "resolved", merged).alias("headers"))
    lost = c.where(F.col("revisit") & (F.col("url").isNull() | F.col("at").isNull()))
    kinds = {f.name: f.dataType for f in done.schema}
    return done.unionByName(lost.select("capture_id", F.lit(None).cast(kinds["response_id"]).alias("response_id"),
                                        F.lit("missing").alias("outcome"), F.lit(None).cast(kinds["headers"]).alias("headers")))
