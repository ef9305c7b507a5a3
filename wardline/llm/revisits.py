"""Resolving "not modified" revisit records of web archives.

A crawler that gets status 304 stores a revisit record without a body.  Each one is
matched to the latest earlier full response of the same canonical URL, its validators
are compared, and the stored headers are updated by those that a 304 may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.workspace import cut

#: Headers that a "not modified" answer updates; all others describe the stored body.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")

#: Starts the stand-in for a missing record id; no id holds this character.
_UNNAMED = "\x00"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port and fragment, with a path; null stays null."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.translate(F.regexp_extract(plain, r"^([^:/?]*://[^/?]*)", 1), _UPPER, _LOWER)
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    rest = F.regexp_extract(plain, r"^[^:/?]*://[^/?]*(.*)$", 1)
    rest = F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))
    return F.when(F.length(site) > 0, F.concat(site, rest)).otherwise(plain)


def header(headers: Column, name: str) -> Column:
    """Value of the first header of that name, in any case; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """``stored`` headers, of which those that may change are replaced by the ``update``'s."""
    none = F.array().cast("array<struct<name:string,value:string>>")
    new = F.filter(F.coalesce(update, none), lambda h: F.lower(h["name"]).isin(*PERMITTED))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(F.coalesce(stored, none), lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), new)


def _validation(stored: Column, asked: Column) -> Column:
    """Entity tags decide if both sides have one, else modification dates; without either, nothing speaks against."""
    bare = lambda tag: F.regexp_replace(tag, "^W/", "")
    return F.coalesce(
        bare(stored["etag"]) == bare(asked["etag"]), stored["modified"] == asked["modified"], F.lit(True))


def latest_responses(records: DataFrame) -> DataFrame:
    """``(record_id, url, date, response, matches)`` of every revisit record.

    ``response`` is the id of the latest full response of the same URL from an earlier
    time, null if there is none; ``matches`` tells whether the validators agree.
    Records are range-partitioned by URL and time and each partition hands its last
    response on, so that a URL with very many captures spans many tasks.
    """
    full = (F.col("record_type") == "response") & (F.col("status") == 200) & F.col("record_id").isNotNull()
    light = records.select(
        "record_id", canonical_url(F.col("target_uri")).alias("url"), F.col("date"), full.alias("full"),
        ((F.col("record_type") == "revisit") & (F.col("status") == 304)).alias("revisit"),
        F.struct(header(F.col("headers"), "etag").alias("etag"), header(F.col("headers"), "last-modified").alias("modified")).alias("validators"),
    ).where("(full or revisit) and url is not null and date is not null")
    keys = ["url", "date", "full", "record_id"]  # at one instant revisits come first: a response then is not earlier
    placed = cut(
        light.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id()))
    response = F.when(F.col("full"), F.struct("url", "date", "record_id", "validators"))
    ends = placed.groupBy("part").agg(F.max_by(response, F.when(F.col("full"), F.col("place"))).alias("end"))
    handed = ends.select("part", F.last("end", ignorenulls=True).over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("handed"))
    before = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    found = (
        placed.withColumn("own", F.last(response, ignorenulls=True).over(before)).where("revisit")
        .join(F.broadcast(handed), "part", "left").withColumn("found", F.coalesce("own", "handed"))
    )
    same = F.col("found.url") == F.col("url")
    return found.select(
        "record_id", "url", "date", F.when(same, F.col("found.record_id")).alias("response"),
        F.when(same, _validation(F.col("found.validators"), F.col("validators"))).alias("matches"))


def resolve_revisits(records: DataFrame, body: list[str]) -> DataFrame:
    """One row per revisit record: its outcome, and headers and ``body`` columns as a full response has them.

    ``records`` has ``record_id``, ``record_type``, ``target_uri``, ``date``, ``status``,
    ``headers`` (an array of name and value) and the ``body`` columns.  The outcome is
    ``resolved``, ``changed`` (validators differ) or ``missing`` (no earlier response);
    only resolved records get a body.  Revisits without URL or date are ``missing``.
    Records that share an id count as one; revisits without an id are all kept.
    """
    is_revisit = (F.col("record_type") == "revisit") & (F.col("status") == 304)
    # Revisits without an id go by what decides their answer: equal ones are answered alike.
    content = F.concat(F.lit(_UNNAMED), F.xxhash64("target_uri", "date", "headers").cast("string"))
    records = records.withColumn("record_id", F.when(is_revisit & F.col("record_id").isNull(), content).otherwise(F.col("record_id")))
    unnamed = F.col("record_id").startswith(_UNNAMED)
    revisits = records.where(is_revisit).select(
        "record_id", F.col("target_uri"), F.col("date"), F.col("headers").alias("update"),
        F.when(unnamed, F.monotonically_increasing_id()).alias("own")).dropDuplicates(["record_id", "own"])
    matched = latest_responses(records).groupBy("record_id").agg(
        F.min(F.struct("response", "matches")).alias("found"))
    stored = (
        records.where((F.col("record_type") == "response") & (F.col("status") == 200))
        .select(F.col("record_id").alias("response"), F.col("headers").alias("stored"), *body).dropDuplicates(["response"])
    )
    outcome = F.when(F.col("found.response").isNull(), "missing").when(F.col("found.matches"), "resolved").otherwise("changed")
    rows = revisits.join(matched, "record_id", "left").withColumn("outcome", outcome)
    rows = rows.withColumn("response", F.when(F.col("outcome") == "resolved", F.col("found.response")))
    return rows.join(stored, "response", "left").select(
        F.when(~unnamed, F.col("record_id")).alias("record_id"), "target_uri", "date", "outcome", F.col("found.response").alias("response"),
        F.when(F.col("outcome") == "resolved", merged_headers(F.col("stored"), F.col("update"))).alias("headers"), *body)
