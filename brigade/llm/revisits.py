"""Give web-archive revisit records the page they stand for.

A crawler that asks for a page again may be told "304 Not Modified" and then
stores only headers. Each such revisit takes the body of the latest earlier
full response for the same canonical URL, provided that the validators agree,
and that response's headers, renewed by those which a 304 answer may change.

The as-of join runs on narrow rows without bodies. Time is cut into slots; a
slot's last full response comes from a partial aggregate and is carried on to
later slots, so one URL with very many captures is spread over many tasks.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a 304 answer sends to renew a stored response.
RENEWED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str | Column) -> Column:
    """One key for the addresses of a page: scheme, ``www.``, default port, fragment, letter case of the host,
    trailing slash and the order of query arguments don't count. Null gives null."""
    whole = F.regexp_replace(F.trim(F.col(url) if isinstance(url, str) else url), "#.*$", "")
    whole = F.regexp_replace(whole, "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(whole, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(whole, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(whole, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def lower_names(headers: Column) -> Column:
    """The header map with lower-case names; of names that then agree the first counts. Null gives an empty map."""
    entries = F.coalesce(F.map_entries(headers), F.expr("CAST(array() AS array<struct<key: string, value: string>>)"))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    first = lambda name: F.filter(entries, lambda e: F.lower(e["key"]) == name)[0]["value"]
    return F.map_from_entries(F.transform(names, lambda name: F.struct(name.alias("key"), first(name).alias("value"))))


def _validators(headers: Column) -> list[Column]:
    named = lower_names(headers)
    return [F.regexp_replace(F.try_element_at(named, F.lit("etag")), "^W/", "").alias("etag"),
            F.try_element_at(named, F.lit("last-modified")).alias("modified")]


def latest_earlier(captures: DataFrame) -> DataFrame:
    """Add ``source``, the latest full response of the same ``page`` captured before each row, null if there is none.

    ``captures`` has ``record_id``, ``page``, ``at`` (microseconds), ``full``, ``etag`` and ``modified``. Of full
    responses captured at the same time the one with the largest id counts.
    """
    span = captures.agg(F.count(F.lit(1)), F.min("at"), F.max("at")).first()
    width = max(1, ((span[2] or 0) - (span[1] or 0)) // max(1, isqrt(span[0])) + 1)
    slots = captures.withColumn("slot", F.floor((F.col("at") - F.lit(span[1] or 0)) / width))
    response = F.when(F.col("full"), F.struct("at", "record_id", "etag", "modified"))
    earlier_slots = Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.groupBy("page", "slot").agg(F.max_by(response, F.when(F.col("full"), F.struct("at", "record_id"))).alias("last"))
    carried = carried.select("page", "slot", F.last("last", ignorenulls=True).over(earlier_slots).alias("carried"))
    before = Window.partitionBy("page", "slot").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = slots.withColumn("near", F.max(response).over(before))
    return near.join(carried, ["page", "slot"]).withColumn("source", F.coalesce("near", "carried")).drop("near", "carried", "slot")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: its columns with ``headers`` and ``body`` filled in, ``source_id`` and ``state``.

    ``records`` needs ``record_id``, ``url``, ``captured_at``, ``status``,
    ``headers`` (map) and ``body``; other columns stay. Full responses have
    status 200, revisits 304. ``state`` is

    - ``resolved``: entity tags agree, or without a pair of them the modification dates do,
    - ``changed``: the latest earlier response has other validators,
    - ``unchecked``: it shares no kind of validator with the revisit,
    - ``no_response``: there is no earlier full response, or the revisit lacks a URL or a time.

    Only resolved revisits get a body and renewed headers; the others keep
    their own. Repeated revisits stay; of repeated responses one is used.
    """
    records = records.drop("source_id", "state")
    narrow = records.select("record_id", canonical_url("url").alias("page"), F.unix_micros("captured_at").alias("at"),
                            (F.col("status") == 200).alias("full"), *_validators(F.col("headers")),
                            (F.col("status") == 304).alias("revisit"))
    narrow = narrow.where("page IS NOT NULL AND at IS NOT NULL AND record_id IS NOT NULL AND (full OR revisit)")
    same = F.when(F.col("etag").isNotNull() & F.col("source.etag").isNotNull(), F.col("etag") == F.col("source.etag")).otherwise(
        F.col("modified") == F.col("source.modified"))
    state = F.when(F.col("source").isNull(), "no_response").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    found = latest_earlier(narrow).where("revisit").select(
        F.col("record_id").alias("_of"), F.col("source.record_id").alias("source_id"), state.alias("state"))
    found = found.groupBy("_of").agg(F.min(F.struct("source_id", "state")).alias("_found"))
    revisits = records.where("status = 304").join(found, F.col("record_id") == F.col("_of"), "left").select(
        *records.columns, "_found.source_id", F.coalesce("_found.state", F.lit("no_response")).alias("state"))
    bodies = records.where("status = 200").select(
        F.col("record_id").alias("_source"), lower_names(F.col("headers")).alias("_headers"), F.col("body").alias("_body")).dropDuplicates(["_source"])
    joined = revisits.join(bodies, (F.col("source_id") == F.col("_source")) & (F.col("state") == "resolved"), "left")
    renewed = F.map_filter(lower_names(F.col("headers")), lambda name, _: name.isin(*RENEWED_HEADERS))
    stored = F.map_filter("_headers", lambda name, _: ~F.map_contains_key(renewed, name))
    taken = F.col("_source").isNotNull()
    return joined.withColumns({
        "headers": F.when(taken, F.map_concat(stored, renewed)).otherwise(F.col("headers")),
        "body": F.when(taken, F.col("_body")).otherwise(F.col("body")),
    }).drop("_source", "_headers", "_body")
