"""Completing not-modified revisit records of web archives.

A crawler that gets the answer "not modified" stores no page, only a revisit
record. Each revisit is joined as of its capture time to the latest earlier full
response for the same canonical URL. If the validators agree, it takes over
that response's body, and its headers with the updates that such an answer may
carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a not-modified answer may update, in lower case.
UPDATABLE_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]
TRACKING_PARAMETERS = "^(utm_[^=]*|gclid|fbclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """The URL without scheme, leading www, default port, fragment, tracking parameters or closing slash; host in lower case, parameters sorted."""
    part = lambda n: F.regexp_extract(url, "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)(?:\\?([^#]*))?", n)
    host = F.regexp_replace(F.lower(part(1)), "^www\\.|:(80|443)$", "")
    parameters = F.sort_array(F.filter(F.split(part(3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETERS)))
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise("")
    return F.concat(host, F.regexp_replace(part(2), "/+$", ""), query)


def _header(headers: str, name: str) -> Column:
    """The first value of a header field, whatever its case; null without one."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _latest_before(records: DataFrame) -> DataFrame:
    """For each URL and second with a capture, the latest full response before that second.

    Captures of one second are one point, so an URL has at most 86,400 points a
    day. Each day is searched by itself; where it has no earlier response, the
    last one of the days before it counts, from one row per URL and day.
    """
    full = F.when((F.col("kind") == "response") & (F.col("status") == 200), F.col("record_id"))
    points = records.groupBy("page", "second").agg(F.max(full).alias("response")).withColumn("day", F.floor(F.col("second") / 86400))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    same_day = F.last("response", ignorenulls=True).over(earlier(Window.partitionBy("page", "day").orderBy("second")))
    days = points.groupBy("page", "day").agg(F.max_by("response", F.when(F.col("response").isNotNull(), F.col("second"))).alias("last"))
    carried = days.select("page", "day", F.last("last", ignorenulls=True).over(earlier(Window.partitionBy("page").orderBy("day"))).alias("carried"))
    return points.withColumn("same_day", same_day).join(carried, ["page", "day"]).select("page", "second", F.coalesce("same_day", "carried").alias("original_id"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url``, ``captured_at``, ``original_id``, ``outcome``, ``headers`` and ``body``.

    ``records`` has the columns record_id (unique), url, captured_at, kind
    ('response' or 'revisit'), status, headers (name and value of each field)
    and body; others are ignored. Outcomes: ``resolved``; ``changed`` if a
    validator differs (the entity tag, or without one on both sides the time of
    last change); ``unverified`` if the two have no validator in common;
    ``no response`` without an earlier full response, with a null URL or
    without a capture time. Only resolved revisits get a body; the others keep
    their own headers. Of several responses in one second the largest record_id
    counts.
    """
    named = records.withColumns({"page": canonical_url(F.col("url")), "second": F.unix_timestamp("captured_at")})
    revisits = named.filter("kind = 'revisit'").select("record_id", "url", "captured_at", "page", "second", "headers")
    found = revisits.join(_latest_before(named.filter("page is not null and second is not null")), ["page", "second"], "left")
    originals = records.filter("kind = 'response' and status = 200").select(F.col("record_id").alias("original_id"), F.col("headers").alias("old_headers"), F.col("body"))
    both = found.join(originals, "original_id", "left")

    tag = lambda headers: F.regexp_replace(_header(headers, "etag"), "^W/", "")
    same = F.coalesce(tag("headers") == tag("old_headers"), _header("headers", "last-modified") == _header("old_headers", "last-modified"))
    outcome = F.when(F.col("original_id").isNull(), "no response").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    updates = F.filter(F.coalesce("headers", F.array().cast("array<struct<name:string,value:string>>")), lambda h: F.lower(h["name"]).isin(UPDATABLE_HEADERS))
    names = F.transform(updates, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("old_headers", lambda h: ~F.array_contains(names, F.lower(h["name"]))), updates)
    resolved = F.col("outcome") == "resolved"
    return both.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "original_id", "outcome", F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("body")).alias("body")
    )
