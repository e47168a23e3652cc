"""Resolve "not modified" revisit records of web archives.

A crawler that is told that a page has not changed stores a revisit record:
the headers of the 304 response and no body. Such a record is completed from
the latest earlier full response of the same canonical URL, if their
validators agree. Headers of the 304 response replace the stored ones, except
those that describe the stored body or one connection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers of a 304 response that never replace stored ones.
BODY_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")
# Query parameters that mark where a visitor came from, not which page is meant.
TRACKING = r"(?i)^(utm_[a-z]+|fbclid|gclid|sessionid|phpsessid|jsessionid)="


def canonical_url(url: Column) -> Column:
    """The page that a URL names, without what does not change it.

    Scheme, "www.", default port, fragment, tracking parameters and a final
    slash are dropped, the host is lower-cased, parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    path = F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    query = F.regexp_extract(bare, r"\?(.*)$", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING)))
    return F.concat(host, F.regexp_replace(path, "/+$", ""), F.when(F.size(kept) > 0, F.concat(
        F.lit("?"), F.array_join(kept, "&"))).otherwise(F.lit("")))


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of repeated names the last counts. NULL becomes no headers."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))), lambda later: later["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.map_from_entries(F.array().cast("array<struct<key:string,value:string>>")))


def resolve_revisits(records: DataFrame, period_seconds: int = 30 * 86400) -> DataFrame:
    """Every revisit record with what it refers to.

    ``records`` has record_id, url, date (timestamp), type ("response" or
    "revisit"), status, headers (map of strings) and body. The result has
    record_id, url, date, refers_to, outcome, headers and body. ``outcome`` is
    "resolved"; "changed" if ETag, or else Last-Modified, differ, so that the
    body would be another one; or "missing" if no full response came before.
    Only resolved records have headers and a body. Of responses with the same
    time the largest record id counts; a response at the very time of the
    revisit counts as earlier. Records without URL or date resolve to "missing".

    The search for the latest response runs by URL and period of time. What a
    period starts with is carried over from the periods before it, so a page
    fetched very often is spread over many tasks. Bodies take no part in it
    and are joined by record id at the end.
    """
    slim = records.where("type = 'revisit' or (type = 'response' and status = 200)").select(
        "record_id", "url", "date", "type", canonical_url(F.col("url")).alias("page"),
        _lower_keys(F.col("headers")).alias("headers"),
        F.floor(F.unix_seconds("date") / period_seconds).alias("period"))
    known = slim.where("page is not null and date is not null")
    response = F.when(F.col("type") == "response", F.struct("date", "record_id", F.struct(
        F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified")).alias("marks")))
    events = known.withColumn("_full", response)
    # max() over (date, id) is the latest; partial sums keep one row per page and period.
    latest = events.groupBy("page", "period").agg(F.max("_full").alias("_last"))
    carried = latest.select("page", "period", F.max("_last").over(
        Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    upto = Window.partitionBy("page", "period").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_within", F.max("_full").over(upto)).where("type = 'revisit'").join(
        carried, ["page", "period"]).withColumn("source", F.coalesce("_within", "_carried"))
    etag, modified = F.col("headers")["etag"], F.col("headers")["last-modified"]
    weak = lambda tag: F.regexp_replace(tag, "^W/", "")
    differs = F.when(etag.isNotNull() & F.col("source.marks.etag").isNotNull(), weak(etag) != weak(F.col("source.marks.etag"))
                     ).otherwise(F.coalesce(modified != F.col("source.marks.modified"), F.lit(False)))
    judged = found.select("record_id", "url", "date", "headers", F.col("source.record_id").alias("refers_to"), F.when(
        F.col("source").isNull(), "missing").when(differs, "changed").otherwise("resolved").alias("outcome"))
    lost = slim.where("type = 'revisit' and (page is null or date is null)").select(
        "record_id", "url", "date", "headers", F.lit(None).cast(records.schema["record_id"].dataType).alias("refers_to"),
        F.lit("missing").alias("outcome"))
    revisits = judged.unionByName(lost)
    stored = records.where("type = 'response' and status = 200").select(
        F.col("record_id").alias("_source"), _lower_keys(F.col("headers")).alias("_stored"), F.col("body").alias("_body"))
    fresh = F.map_filter("headers", lambda name, _: ~name.isin(*BODY_HEADERS))
    merged = F.map_concat(F.map_filter("_stored", lambda name, _: ~F.array_contains(F.map_keys(fresh), name)), fresh)
    return revisits.join(stored, (F.col("outcome") == "resolved") & (F.col("refers_to") == F.col("_source")), "left").select(
        "record_id", "url", "date", "refers_to", "outcome",
        F.when(F.col("outcome") == "resolved", merged).alias("headers"), F.col("_body").alias("body"))
