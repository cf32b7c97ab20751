"""Resolve not-modified captures of a crawl to the response they stand for.

A ``revisit`` record has no body: the server said that the page had not changed. It stands
for the latest earlier full response of the same canonical URL, if their validators agree.
The resolved record has that response's body, and its headers updated by the permitted ones
of the revisit.

The as-of join goes by URL and day. What a day starts with is carried over from one row per
URL and day, so a URL that holds much of the crawl is spread over its days. A revisit
without an earlier response is ``no_original``; one whose validators differ, or of which
there is none to compare, is ``mismatch``. Neither gets a body. Records with a NULL URL or
date resolve to nothing. Of responses at one instant the one with the largest id counts,
and a revisit at that instant is later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Header fields that a not-modified response never changes.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """Lower-case host without ``www.`` or default port, no fragment, tracking or final slash."""
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][\w+.-]*://(?:[^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda x: (x != "") & ~x.rlike("^(utm_[a-z]+|ref|gclid|fbclid)(=|$)")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&")))
                    .otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Field names in lower case; of a repeated one the last value counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda x: F.lower(x["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(
        F.filter(entries, lambda x: F.lower(x["key"]) == name), -1)["value"]))


def _agree(a: Column, b: Column) -> Column:
    """Compare the strongest validator that both have: tag, payload digest or change time."""
    tag = lambda h: F.regexp_replace(F.try_element_at(h, F.lit("etag")), "^W/", "")
    same = [tag(a) == tag(b)] + [F.try_element_at(a, F.lit(name)) == F.try_element_at(b, F.lit(name))
                                 for name in ("warc-payload-digest", "last-modified")]
    return F.coalesce(*same, F.lit(False))


def resolve(records: DataFrame) -> DataFrame:
    """Every revisit with its ``outcome`` and, if resolved, ``original_id``, headers and body.

    ``records``: record_id, url, date, kind (``response`` or ``revisit``), headers, body.
    """
    keys = (records.where("kind in ('response', 'revisit')")
            .select("record_id", "date", "kind", _lower_names(F.col("headers")).alias("headers"),
                    canonical_url(F.col("url")).alias("page"), F.to_date("date").alias("day")))
    original = F.when(F.col("kind") == "response", F.struct("date", "record_id", "headers"))
    dated = keys.where("page is not null and date is not null").withColumn("original", original)
    days = dated.groupBy("page", "day").agg(
        F.max_by("original", F.when(F.col("kind") == "response", F.struct("date", "record_id"))).alias("last"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "day", F.last("last", ignorenulls=True).over(before).alias("carried"))
    order = Window.partitionBy("page", "day").orderBy("date", "kind", "record_id")
    today = dated.withColumn("today", F.last("original", ignorenulls=True).over(order)).where("kind = 'revisit'")
    matched = today.join(days, ["page", "day"]).select("record_id", F.coalesce("today", "carried").alias("found"))
    revisits = keys.where("kind = 'revisit'").select("record_id", "page", "date", "headers")
    judged = (revisits.join(matched, "record_id", "left")
              .withColumn("outcome", F.when(F.col("found").isNull(), "no_original")
                          .when(_agree(F.col("headers"), F.col("found.headers")), "resolved")
                          .otherwise("mismatch")))
    resolved = F.col("outcome") == "resolved"
    changed = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    kept = F.map_filter("found.headers", lambda name, _: ~F.map_contains_key(changed, name))
    bodies = records.where("kind = 'response'").select(F.col("record_id").alias("original_id"), "body")
    return (judged.select("record_id", "page", "date", "outcome",
                          F.when(resolved, F.col("found.record_id")).alias("original_id"),
                          F.when(resolved, F.map_concat(kept, changed)).otherwise(F.col("headers")).alias("headers"))
            .join(bodies, "original_id", "left"))
