"""Not-modified captures of a web crawl, resolved to the response they confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

#: Query parameters that name where a visitor came from, not what the page is.
TRACKING_PARAMETERS = ("fbclid", "gclid", "msclkid", "ref", "utm_campaign", "utm_content", "utm_medium", "utm_source", "utm_term")

#: Headers that describe one message or its body; a not-modified response leaves
#: the stored ones as they are. All others it updates.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade", "warc-payload-digest",
)


def canonical_url(url: Column) -> Column:
    """One form for the addresses of one page.

    The scheme, a leading www., default ports, fragments, tracking parameters
    and slashes at the path's end go; the host is lower-cased and parameters
    are sorted. Null stays null.
    """
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*).*$"
    part = lambda group: F.regexp_extract(F.trim(url), pattern, group)
    host = F.regexp_replace(F.lower(part(1)), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(part(2), "/+$", "")
    parameters = F.filter(
        F.array_sort(F.split(part(3), "&")),
        lambda p: (p != "") & ~F.lower(F.substring_index(p, "=", 1)).isin(*TRACKING_PARAMETERS),
    )
    query = F.when(F.size(parameters) > 0, F.concat(F.lit("?"), F.array_join(parameters, "&"))).otherwise("")
    return F.when(url.isNotNull(), F.concat(host, path, query))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve each 304 response to the latest earlier full response of its page.

    ``captures`` has capture_id, url, captured_at (timestamp), status and
    headers (a map of text); other columns are ignored. Returns one row per row
    of status 304: capture_id, canonical_url, captured_at, refers_to and
    refers_at (the latest 200 of the same canonical URL from strictly before,
    of equally late ones that with the largest id), validator, resolved and
    headers. The validator is the strongest that both sides have: etag (a weak
    one equals its strong form), then last-modified, then none. A revisit is
    resolved if that validator is equal, or if it carries none at all. Then its headers are the stored
    ones, updated by the revisit's except for KEPT_HEADERS; otherwise they are
    null. Header names are lower-cased; of a repeated one the last counts. A
    capture without address or time is never referred to and stays unresolved.

    Captures are range-partitioned by page and time, so a page with any number
    of captures is spread over tasks; each task passes only its last full
    response of a page on to later ones.
    """
    checkpoint_root(captures.sparkSession)
    rows = (
        captures.where("status IN (200, 304)")
        .select(
            "capture_id",
            canonical_url(F.col("url")).alias("page"),
            F.col("captured_at").cast("timestamp").alias("captured_at"),
            (F.col("status") == 304).alias("revisit"),
            _lowered(F.col("headers")).alias("headers"),
        )
        .repartitionByRange("page", "captured_at")
        .withColumn("task", F.spark_partition_id())
        .checkpoint()
    )
    known = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    full = F.when(~F.col("revisit") & known, F.struct("captured_at", "capture_id", "headers"))
    # Maps can't be compared, so the latest response is picked by time and id alone.
    order = F.struct("captured_at", "capture_id")
    earlier = Window.partitionBy("task", "page").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumn("near", F.max_by(full, F.when(full.isNotNull(), order)).over(earlier)).where("revisit")

    last = rows.where(full.isNotNull()).groupBy("page", "task").agg(F.max_by(full, order).alias("last"))
    tasks = rows.where(known).groupBy("page").agg(F.min("task").alias("low"), F.max("task").alias("high")).where("low < high")
    places = tasks.select("page", F.explode(F.sequence("low", "high")).alias("task"))  # two pages at most for each task
    before = Window.partitionBy("page").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    passed_on = places.join(last, ["page", "task"], "left").withColumn("far", F.last("last", ignorenulls=True).over(before))

    stored = F.coalesce("near", "far")
    matched = seen.join(passed_on.select("page", "task", "far"), ["page", "task"], "left").withColumn("stored", stored)
    etag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    own, old = F.col("headers"), F.col("stored.headers")
    by_etag = etag(own).isNotNull() & etag(old).isNotNull()
    by_time = own["last-modified"].isNotNull() & old["last-modified"].isNotNull()
    bare = own["etag"].isNull() & own["last-modified"].isNull()
    same = F.when(by_etag, etag(own) == etag(old)).when(by_time, own["last-modified"] == old["last-modified"]).otherwise(bare)
    resolved = F.col("stored").isNotNull() & same
    return matched.select(
        "capture_id",
        F.col("page").alias("canonical_url"),
        "captured_at",
        F.col("stored.capture_id").alias("refers_to"),
        F.col("stored.captured_at").alias("refers_at"),
        F.when(F.col("stored").isNull(), None).when(by_etag, "etag").when(by_time, "last-modified").otherwise("none").alias("validator"),
        resolved.alias("resolved"),
        F.when(resolved, merged_headers(old, own)).alias("headers"),
    )


def _lowered(headers: Column) -> Column:
    return _last_values(F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value"))))


def merged_headers(stored: Column, fresh: Column) -> Column:
    """Stored headers, updated by those of a not-modified response that may change them."""
    allowed = F.map_filter(fresh, lambda name, _: ~name.isin(*KEPT_HEADERS))
    return _last_values(F.concat(F.map_entries(stored), F.map_entries(allowed)))


def _last_values(entries: Column) -> Column:
    """A map of name-value pairs in which the last value of a name counts; null is empty."""
    entries = F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = lambda name: F.element_at(F.filter(entries, lambda e: e["key"] == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, last))
