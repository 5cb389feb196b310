from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ledgerlens.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "capture_id long, url string, captured_at timestamp, status int, headers map<string,string>, page string, task int"
DAY = datetime(2024, 1, 1)


def captures(spark, rows):
    at = lambda d: None if d is None else DAY + timedelta(days=d)
    return spark.createDataFrame([(i, u, at(d), s, h, "own", None) for i, u, d, s, h in rows], SCHEMA)


def test_resolution_by_hand(spark):
    rows = [
        (1, "http://www.A.com/x/", 0, 200, {"ETag": '"1"', "Content-Length": "9", "X": "old"}),
        (2, "https://a.com/x#top", 1, 304, {"etag": 'W/"1"', "Content-Length": "0", "x": "new"}),
        (3, "a.com/x?utm_source=f", 2, 200, {"ETag": '"2"', "Last-Modified": "mon"}),
        (4, "http://a.com:80/x", 3, 304, {"ETag": '"1"'}),
        (5, "http://a.com/x", 4, 304, {"Last-Modified": "mon"}),
        (6, "http://a.com/x", 5, 304, None),
        (7, "http://a.com/y", 5, 304, {"ETag": '"1"'}),
        (8, "http://a.com/x", 2, 304, {"ETag": '"1"'}),
        (9, None, 2, 304, {}), (10, "http://a.com/x", None, 304, {}), (11, "http://a.com/x", 4, 404, {}),
    ]
    found = {r.capture_id: r for r in resolve_revisits(captures(spark, rows)).collect()}
    assert {i: (r.refers_to, r.validator, r.resolved) for i, r in found.items()} == {
        2: (1, "etag", True), 4: (3, "etag", False), 5: (3, "last-modified", True), 6: (3, "none", True), 7: (None, None, False),
        8: (1, "etag", True), 9: (None, None, False), 10: (None, None, False),
    }
    assert found[2].headers == {"etag": 'W/"1"', "content-length": "9", "x": "new"} and found[4].headers is None


def test_busy_page_over_many_tasks_equals_brute_force(spark):
    """Most captures are of one page; ties in time and long stretches without a full response occur."""
    rows = [(i, f"http://b.com/{0 if i % 3 else i % 7}", i * 37 % 211, 200 if i * 31 % 50 == 0 else 304, {}) for i in range(900)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    found = {r.capture_id: r.refers_to for r in resolve_revisits(captures(spark, rows)).collect()}
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    full = [(u, d, i) for i, u, d, s, _ in rows if s == 200]
    wanted = {i: max(((e, j) for v, e, j in full if v == u and e < d), default=(0, None))[1] for i, u, d, s, _ in rows if s == 304}
    assert found == wanted


def test_canonical_urls(spark):
    same = ["HTTP://www.Ex.com:443/a/?b=2&a=1&ref=x#f", "ex.com/a?a=1&b=2", "https://me@ex.com/a//?utm_medium=z&a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in [*same, None, ""]], "url string").select(canonical_url(F.col("url"))).collect()
    assert [r[0] for r in rows] == ["ex.com/a?a=1&b=2"] * 3 + [None, ""]


def test_empty_table(spark):
    assert resolve_revisits(captures(spark, [])).count() == 0
