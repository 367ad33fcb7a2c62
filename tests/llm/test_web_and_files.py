"""URL policy, licence scans and web archives on small made-up rows."""

import hashlib

from pyspark.sql import functions as F

from tabletally.llm import licenses, urlfilter, warc


def test_rules_then_list(spark):
    urls = ["http://A.org/x", "https://a.example.org/es/1", "http://listed.net/p/?utm_source=f#top", "http://free.net/p", None, "no scheme", "http://x.com", ""]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    listed = spark.createDataFrame([("ftp://www.LISTED.net/p",), (None,), ("ftp://www.listed.net/p",)], "url string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block")]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urlfilter.judge_urls(pages, listed, rules).collect()}
    assert rows == {
        0: ("a.org", "/x", "org/", "allow"),
        1: ("a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("listed.net", "/p/", None, "block"),
        3: ("free.net", "/p", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("x.com", "", None, "allow"),
        7: ("", "", None, "allow"),
    }
    assert urlfilter.judge_urls(pages.limit(0), listed.limit(0), rules).collect() == []


def test_decided_urls_fill_no_single_task(spark, monkeypatch):
    urls = [None] * 3000 + ["http://a.org/x"] * 3000 + ["http://listed.net/p", "http://free.net/p"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    seen = []
    stage = urlfilter.staged
    monkeypatch.setattr(urlfilter, "staged", lambda df, name: seen.append((name, df)) or stage(df, name))
    listed = spark.createDataFrame([("http://listed.net/p",)], "url string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        judged = urlfilter.judge_urls(pages, listed, [("org", "/", "allow")])
        assert {r.verdict: r["count"] for r in judged.groupBy("verdict").count().collect()} == {"allow": 6001, "block": 1}
        (probed,) = [df for name, df in seen if name == "probed-urls"]
        sizes = [r["count"] for r in probed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(sizes) == 8 and max(sizes) < 1500


def test_nearest_license_file_counts(spark):
    mit, apache = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["Apache-2.0"]
    files = [("LICENSE", mit), ("a/LICENSE.txt", apache), ("a/b/c.py", "code"), ("d/e.py", None), ("d/f.py", f"# {apache}\ncode"), (None, ""), ("d/f.py", f"# {apache}\ncode")]
    rows = licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    found = sorted((r.path or "", r.license, r.basis, r.license_dir) for r in rows)
    assert found == [
        ("", "MIT", "inherited", ""),
        ("LICENSE", "MIT", "notice", None),
        ("a/LICENSE.txt", "Apache-2.0", "notice", None),
        ("a/b/c.py", "Apache-2.0", "inherited", "a/"),
        ("d/e.py", "MIT", "inherited", ""),
        ("d/f.py", "Apache-2.0", "notice", None),
        ("d/f.py", "Apache-2.0", "notice", None),
    ]


def test_captures_come_back_through_the_index(spark):
    html = ["<p>" + "x" * 200, "<p>" + "x" * 200, "é" * 60, None, "", "\r\n\r\n"]
    urls = ["http://b.org/1", None, "http://b.org/1", "http://a.org/\n", "", "http://z.net"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    index = warc.build_index(warc.write_archives(pages))
    wanted = pages.select(warc.url_key(F.col("url")).alias("url_key"), "page_id")
    absent = spark.createDataFrame([("org,nowhere)/", 5)], "url_key string, page_id long")
    rows = {r.page_id: r for r in warc.read_captures(warc.find_captures(index, wanted.union(absent))).collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        body = (text or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
    assert [(rows[i].record_type, rows[i].refers_to) for i in range(3)] == [("response", None), ("revisit", 0), ("response", None)]
    assert warc.read_captures(warc.find_captures(warc.build_index(warc.write_archives(pages.limit(0))), wanted)).collect() == []


def test_equal_captures_may_fill_several_blocks(spark):
    keys = [("a", 1)] + [("b", None)] * 8 + [("b", 2)] * 7 + [("c", 3)]
    rows = [(key, page, "file", offset, 1) for offset, (key, page) in enumerate(keys)]
    index = warc.build_index(spark.createDataFrame(rows, warc.RECORDS).coalesce(1), block_lines=3)
    wanted = spark.createDataFrame([*set(keys), ("b", 9)], "url_key string, page_id long")
    assert sorted(r.offset for r in warc.find_captures(index, wanted).collect()) == list(range(len(keys)))
