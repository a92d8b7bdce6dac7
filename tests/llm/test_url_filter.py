"""Verdicts of made-up pages, links and rules worked out by hand."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from merchwise.llm.url_filter import judge_pages, page_links, resolve

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
]


def judged(spark, urls, links):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    links = spark.createDataFrame(links, "source string, target string")
    return [tuple(r)[1:] for r in sorted(judge_pages(pages, links, RULES).collect())]


def test_own_rules(spark):
    urls = [None, "", "no-scheme.com/", "http://Example.COM/en/a?x#y", "x://a.www.example.com/en/",
            "http://example.com", "http://notexample.com/en/", "http://a.net/es/?q", "http://a.net#/es/",
            "http://ÄA.net/es/b", "a://b.com/://c.net/es/"]
    assert judged(spark, urls, []) == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("example.com", "/en/a", "example.com/en/", "block"),
        ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "", None, "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("a.net", "/es/", "net/es/", "block"),
        ("a.net", "", None, "allow"),
        ("Äa.net", "/es/b", "net/es/", "block"),
        ("b.com", "/://c.net/es/", "com/", "allow"),
    ]


def test_blocks_reach_all_aliases_unless_one_is_allowed(spark):
    links = [("http://a.org/1", "http://b.org/1"), ("http://b.org/1?x", "http://c.net/es/1")]
    links += [("http://d.org/2", "http://c.net/es/2"), ("http://e.com/2", "https://d.org/2#top")]
    links += [(None, "http://a.org/1"), ("", ""), ("http://f.org/3", "http://f.org/3")]
    links += [(f"http://hub{i}.org/", "http://c.net/es/1") for i in range(50)]
    urls = ["https://a.org/1", "http://d.org/2", "http://c.net/es/2", "http://f.org/3", "http://hub7.org/"]
    assert [v[3] for v in judged(spark, urls, links)] == ["block", "allow", "block", "allow", "block"]


def test_links_named_by_pages(spark):
    html = """<head><LINK href='https://a.org/x' rel="canonical"></head>
        <meta http-equiv="refresh" content="0; url=http://b.org/y">"""
    rows = [("http://c.org/", html), ("http://d.org/", "<link rel=canonical href=/own>"), (None, None)]
    df = spark.createDataFrame(rows, "url string, html string")
    assert {tuple(r) for r in page_links(df).collect()} == {
        ("http://c.org/", "https://a.org/x"),
        ("http://c.org/", "http://b.org/y"),
        ("http://d.org/", "http://d.org/own"),
    }
    quoted = """<meta content="0; URL = '/new'" http-equiv='Refresh'>"""
    df = spark.createDataFrame([("http://e.org/a/b", quoted)], "url string, html string")
    assert [r.target for r in page_links(df).collect()] == ["http://e.org/new"]


def test_relative_links_resolve_as_in_browsers(spark):
    urls = ["https://a.org/x/y/z.html?q=1#f", "https://a.org", "https://a.org/x/"]
    links = ["b", "./b", "../b", "../../../b", "/b/../c/./d", "//b.org/e", "http://b.org/e", "../", "..", ".", "b/c/"]
    df = spark.createDataFrame([(link, url) for link in links for url in urls], "link string, url string")
    for r in df.select("*", resolve(F.col("link"), F.col("url")).alias("got")).collect():
        assert r.got == urljoin(r.url, r.link), r
    df = spark.createDataFrame([("?p=2", urls[0]), ("mailto:a", urls[0]), ("", urls[0]), ("b", "x"), ("b", None)], df.schema)
    got = [r[0] for r in df.select(resolve(F.col("link"), F.col("url"))).collect()]
    assert got == ["https://a.org/x/y/z.html", None, None, None, None]
