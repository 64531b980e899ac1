"""Links of stored pages against the standard library's URL join and HTML parser (pages made up for the tests)."""

import datetime as dt
from collections import deque
from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin, urlsplit

from pyspark.sql import functions as F
from sideline.sources import links, pages

SCHEMA = "page_id bigint, url string, fetched_at timestamp, http_status int, html string"
AT = dt.datetime(2016, 9, 20)


def test_links_resolve_like_a_standard_url_join(spark):
    bases = ["https://a.test/b/c/d.htm?q#f", "http://a.test", "https://a.test/", "https://a.test/b/"]
    refs = ["g", "./g", "g/", "/g", "//h.test/x", "?y", "g?y/../x", "#s", "g#s", "", ".", "./", "..", "../", "../g", "../..",
            "../../g", "../../../../g", "/./g", "/../g", "g.", "..g", "./../g", "g/./h", "g/../h", "mailto:x@y.test",
            "https://h.test/z?q=1", "é/ø.htm", "g;x=1/../y"]
    df = spark.createDataFrame([(b, r) for b in bases for r in refs], "base string, ref string")
    got = {(r["base"], r["ref"]): r["url"] for r in df.select(
        "base", "ref", links.resolved(F.col("ref"), F.col("base")).alias("url")).collect()}
    assert got == {(b, r): urldefrag(urljoin(b, r)).url for b in bases for r in refs}
    # The standard keeps empty segments, which Python's join leaves out.
    assert df.limit(1).select(links.resolved(F.lit("a//b/../c"), F.lit("https://a.test/x"))).first()[0] == "https://a.test/a//c"


def test_boxscore_links_need_the_word_in_their_text(spark):
    html = ('<a href="../x.htm">boxscore</a><a href="a.htm"><img alt="boxscore"></a><a data-href="no" href=\'./b.htm\'>'
            '<b>box</b>score</a><a title="a > b" href="?g=1&amp;h=2">boxscore</a>')
    df = spark.createDataFrame([(1, "https://a.test/b/c.htm", AT, 200, html)], SCHEMA)
    assert {r["link"] for r in pages.boxscore_links(df).collect()} == {
        "https://a.test/x.htm", "https://a.test/b/b.htm", "https://a.test/b/c.htm?g=1&h=2"}


def test_comments_need_a_real_id(spark):
    html = ('<div data-id="all_game_info"><!-- no --></div><p title=\'id="all_game_info"\'><!-- no --></p>'
            '<div class="x" ID = \'all_game_info\'><!-- yes --></div>')
    df = spark.createDataFrame([(1, "https://a.test/", AT, 200, html)], SCHEMA)
    assert [r["fragment"] for r in pages.stat_comments(df).collect()] == ["yes"]


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__()
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a" and "href" in dict(attrs):
            self.hrefs.append(next(v for k, v in attrs if k == "href") or "")


def plain_reach(rows, start):
    hosts, out, stored = {urlsplit(r["url"]).hostname for r in rows}, {}, {}
    for r in rows:
        stored[r["url"]] = stored.get(r["url"], False) or r["http_status"] == 200
        if r["http_status"] == 200:
            parser = Anchors()
            parser.feed(r["html"])
            for href in parser.hrefs:
                link = urldefrag(urljoin(r["url"], href.strip())).url
                if link.startswith("http") and urlsplit(link).hostname in hosts:
                    out.setdefault(r["url"], set()).add(link)
    clicks = {u: 0 for u in stored if urlsplit(u).path == start}
    todo = deque(clicks)
    while todo:
        url = todo.popleft()
        for link in out.get(url, ()):
            if link not in clicks:
                clicks[link] = clicks[url] + 1
                todo.append(link)
    return {(u, stored.get(u, False), clicks.get(u), sum(u in found for v, found in out.items() if v != u))
            for u in set(stored).union(*out.values())}
