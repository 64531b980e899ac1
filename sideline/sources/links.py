"""Anchors of stored pages and the standard resolution of their links."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

#: Comments and scripts; one that is cut off reaches to the end of the page.
HIDDEN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
#: A complete start tag; quoted values may hold '>'.
ANCHOR_TAG = r"""(?i)<a(?=[\s/>])[^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+>"""
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>]++)"""


def before_attribute(name: str) -> str:
    """Pattern of a tag's attributes up to the ``=`` of the one called ``name``, from behind the tag's name."""
    others = rf"""(?:[\s/]++(?!(?i:{name})[\s=/>])[^\s=>/"']++(?:\s*+=\s*+{_VALUE})?+)*+"""
    return rf"{others}[\s/]++(?i:{name})\s*+=\s*+"


def attribute(tag: Column, name: str) -> Column:
    """The value of the first attribute ``name`` in a start tag as written, or an empty text."""
    value = F.regexp_extract(tag, rf"^<[a-zA-Z][^\s/>]*+{before_attribute(name)}({_VALUE})", 1)
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


_REFERENCE = re.compile(r"&(?:#(?:\d+|[xX][0-9a-fA-F]+);?|[A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=])))")


@pandas_udf(StringType())
def decoded(values: pd.Series) -> pd.Series:
    """Attribute values with their character references replaced; ``&copy=1`` is none."""
    return values.map(lambda v: _REFERENCE.sub(lambda m: html.unescape(m.group()), v), na_action="ignore")


def without_dots(path: Column) -> Column:
    """``path`` without ``.`` and ``..`` segments: a fold over its parts, where ``..`` takes the last one back."""
    parts = F.split(path, "/")
    absolute = path.startswith("/")
    parts = F.when(absolute, F.slice(parts, 2, F.size(parts))).otherwise(parts)
    none = F.array().cast("array<string>")
    kept = F.aggregate(parts, none, lambda done, part: F.when(part == ".", done)
                       .when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
                       .otherwise(F.array_append(done, part)))
    # A path that ends with a dot segment names a folder.
    kept = F.when(F.element_at(parts, -1).isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept)
    joined = F.concat(F.when(absolute, "/").otherwise(""), F.array_join(kept, "/"))
    return F.when(path.rlike(r"(?:^|/)\.\.?(?:/|$)"), joined).otherwise(path)


def resolved(link: Column, page: Column) -> Column:
    """``link`` resolved against the URL ``page`` by the rules of RFC 3986, without its fragment.

    A link with a scheme stands alone; one with a host takes the page's scheme; one with a path also takes the
    page's host, and its folder unless the path starts with a slash; ``?x`` takes its path, and an
    empty link is the page itself.
    """
    def part(url: Column, pattern: str) -> Column:
        return F.regexp_extract(url, pattern, 1)

    scheme_, host_ = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?", r"(?://[^/?#]*)?"

    def scheme(url: Column) -> Column:
        return part(url, r"^([a-zA-Z][a-zA-Z0-9+.-]*:)")

    def host(url: Column) -> Column:
        return part(url, rf"{scheme_}(//[^/?#]*)")

    def path(url: Column) -> Column:
        return part(url, rf"{scheme_}{host_}([^?#]*)")

    def query(url: Column) -> Column:
        return part(url, rf"{scheme_}{host_}[^?#]*(\?[^#]*)")

    folder = F.when((host(page) != "") & (path(page) == ""), "/").otherwise(part(path(page), r"^(.*/)"))
    own_path = F.when((path(link) == "") & (host(link) == "") & (scheme(link) == ""), path(page)).otherwise(without_dots(
        F.when((scheme(link) != "") | (host(link) != "") | path(link).startswith("/"), path(link))
        .otherwise(F.concat(folder, path(link)))))
    bare = (scheme(link) == "") & (host(link) == "")
    return F.concat(
        F.when(scheme(link) != "", scheme(link)).otherwise(scheme(page)),
        F.when(bare, host(page)).otherwise(host(link)), own_path,
        F.when(bare & (path(link) == "") & (query(link) == ""), query(page)).otherwise(query(link)))


def web_host(url: Column) -> Column:
    """The host of an http or https URL in lower case, or an empty text."""
    return F.lower(F.regexp_extract(url, r"(?i)^https?://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct (url, link) of ``pages`` (url, http_status, html): every URL that a good fetch of ``url`` links to.

    Links are those of complete anchor tags outside comments and scripts, to hosts that ``pages`` has.
    """
    tags = F.regexp_extract_all(F.regexp_replace("html", HIDDEN, ""), F.lit(ANCHOR_TAG), F.lit(0))
    hrefs = F.filter(F.transform(tags, lambda t: F.struct(
        attribute(t, "href").alias("href"), t.rlike(rf"^<[a-zA-Z]+{before_attribute('href')}").alias("has"))),
        lambda x: x["has"])
    raw = pages.filter("http_status = 200").select("url", F.explode(F.array_distinct(hrefs["href"])).alias("href")).distinct()
    text = F.btrim(decoded(F.col("href")), F.lit(" \t\n\r\f"))
    links = raw.select("url", text.alias("href")).select("url", resolved(F.col("href"), F.col("url")).alias("link"))
    hosts = pages.select(web_host(F.col("url")).alias("host")).filter("host != ''").distinct()
    return links.withColumn("host", web_host(F.col("link"))).join(hosts, "host", "left_semi").select("url", "link").distinct()
