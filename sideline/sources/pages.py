"""Stored web pages to links, hidden stat tables and typed game records.

The pages are parsed with JVM regular expressions over the stored HTML, so
extraction runs inside Spark tasks with no per-row Python.  The expensive
pieces (the two commented-out tables, the line-score rows, the date line)
are cut out of the page once in one projection; the small fragments are
parsed in the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions import parsing as P
from sideline.schema import GAME_COLUMNS, GAME_KEY, SIDE_STAT_NAMES
from sideline.sources.links import attribute, before_attribute, resolved

CONTAINERS = ("all_game_info", "all_team_stats")

_ANCHOR = r"(?is)<a\b[^>]*>.*?</a>"
_ANCHOR_TEXT = r"(?is)<a\b[^>]*>(.*?)</a>"


def _comment_in(html: Column, container: str) -> Column:
    """From the element whose id is ``container`` to the end of the first comment inside it, or an empty text.

    Inner divs may be closed before the comment, but not the element itself.
    """
    found = F.regexp_extract(html, rf"(?s)<[a-zA-Z][^\s/>]*+{before_attribute('id')}"
                             rf"(?:\"{container}\"|'{container}'|{container}(?=[\s/>]))[^>]*>.*?<!--.*?-->", 0)
    before = F.regexp_extract(found, r"(?s)^<[^>]*>(.*?)<!--", 1)
    # Open inner divs so far; once the element is closed, the count stays below zero.
    depth = F.aggregate(F.regexp_extract_all(before, F.lit(r"(?i)</?div\b"), F.lit(0)), F.lit(0),
                        lambda n, tag: F.when(n < 0, n).otherwise(n + F.when(tag.startswith("</"), -1).otherwise(1)))
    return F.when(depth >= 0, found).otherwise("")


def _comment_text(match: Column) -> Column:
    """The trimmed text of the (first) comment in a short matched piece of HTML."""
    return F.trim(F.regexp_extract(match, r"(?s)<!--(.*?)-->", 1))


def good_pages(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("http_status") == 200)


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]+(/[^?#]*)", 1)


def is_boxscore_url(url: Column) -> Column:
    return path_of(url).startswith("/boxscores/")


def resolve_link(href: Column, page_url: Column) -> Column:
    """``href`` as an absolute URL: one with http or https as it is, others resolved against ``page_url``."""
    return F.when(href.rlike(r"(?i)^https?://"), href).otherwise(resolved(href, page_url))


def boxscore_links(pages: DataFrame, word: str = "boxscore", keep=()) -> DataFrame:
    """(page_id, url, link), and the page's columns ``keep``, for every anchor whose text contains ``word``.

    Links are de-duplicated inside each page's array, so no shuffle is needed
    (page ids are unique).
    """
    anchors = F.regexp_extract_all(F.col("html"), F.lit(_ANCHOR), 0)
    text = r"(?s)<!--.*?-->|<[^>]*>"
    wanted = F.filter(anchors, lambda a: F.regexp_replace(F.regexp_extract(a, _ANCHOR_TEXT, 1), text, "").contains(word))
    hrefs = F.transform(wanted, lambda a: F.replace(attribute(a, "href"), F.lit("&amp;"), F.lit("&")))
    links = F.array_distinct(F.transform(F.filter(hrefs, lambda h: h != ""),
                                         lambda h: resolve_link(h, F.col("url"))))
    return good_pages(pages).select("page_id", "url", *keep, F.explode(links).alias("link"))


def stat_comments(pages: DataFrame, containers=CONTAINERS) -> DataFrame:
    """(page_id, container, fragment): first comment inside each named container."""
    # One scan per container: the whole match is non-empty exactly when the
    # comment exists, and the fragment is then cut from that short match.
    frags = F.array(*[F.struct(F.lit(c).alias("container"),
                               _comment_in(F.col("html"), c).alias("m"))
                      for c in containers])
    out = good_pages(pages).select("page_id", F.inline(frags)).filter(F.col("m") != "")
    return out.select("page_id", "container", _comment_text(F.col("m")).alias("fragment"))


def _strip_tags(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.regexp_replace(c, r"(?s)<[^>]*>", ""), r"\s+", " "))


def _stat_cells(fragment: Column, label: str) -> tuple[Column, Column]:
    """(away, home) cell texts of the team-stats row labelled ``label``."""
    lab = label.replace(".", r"\.")
    pat = (r"(?is)<tr[^>]*>\s*<th[^>]*>\s*" + lab
           + r"\s*</th>\s*<td[^>]*>(.*?)</td>\s*<td[^>]*>(.*?)</td>")
    return (_strip_tags(F.regexp_extract(fragment, pat, 1)),
            _strip_tags(F.regexp_extract(fragment, pat, 2)))


def _cut(pages: DataFrame) -> DataFrame:
    """Cut the parts of each box-score page that the record needs."""
    html = F.col("html")
    linescore = F.regexp_extract(html, r"(?is)<table[^>]*class=\"linescore\"[^>]*>.*?<tbody>(.*?)</tbody>", 1)
    return pages.select(
        "page_id", "url", "fetched_at",
        F.regexp_extract(path_of(F.col("url")), r"^/boxscores/([^/]+)/", 1).alias("league"),
        F.regexp_extract(html, r"(?is)class=\"scorebox_meta\"[^>]*>\s*<div[^>]*>(.*?)</div>", 1)
        .alias("date_text"),
        F.regexp_extract_all(linescore, F.lit(r"(?is)<tr[^>]*>(.*?)</tr>"), 1).alias("ls_rows"),
        _comment_in(html, "all_game_info").alias("info_m"),
        _comment_in(html, "all_team_stats").alias("stats_m"),
    ).select("*", (F.col("info_m") != "").alias("has_info"), (F.col("stats_m") != "").alias("has_stats"),
             _comment_text(F.col("info_m")).alias("info"), _comment_text(F.col("stats_m")).alias("stats")) \
        .drop("info_m", "stats_m")


def _row_team(row: Column) -> Column:
    return _strip_tags(F.regexp_extract(row, r"(?is)<a\b[^>]*>(.*?)</a>", 1))


def _row_final(row: Column) -> Column:
    cells = F.regexp_extract_all(row, F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1)
    return _strip_tags(F.try_element_at(cells, F.lit(-1)))


def _side_stats(cut: DataFrame, side: int) -> list[Column]:
    """Typed stats of one side (0 = away cell, 1 = home cell) of the team-stats table."""
    s = F.col("stats")

    def cell(label):
        return _stat_cells(s, label)[side]

    rush = P.rush_line(cell("Rush-Yds-TDs"))
    pss = P.pass_line(cell("Cmp-Att-Yd-TD-INT"))
    sack = P.count_yards(cell("Sacked-Yards"))
    pens = P.count_yards(cell("Penalties-Yards"))
    return [
        P.to_int(cell("Total Yards")), rush["yds"], rush["att"], sack["n"], sack["yds"],
        P.to_int(cell("Net Pass Yards")), pss["cmp"], pss["att"], pss["yds"], pss["td"], pss["int"],
        P.to_int(cell("Turnovers")), pens["n"], pens["yds"],
        P.conversion_rate(cell("Third Down Conv.")), P.conversion_rate(cell("Fourth Down Conv.")),
        P.clock_seconds(cell("Time of Possession")),
    ]


BOXSCORE_COLUMNS = ("page_id", "url", "fetched_at") + GAME_COLUMNS


def parse_boxscores(pages: DataFrame) -> DataFrame:
    """Every box-score page with its parsed record and a ``parsed`` flag.

    A page parses when it has a date, both team names and both commented
    tables; otherwise the record fields are NULL.
    """
    cut = _cut(pages.filter(is_boxscore_url(F.col("url"))))
    info_cells = F.regexp_extract_all(F.col("info"), F.lit(r"(?is)<td[^>]*>(.*?)</td>"), 1)
    stage = cut.select(
        "page_id", "url", "fetched_at", "league", "stats", "has_info", "has_stats",
        P.long_date(F.col("date_text")).alias("game_date"),
        _row_team(F.try_element_at(F.col("ls_rows"), F.lit(1))).alias("away_team"),
        _row_team(F.try_element_at(F.col("ls_rows"), F.lit(2))).alias("home_team"),
        _row_final(F.try_element_at(F.col("ls_rows"), F.lit(1))).alias("away_final"),
        _row_final(F.try_element_at(F.col("ls_rows"), F.lit(2))).alias("home_final"),
        F.when(F.size(info_cells) >= 2, _strip_tags(F.try_element_at(info_cells, F.lit(-2)))).alias("line_text"),
        F.when(F.size(info_cells) >= 1, _strip_tags(F.try_element_at(info_cells, F.lit(-1)))).alias("total_text"),
    )
    parsed = (F.col("game_date").isNotNull() & (F.coalesce(F.col("home_team"), F.lit("")) != "")
              & (F.coalesce(F.col("away_team"), F.lit("")) != "")
              & F.col("has_info") & F.col("has_stats"))
    played = (F.col("home_final") != "") & (F.col("away_final") != "")
    stage2 = stage.select(
        "*", parsed.alias("parsed"), F.coalesce(played, F.lit(False)).alias("played"),
        *[v.alias(f"a_{i}") for i, v in enumerate(_side_stats(stage, 0))],
        *[v.alias(f"h_{i}") for i, v in enumerate(_side_stats(stage, 1))],
    )
    names = SIDE_STAT_NAMES[1:-1]  # total_yds .. poss_secs; score and share handled apart

    def side(prefix, short, final):
        cols = [F.when(F.col("played"), P.to_int(F.col(final))).alias(f"{prefix}score")]
        cols += [F.when(F.col("played"), F.col(f"{short}_{i}")).alias(f"{prefix}{n}")
                 for i, n in enumerate(names)]
        return cols

    other = {"h": "a", "a": "h"}
    last = len(names) - 1
    shares = [F.when(F.col("played"), P.share(F.col(f"{s}_{last}"), F.col(f"{other[s]}_{last}")))
              .alias(f"{p}poss_share") for s, p in (("h", "home_"), ("a", "away_"))]
    typed = stage2.select(
        "page_id", "url", "fetched_at", "parsed", "league",
        P.season_of(F.col("game_date")).alias("season"), "game_date", "home_team", "away_team",
        "played",
        P.home_relative_line(F.col("line_text"), F.col("home_team"), F.col("away_team")).alias("home_line"),
        P.to_double(F.regexp_extract(F.col("total_text"), r"(-?\d+(?:\.\d+)?)", 1)).alias("total_line"),
        *side("home_", "h", "home_final"), shares[0],
        *side("away_", "a", "away_final"), shares[1],
    )
    return typed.select("parsed", *BOXSCORE_COLUMNS)


def extract_boxscores(pages: DataFrame) -> DataFrame:
    """One typed game record per good, parsable box-score page."""
    return parse_boxscores(good_pages(pages)).filter("parsed").drop("parsed")


def page_rejects(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Box-score pages that give no record: 'http_status' or 'unparsable'.

    ``parsed`` may pass in :func:`parse_boxscores` of the good pages when the
    caller has already computed it, so the pages are parsed once.
    """
    box = pages.filter(is_boxscore_url(F.col("url")))
    failed = box.filter(F.col("http_status") != 200).select(
        "page_id", "url", "http_status", F.lit("http_status").alias("reason"))
    parsed = parsed if parsed is not None else parse_boxscores(good_pages(pages))
    bad = parsed.filter(~F.col("parsed")).select(
        "page_id", "url", F.lit(200).alias("http_status"), F.lit("unparsable").alias("reason"))
    return failed.unionByName(bad)


def latest_records(records: DataFrame) -> DataFrame:
    """One record per game: played beats preview, then latest fetch, then larger page id.

    A max over a ranking struct, aggregated map-side before the shuffle.
    """
    payload = [c for c in ("page_id", "url") + GAME_COLUMNS if c not in GAME_KEY]
    best = F.max(F.struct(F.col("played").alias("r_played"), F.col("fetched_at").alias("r_at"),
                          F.col("page_id").alias("r_id"), *[F.col(c) for c in payload]))
    agg = records.groupBy(*GAME_KEY).agg(best.alias("best"))
    return agg.select(*[F.col(c) if c in GAME_KEY else F.col("best")[c].alias(c)
                        for c in ("page_id", "url") + GAME_COLUMNS])


def fetch_worklist(pages: DataFrame) -> DataFrame:
    """Box-score links of every stored page whose game was not in store when the page was fetched.

    Returns page_id, link, fetched_at (of the page), tries (fetches of the link until then) and
    reason: 'new' without a try, 'preview' if a try gave an unplayed game, else 'failed'.
    Fetches and links of one URL are put in order of time, and running counts tell what
    was known at each link; a fetch at the same moment counts as known.
    """
    none = F.lit(0)
    records = extract_boxscores(pages).select("url", "fetched_at", none.alias("tries"),
                                              F.col("played").cast("int").alias("stored"),
                                              (~F.col("played")).cast("int").alias("previews"))
    fetches = pages.select("url", "fetched_at", F.lit(1).alias("tries"), none.alias("stored"), none.alias("previews"))
    known = fetches.unionByName(records).groupBy("url", "fetched_at").agg(
        *[F.sum(c).alias(c) for c in ("tries", "stored", "previews")])
    links = boxscore_links(pages, keep=["fetched_at"]).select(F.col("link").alias("url"), "fetched_at", "page_id")
    until = Window.partitionBy("url").orderBy("fetched_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = known.unionByName(links, allowMissingColumns=True).select(
        "page_id", "url", "fetched_at",
        *[F.coalesce(F.sum(c).over(until), none).alias(c) for c in ("tries", "stored", "previews")])
    reason = F.when(F.col("tries") == 0, "new").when(F.col("previews") > 0, "preview").otherwise("failed")
    return counted.filter("page_id is not null and stored = 0").select(
        "page_id", F.col("url").alias("link"), "fetched_at", F.col("tries").cast("long").alias("tries"),
        reason.alias("reason"))
