"""Page extraction and market-line matching on pages and quotes made up for the tests."""

import datetime as dt


from sideline.sources import market as mk
from sideline.sources import pages as pg

SITE = "https://stats.example.test"


def box_page(away, home, date_text, away_score, home_score, line, total, rush=("25-100-1", "30--3-0"),
             truncated=False):
    """A box-score page in the stored layout (made up for the test)."""
    info = (f'<div id="all_game_info" class="table_wrapper"><!--\n<table id="game_info"><tbody>'
            f'<tr><th>Roof</th><td>dome</td></tr><tr><th>Vegas Line</th><td>{line}</td></tr>'
            f'<tr><th>Over/Under</th><td>{total} <b>(over)</b></td></tr></tbody></table>\n--></div>')
    stats = ('<div id="all_team_stats" class="table_wrapper"><!--\n<table id="team_stats"><tbody>'
             f'<tr><th>Rush-Yds-TDs</th><td>{rush[0]}</td><td>{rush[1]}</td></tr>'
             '<tr><th>Cmp-Att-Yd-TD-INT</th><td>20-30-200-1-0</td><td>15-25--5-0-2</td></tr>'
             '<tr><th>Sacked-Yards</th><td>2-14</td><td>3-20</td></tr>'
             '<tr><th>Net Pass Yards</th><td>186</td><td>-25</td></tr>'
             '<tr><th>Total Yards</th><td>286</td><td>-28</td></tr>'
             '<tr><th>Turnovers</th><td>1</td><td>3</td></tr>'
             '<tr><th>Penalties-Yards</th><td>5-40</td><td>7-66</td></tr>'
             '<tr><th>Third Down Conv.</th><td>4-12</td><td>3-9</td></tr>'
             '<tr><th>Fourth Down Conv.</th><td>0-0</td><td>1-2</td></tr>'
             '<tr><th>Time of Possession</th><td>33:00</td><td>36:00</td></tr></tbody></table>\n--></div>')
    html = ('<html><body><div class="scorebox"><div class="scorebox_meta">'
            f'<div>{date_text}</div><div>Start</div></div></div>'
            '<table class="linescore"><thead><tr><th></th></tr></thead><tbody>'
            f'<tr><td></td><td><a href="/t/a.htm">{away}</a></td><td>7</td><td class="final">{away_score}</td></tr>'
            f'<tr><td></td><td><a href="/t/h.htm">{home}</a></td><td>3</td><td class="final">{home_score}</td></tr>'
            '</tbody></table>' + info + stats + '</body></html>')
    return html[: len(html) // 3] if truncated else html


def test_boxscore_round_trip_and_rejects(spark):
    t = dt.datetime(2016, 9, 20)
    rows = [
        (1, f"{SITE}/boxscores/lgA/201609180hom.htm", t, 200,
         box_page("Away Club", "Home Club", "Sunday Sep 18, 2016", "10", "24", "Home Club -3.5", "44.5")),
        (2, f"{SITE}/boxscores/lgA/201609250hom.htm", t, 200,
         box_page("Away Club", "Home Club", "Sunday Sep 25, 2016", "", "", "Pick", "40", truncated=True)),
        (3, f"{SITE}/boxscores/lgA/201610020hom.htm", t, 503, ""),
        (4, f"{SITE}/boxscores/lgA/201610090hom.htm", t, 200,
         box_page("Away Club", "Home Club", "Sunday Oct 9, 2016", "", "", "Away Club -1", "41")),
        (5, f"{SITE}/leagues/lgA/2016/games.htm", t, 200,
         '<a href="/boxscores/lgA/201609180hom.htm">boxscore</a> <a href="p.htm">preview</a>'
         '<a href="x/201610090hom.htm">boxscore</a><a href="/boxscores/lgA/201609180hom.htm">boxscore</a>'),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, "
                                        "http_status int, html string")
    recs = {r["page_id"]: r for r in pg.extract_boxscores(pages).collect()}
    assert set(recs) == {1, 4}
    r = recs[1]
    assert (r["league"], r["game_date"], r["home_team"], r["away_team"]) == (
        "lgA", dt.date(2016, 9, 18), "Home Club", "Away Club")
    assert r["played"] and r["home_score"] == 24 and r["away_score"] == 10
    assert r["home_line"] == -3.5 and r["total_line"] == 44.5
    assert r["home_rush_yds"] == -3 and r["away_rush_att"] == 25 and r["home_pass_yds"] == -5
    assert r["home_fourth_rate"] == 0.5 and r["away_fourth_rate"] is None
    assert abs(r["away_poss_share"] - 33 / 69) < 1e-12
    assert not recs[4]["played"] and recs[4]["home_score"] is None and recs[4]["home_line"] == 1.0
    rejects = {r["page_id"]: r["reason"] for r in pg.page_rejects(pages).collect()}
    assert rejects == {2: "unparsable", 3: "http_status"}
    links = sorted(r["link"] for r in pg.boxscore_links(pages).collect())
    assert links == [f"{SITE}/boxscores/lgA/201609180hom.htm",
                     f"{SITE}/leagues/lgA/2016/x/201610090hom.htm"]
    comments = {(r["page_id"], r["container"]) for r in pg.stat_comments(pages).collect()}
    assert (1, "all_team_stats") in comments and (2, "all_team_stats") not in comments


def test_latest_good_record_wins(spark):
    t1, t2 = dt.datetime(2016, 9, 19), dt.datetime(2016, 9, 21)
    url = f"{SITE}/boxscores/lgA/201609180hom.htm"
    rows = [(1, url, t1, 200, box_page("A", "H", "Sunday Sep 18, 2016", "10", "24", "H -3", "44")),
            (2, url, t2, 200, box_page("A", "H", "Sunday Sep 18, 2016", "10", "27", "H -3", "44")),
            (3, url, t2, 200, box_page("A", "H", "Sunday Sep 18, 2016", "", "", "H -3", "44")),
            (4, url, dt.datetime(2016, 9, 30), 500, "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, fetched_at timestamp, "
                                        "http_status int, html string")
    best = pg.latest_records(pg.extract_boxscores(pages)).collect()
    assert len(best) == 1 and best[0]["page_id"] == 2 and best[0]["home_score"] == 27


def test_quotes_match_despite_spelling(spark):
    games = spark.createDataFrame(
        [("lg1", dt.date(2016, 9, 11), "Niñoza Thunder", "Glenmouth Owls")],
        "league string, game_date date, home_team string, away_team string")
    t = dt.datetime(2016, 9, 10, 12)
    decomposed = "Niñoza  Thunder "  # made up: an n followed by a combining tilde
    q = [(1, "b1", "lg1", dt.date(2016, 9, 11), decomposed, "glenmouth owls", "Glenmouth Owls -2.5", 41.0, t, t),
         (1, "b1", "lg1", dt.date(2016, 9, 11), decomposed, "glenmouth owls", "Glenmouth Owls -2.5", 41.0, t, t),
         (2, "b2", "lg1", dt.date(2016, 9, 11), "NIÑOZA THUNDER", "Glenmouth Owls", "PK", None, t, t),
         (3, "b2", "lg1", dt.date(2016, 9, 11), "Niñoza Thunder", "Glenmouth Owls", "niñoza thunder 3", None,
          t + dt.timedelta(hours=1), t + dt.timedelta(days=3)),
         (4, "b3", "lg1", dt.date(2016, 9, 12), "Niñoza Thunder", "Glenmouth Owls", "Pick'em", 40.0, t, t),
         (5, "b3", "lg1", dt.date(2016, 9, 11), "Niñoza Thunder", "Glenmouth Owls", "Other Team -3", 40.0, t, t),
         (6, "b3", "lg1", dt.date(2016, 9, 11), "Niñoza Thunder", "Glenmouth Owls", "Niñoza Thunder -7",
          40.0, dt.datetime(2016, 9, 12, 1), t)]
    lines = spark.createDataFrame(q, "line_id bigint, book string, league string, game_date date, "
                                     "home_team string, away_team string, line_text string, total double, "
                                     "posted_at timestamp, received_at timestamp")
    clean = {r["line_id"]: r for r in mk.clean_lines(lines, games).collect()}
    assert len(clean) == 6
    assert clean[1]["matched"] and clean[1]["home_team"] == "Niñoza Thunder" and clean[1]["home_line"] == 2.5
    assert clean[2]["home_line"] == 0.0 and clean[3]["home_line"] == -3.0
    assert not clean[4]["matched"] and clean[4]["home_line"] == 0.0
    assert clean[5]["matched"] and clean[5]["home_line"] is None
    reasons = {r["line_id"]: r["reason"] for r in mk.unmatched(mk.clean_lines(lines, games)).collect()}
    assert reasons == {4: "no_game", 5: "no_favourite"}
    closing = {r["book"]: r for r in mk.closing_lines(mk.clean_lines(lines, games)).collect()}
    assert closing["b2"]["line_id"] == 3 and closing["b2"]["home_line"] == -3.0
    assert closing["b3"]["line_id"] == 5
