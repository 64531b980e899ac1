"""Point totals and the run from stored pages to picks, against plain Python versions."""

import datetime as dt
import unicodedata

import numpy as np
import pandas as pd
from sideline.plans import game_jobs, recipes
from sideline.schema import GAME_KEY

GAME = list(GAME_KEY)


def test_totals_equal_a_plain_regression(spark, big_dir):
    got = recipes.totals_recipe(spark, big_dir).toPandas()
    stats, cutoff = list(recipes.TOTAL_STATS), dt.date(2015, 8, 1)
    g = game_jobs.stored_weeks(spark, big_dir).toPandas()
    g["points"] = g["home_score"] + g["away_score"]
    past = g[g["played"] & (g["game_date"] < cutoff) & g["points"].notna()]
    x = np.stack([past[f"home_{s}"] + past[f"away_{s}"] for s in stats], axis=1).astype(float)
    mean, scale = np.nanmean(x, axis=0), np.nanstd(x, axis=0)
    z = np.column_stack([np.nan_to_num((x - mean) / scale), np.ones(len(x))])
    free = np.diag([1.0] * len(stats) + [0.0])
    b = np.linalg.solve(z.T @ z + free, z.T @ past["points"].to_numpy(float))

    form = game_jobs.volume_form(spark, big_dir).toPandas().set_index(["league", "season", "week", "team"])[stats]
    later = g[(g["game_date"] >= cutoff) & (g["week"] >= 5)].reset_index(drop=True)
    sides = [form.reindex(pd.MultiIndex.from_frame(later[["league", "season", "week", t]])).to_numpy()
             for t in ("home_team", "away_team")]
    x = sides[0] + sides[1]
    later["want"] = np.nan_to_num((x - mean) / scale) @ b[:-1] + b[-1]
    later = later[~np.isnan(x).all(axis=1)]
    j = got.merge(later[GAME + ["want", "points"]], on=GAME)
    assert len(j) == len(got) == len(later) > 0
    assert np.allclose(j["predicted_total"], j["want"])
    graded = j.dropna(subset=["total_line", "points"])
    assert (graded["hit"] == ((graded["want"] > graded["total_line"]) == (graded["points"] > graded["total_line"]))).all()
    assert j[j["total_line"].isna() | j["points"].isna()]["hit"].isna().all()


def folded(name):
    return " ".join(unicodedata.normalize("NFC", name).split()).casefold()


def closing_median(quotes, game):
    """Median of the books' last lines before the day after the game."""
    home, away = folded(game.home_team), folded(game.away_team)
    end = pd.Timestamp(game.game_date) + pd.Timedelta(days=1)
    last = {}
    for q in quotes.get((game.league, game.game_date, home, away), ()):
        if q.posted_at < end and (q.posted_at, q.line_id) > last.get(q.book, (pd.Timestamp(0), 0))[:2]:
            text = q.line_text.strip()
            if text.lower().startswith("pick") or text.lower() == "pk":
                line = 0.0
            else:
                team, points = text.rsplit(None, 1)
                size = abs(float(points))
                line = -size if folded(team) == home else size if folded(team) == away else None
            last[q.book] = (q.posted_at, q.line_id, line)
    lines = [v[2] for v in last.values() if v[2] is not None]
    return float(np.median(lines)) if lines else None
