"""Delimited files with differing separators and column orders (contents made up for the tests)."""

import csv
import datetime as dt

from sideline.plans import file_jobs
from sideline.sources import delimited, game_exports

from rows import RAW_COLUMNS, raw_frame, raw_row

RECORDS = [{"id": "1", "name": 'say; "hi", twice', "note": "two\r\nlines\n"}, {"id": "2", "name": " Ñandú\t", "note": "a|b"},
           {"id": "3", "name": "", "note": " "}]


def write(path, separator, order, records, more=()):
    with open(path, "w", newline="", encoding="utf-8") as f:
        rows = csv.writer(f, delimiter=separator, quoting=csv.QUOTE_ALL, lineterminator="\n")
        rows.writerow(order)
        rows.writerows([[r[c] for c in order] for r in records])
        f.write("".join(more))
    return str(path)


def test_fields_survive_any_layout_and_broken_lines_are_set_aside(spark, tmp_path):
    orders = {",": ["id", "name", "note"], ";": ["note", "id", "name"], "\t": ["name", "note", "id"], "|": ["id", "note"]}
    files = {s: [write(tmp_path / f"{k}.txt", s, order, RECORDS, [f'"x"{s}"y"{s}"z"{s}"w"\n', '"x"\n'])]
             for k, (s, order) in enumerate(orders.items())}
    scanned = delimited.scan_files(spark, files, ["id", "name", "note"])
    found = {}
    for r in delimited.sound_records(scanned).collect():
        found.setdefault(r["file"].rsplit("/", 1)[1], []).append({c: r[c] or "" for c in ("id", "name", "note")})
    plain = [{**r} for r in RECORDS]
    assert found == {"0.txt": plain, "1.txt": plain, "2.txt": plain, "3.txt": [{**r, "name": ""} for r in plain]}
    broken = [(r["file"].rsplit("/", 1)[1], r["text"]) for r in delimited.broken_records(scanned).collect()]
    assert sorted(broken) == sorted(x for k, s in enumerate(orders) for x in (
        (f"{k}.txt", f'"x"{s}"y"{s}"z"{s}"w"'), (f"{k}.txt", '"x"')))


def test_games_from_files_equal_games_from_rows(spark, tmp_path):
    raw = [raw_row(dt.date(2016, 9, 8 + k), f'A "{k}"', "B;|,", export=f"{k % 2}.csv", line=k, hs=k) for k in range(1, 9)]
    names = list(RAW_COLUMNS)
    files = {}
    for k, (separator, order) in enumerate([(";", names), ("|", names[::-1])]):
        records = [dict(zip(names, map(str, r))) for r in raw if r[0] == f"{k}.csv"]
        files[separator] = [write(tmp_path / f"{k}.csv", separator, order, records)]
    games = file_jobs.load_export_files(spark, files)
    assert sorted(games.collect()) == sorted(game_exports.clean_games(raw_frame(spark, raw)).collect())


def test_matrix_from_files(spark, tmp_path):
    rows = [{"row_id": "1", "a": "1.5", "b": "nan", "class": "3"}, {"row_id": "2", "a": "-2", "b": "", "class": "-7"}]
    files = {"\t": [write(tmp_path / "m.tsv", "\t", ["class", "row_id", "a", "b"], [*rows, rows[0]], ["1\t2\n"])]}
    found = {r["row_id"]: (r["features"], r["label"]) for r in file_jobs.load_matrix_files(spark, files).collect()}
    assert found == {1: ([1.5, None], 3.0), 2: ([-2.0, None], -7.0)}
    assert file_jobs.load_matrix_files(spark, files, label="a", row_id="row_id").first()["label"] in (1.5, -2.0)
