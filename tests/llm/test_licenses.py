"""Licence scans against plain searches, on texts made up for the tests and on licence notices."""

import random
import re

import pyarrow as pa

from corpus_rows import frame, odd_rows, prose

from sideline.llm import jobs, licenses
from sideline.llm.license_texts import TEMPLATES
from sideline.llm.words import TERMS, split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}
NAMES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def named(text):
    """Number of words, places of the three common names, and their labels."""
    words = WORD.findall((text or "").translate(CAPITALS))
    places = sorted((k, label) for k in range(len(words)) for name, label in NAMES.items()
                    if tuple(words[k:k + len(name)]) == name)
    return len(words), [k for k, _ in places], ",".join(sorted({label for _, label in places}))


def test_runs_are_the_longest_that_a_template_has():
    rng = random.Random(3)
    templates = [("x", " ".join(rng.choices("abc", k=rng.randint(1, 12)))) for _ in range(6)]
    automaton = licenses.Automaton(templates)
    held = {tuple(t.split()[a:b]) for _, t in templates for a in range(12) for b in range(a + 1, 13)}
    codes = {w: k for k, w in enumerate(automaton.words.to_pylist())}
    words = rng.choices("abcd", k=400)
    for end, length, state in automaton.runs([codes.get(w, -1) for w in words]):
        longest = max((n for n in range(1, 13) if n <= end and tuple(words[end - n:end]) in held), default=0)
        assert length == longest
        run = words[end - length:end]
        ends = {(k, n) for k, (_, t) in enumerate(templates) for n in range(length, len(t.split()) + 1)
                if t.split()[n - length:n] == run} if length else set()
        assert set(automaton.states[state].ends) == ends and len(automaton.states[state].ends) == len(ends)


def test_words_equal_a_plain_split():
    texts = ["", None, " a  b", "x\ty\x00Z", "Ä-ö½", "...", "end "]
    words, ends = split_words(pa.array(texts).slice(1), TERMS)
    plain = [WORD.findall((t or "").translate(CAPITALS)) for t in texts[1:]]
    assert words.to_pylist() == sum(plain, []) and ends.tolist() == [sum(map(len, plain[:k + 1])) for k in range(6)]


def test_notices_are_found_with_changed_words(spark):
    notice = {label: text for label, text in TEMPLATES if len(text) > 60}
    changed = " ".join("other" if k % 14 == 13 else w for k, w in enumerate(notice["mit"].split()))
    texts = {1: f"{prose(1)} {notice['apache']} {prose(2)}", 2: f"# {changed}", 3: notice["bsd"].upper(),
             4: " ".join(notice["gpl"].split()[:9]), 5: f"{notice['isc']}\n\n{notice['isc']}", 6: "CC BY-NC 4.0"}
    found = {r["row"]["doc_id"]: r["spans"] for r in licenses.find_licenses(
        frame(spark, [(k, t, "en", "a") for k, t in texts.items()])).collect()}
    labels = {k: {s["label"] for s in spans} for k, spans in found.items()}
    assert labels == {1: {"apache"}, 2: {"mit"}, 3: {"bsd"}, 4: set(), 5: {"isc"}, 6: {"cc-by-nc"}}
    whole = max(found[1], key=lambda s: s["end"] - s["start"])
    assert (whole["start"], whole["covered"]) == (80, 1.0)
    assert 0.6 < found[2][0]["covered"] < 1 and len(found[5]) == 2


def test_labels_of_whole_tables(spark, small_dir, odd_dir, tmp_path):
    odd = frame(spark, [*odd_rows(), (1, "the MIT license, MIT-License", "en", "a"), (2, "mit\nlicense " * 9000, "en", "a"),
                        (3, "general public licenses", "en", "a"), (4, "GNU general public_license x apache", "en", "a")])
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    odd.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    for folder in (small_dir, odd_dir, str(tmp_path), f"{tmp_path}/empty"):
        texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = jobs.license_labels(spark, folder).collect()
        rows = [(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in found]
        plain = [(d, *named(t)) for d, t in texts]
        assert sorted(rows, key=str) == sorted(
            [(d, n, len(at), min(at, default=None), max(at, default=None), labels) for d, n, at, labels in plain], key=str)
        for r in found:
            assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
            assert 0 <= r["score"] <= 1 and (r["score"] > 0) == (r["labels"] != "")
