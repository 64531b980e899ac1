"""Document operators against brute-force versions on small made-up tables."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from corpus_rows import frame, odd_rows, prose

import corpus_pipeline
from sideline.llm import decontaminate, lines, mixing, near_duplicates, secrets, shards
from sideline.storage import run_folder


def changed(text, every):
    """The text with every n-th word replaced."""
    return " ".join(f"new{k}" if k % every == every - 1 else w for k, w in enumerate(text.split()))


def test_benchmark_passages_survive_changed_words(spark):
    passage = prose("exam", 40)
    docs = [(1, prose(10) + " " + passage + " " + prose(11), "en", "a"),
            (2, prose(12) + "\n" + changed(passage, 8).upper() + ".", "en", "a"),
            (3, prose(13) + " " + " ".join(passage.split()[:7]) + " " + prose(14), "en", "a"),
            (4, prose(15), "en", "a"), *odd_rows()]
    items = spark.createDataFrame([(7, passage), (8, "too short"), (9, None), (7, passage)],
                                  "item_id long, text string")
    df = frame(spark, docs)
    found = decontaminate.benchmark_overlaps(df, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (2, 7)}
    left = decontaminate.decontaminate(df, items)
    assert left.columns == df.columns
    assert Counter(r["doc_id"] for r in left.collect()) == Counter(d[0] for d in docs if d[0] not in (1, 2))
    assert decontaminate.decontaminate(df.limit(0), items).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    # Questions and sentences made up for the test.
    chinese, thai = "长江是亚洲最长的河流，它从青藏高原流向哪一片海？", "แม่น้ำสายใดยาวที่สุด"
    items = [(1, "Who wrote Hamlet?"), (2, chinese), (3, thai), (4, "?!"), (5, "Osmium"),
             (6, "Which metal melts at the lowest temperature of all?"), (7, ""),
             (8, "name the ten largest moons of the outer planets now"),
             (9, "in which year did the first railway cross the alps"),
             (10, "in which year did the first steam ship cross the wide ocean")]
    docs = [(1, prose(1) + " who wrote  HAMLET, " + prose(2), "en", "a"), (2, "他问：" + chinese + "没有人知道。", "zh", "a"),
            (3, "ถามว่า" + thai + "ครับ", "th", "a"), (4, "osmium", "en", "a"), (5, "Who wrote the Hamlet", "en", "a"),
            (6, prose(3) + " which metal melts at the lowest temperature of all", "en", "a"),
            (7, "which metal melts at the lowest temperature of them", "en", "a"), (8, "?!", "en", "a"),
            (9, "name the ten largest moons of the outer planets now", "en", "a"),
            (10, "name the ten largest moons of the outer planets then", "en", "a"),
            (11, "in which year did the last railway cross the alps", "en", "a"),
            (12, "in which year did the first steam boat cross the wide ocean", "en", "a"), *odd_rows()]
    found = decontaminate.benchmark_overlaps(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], round(r["matched"], 2)) for r in found.collect()} == {
        (1, 1, 1.0), (2, 2, 1.0), (3, 3, 1.0), (4, 5, 1.0), (6, 6, 1.0), (9, 8, 1.0), (10, 8, 0.9), (11, 9, 0.9),
        (12, 10, 0.92)}
    left = decontaminate.decontaminate(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in left.collect()} >= {1, 4, 5, 7, 8}  # a name or a word removes no document
    assert left.filter("doc_id in (2, 3, 6, 9, 10, 11, 12)").count() == 0


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(docs):
    """Shingle set and group of every document, by comparing all pairs."""
    sets = [shingles(d[1]) for d in docs]
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    return sets, group


def same_groups(found, docs, sets, group):
    lowest = {g: min((d[0] for d, h in zip(docs, group) if h == g and d[0] is not None), default=None)
              for g in group}
    want = Counter((d[0], len(s), lowest[g]) for d, s, g in zip(docs, sets, group))
    return Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == want


def test_near_duplicates_equal_all_pairs(spark):
    docs = odd_rows()
    for group in range(6):
        base = prose(f"g{group}", 150)
        docs += [(group * 100 + k, changed(base, 400 // (k + 1)), "en", "a") for k in range(12)]
        docs.append((group * 100 + 50, base.upper(), "en", "b"))
    sets, group = all_pairs(docs)
    assert same_groups(near_duplicates.near_duplicate_groups(frame(spark, docs)), docs, sets, group)
    left = near_duplicates.drop_near_duplicates(frame(spark, docs), 85).collect()
    assert len(left) == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_large_leaves_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF_SETS", 4)
    base = prose("large", 200).split()
    # One to six changed words: close texts form one large group, others pairs or none.
    docs = [(k, " ".join(f"x{k // 2 if k > 60 else k}y{n}" if (n + 3 * k) % 200 < 5 * (k % 6 + 1) and n % 5 == 0 else w
                         for n, w in enumerate(base)), "en", "a") for k in range(80)]
    sets, group = all_pairs(docs)
    sizes = Counter(group).values()
    assert max(sizes) > 20 and len(sizes) > 10
    assert same_groups(near_duplicates.near_duplicate_groups(frame(spark, docs)), docs, sets, group)


def test_lines_repeated_in_five_documents_stay_in_the_last(spark):
    common, rare = "This line is the same in very many documents", "This line is in four documents, so it stays put"
    docs = [(k, f"{prose(k, 9)}\n  {common.upper() if k % 2 else common}\t\nshort\n" + (rare if k < 4 else ""),
             "en", "a") for k in range(7)] + odd_rows()
    held, last = Counter(), {}

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line).strip(" \t\n\x0b\x0c\r")

    for doc_id, text, *_ in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            held[k] += 1
            last[k] = max(last.get(k, -1), -1 if doc_id is None else doc_id)
    want = Counter()
    for doc_id, text, *_ in docs:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 40 or held[key(x)] < 5
                or (-1 if doc_id is None else doc_id) == last[key(x)]]
        want[doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)] += 1
    found = lines.drop_repeated_lines(frame(spark, docs)).select("row.doc_id", "n_lines", "n_dropped", "kept")
    assert Counter(map(tuple, found.collect())) == want
    assert sum(n[2] for n in want) == 6


def test_ledger_scans_a_text_once_per_rule_version(spark):
    # Made-up credentials.
    texts = ["password = hunter2hunter2", "x\u00e9 AKIA" + "Q" * 16 + " token:abc", "f" * 24, None, "f" * 24]
    docs = frame(spark, [(k, t, "en", "a") for k, t in enumerate(texts)])
    ledger = run_folder(spark, "ledger")
    found = {r["doc_id"]: [(f["kind"], f["start"], f["end"]) for f in r["findings"]]
             for r in secrets.scan_secrets(docs, ledger).select("row.doc_id", "findings").collect()}
    assert found == {0: [("assign", 0, 25)], 1: [("access", 3, 23)], 2: [("hex", 0, 24)], 3: [], 4: [("hex", 0, 24)]}
    assert secrets.read_ledger(spark, ledger).count() == 4 * 3
    secrets.scan_new_blobs(docs, ledger)
    assert secrets.read_ledger(spark, ledger).count() == 4 * 3
    newer = [*secrets.RULES[:2], secrets.Rule("hex", 2, "[0-9a-f]{30,}", least=30)]
    again = secrets.scan_secrets(docs, ledger, newer).select("row.doc_id", "findings").collect()
    assert secrets.read_ledger(spark, ledger).count() == 4 * 4
    assert {r["doc_id"]: len(r["findings"]) for r in again} == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0}


def test_texts_with_very_many_secrets(spark):
    # Made-up credentials: every third value is too short to count.
    texts = [" ".join(f"\u00fc token={'x' * (5 + k % 3)}" for k in range(n)) for n in (1, 255, 256, 257, 70_000)]
    rule = secrets.RULES[0]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select(secrets.spans_of(df["text"], rule).alias("spans")).collect()
    for text, row in zip(texts, found):
        want = [m.span() for m in re.finditer(r"token=(x+)", text) if len(m[1]) >= 6]
        assert [tuple(s) for s in row["spans"]] == want


def test_mix_comes_near_its_targets(spark):
    docs = frame(spark, [(k, prose(k, 20), "en", "abc"[k % 3] if k % 50 else None) for k in range(3000)])
    sized = mixing.sized_documents(docs)
    rows = mixing.with_copies(sized, sized["source"], sized["place"], mixing.mix_plan(sized)).collect()
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        taken[r["row"]["source"]] += r["row"]["size"] * r["copies"]
        size[r["row"]["source"]] += r["row"]["size"]
        target[r["row"]["source"]] = r["target"]
    # Weights 3, 1, 2, 3; sources fill up at twice their size and leave the rest to the others.
    open_sources, want, rest = {"a": 3, "b": 1, "c": 2, None: 3}, {}, 1.5 * sum(size.values())
    while full := [s for s, w in open_sources.items() if rest * w / sum(open_sources.values()) > 2 * size[s]]:
        for s in full:
            want[s] = 2 * size[s]
            open_sources.pop(s)
        rest = 1.5 * sum(size.values()) - sum(want.values())
    want |= {s: rest * w / sum(open_sources.values()) for s, w in open_sources.items()}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 20 for s in want)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(frame(spark, odd_rows())).count() > 0
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_shards_keep_equal_texts_together(spark):
    docs = [(k, prose(k % 400, 30), "en", "a") for k in range(600)] + [(k, prose("hot", 30), "en", "a")
                                                                      for k in range(1000, 1300)] + odd_rows()
    rows = shards.shard_layout(frame(spark, docs), 6).collect()
    assert len(rows) == len(docs)
    slots, of_text, total = defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        of_text[r["text_crc32"]].add(r["shard"])
        total[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert shards.shard_documents(frame(spark, docs).limit(0)).count() == 0


def test_minimax_cuts_equal_all_partitions():
    import itertools

    import numpy as np
    for seed in range(20):
        sizes = np.random.default_rng(seed).integers(0, 50, 9)
        cuts = shards.minimax_cuts(sizes, 4)
        largest = max(sizes[a:b].sum() for a, b in zip([0, *cuts], [*cuts, 9]))
        best = min(max(sizes[a:b].sum() for a, b in zip((0, *c), (*c, 9)))
                   for c in itertools.combinations(range(1, 9), 3))
        assert largest == best


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    passage = prose("exam", 40)
    clean = [(k, prose(k, 60), "en", "a") for k in range(40)]
    docs = clean + [(100, clean[0][1], "en", "a"), (101, prose(7000) + " " + passage, "en", "a"), (102, "123", "en", "a")]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # One source takes one and a half times its words.
    copies = Counter(r["doc_id"] for r in out)
    assert set(copies) == {d[0] for d in clean} and set(copies.values()) == {1, 2}
    assert {hashlib.md5(r["text"].encode()).digest() for r in out} == {hashlib.md5(d[1].encode()).digest() for d in clean}


def test_language_stage_keeps_texts_without_any_label(spark):
    docs = [(d[0], d[1], None, d[3]) for d in [*odd_rows(), (1, prose(1), None, "a")]]
    left = corpus_pipeline.with_language(spark, frame(spark, docs), "")
    assert Counter(r["doc_id"] for r in left.collect()) == Counter(
        d[0] for d in docs if d[1] and re.search("[a-z]", d[1]))


def test_batches_add_only_lines_that_the_runs_do_not_settle(spark):
    def batch(*pairs):
        return spark.createDataFrame([(line, line, doc) for line, doc in pairs], "a long, b long, doc_id long")

    def rows(table):
        return {tuple(r) for r in table.collect()}

    runs = lines.LineRuns(spark, least_docs=3)
    runs.add(batch((1, 10), (1, 11), (1, 12), (2, 10), (3, 10)))
    runs.add(batch((1, 5), (2, 5), (2, 6)))  # line 1 is settled, line 2 is not
    assert runs.levels[0] is None and rows(spark.table(runs.levels[1])) == {(1, 1, 3, 12), (2, 2, 3, 10), (3, 3, 1, 10)}
    runs.add(batch((1, 13), (2, 9), (3, 4)))  # a later document now holds line 1
    assert rows(spark.table(runs.levels[0])) == {(1, 1, 1, 13), (3, 3, 1, 4)}
    assert "Exchange" not in runs._merged(*runs.levels)._jdf.queryExecution().executedPlan().toString()
    assert rows(runs.repeated()) == {(1, 1, 13), (2, 2, 10)}
    runs.forget()


def test_time_for_repeated_lines_grows_with_the_text(spark):
    text = "\n".join(f"{k} is the number of this line, which five documents hold" for k in range(30_000))
    docs = frame(spark, [(k, text, "en", "a") for k in range(5)])
    found = lines.drop_repeated_lines(docs).select("row.doc_id", "n_dropped", "kept").collect()
    assert {(r["doc_id"], r["n_dropped"], r["kept"]) for r in found} == {
        *((k, 30_000, "") for k in range(4)), (4, 0, text)}
