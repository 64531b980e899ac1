"""Language, toxicity, vector and URL operators on small made-up tables."""

import random

import numpy as np

from corpus_rows import frame, odd_rows, prose

from sideline.llm import language, toxicity, urls, vectors


def test_languages_of_held_out_texts(spark):
    words = {"en": "the and of that with this from were which".split(), "de": "der und nicht das mit ist auf eine für".split(),
             "fr": "le la des que dans est pour avec été".split()}
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(words[lang], k=12)), lang, "a") for k, lang in enumerate([*words] * 60)]
    model = language.fit_languages(frame(spark, rows[:120]))
    found = language.identify_languages(frame(spark, rows[120:] + odd_rows()), *model).select("row.*", "lang_pred").collect()
    assert all(r["lang_pred"] == r["lang"] for r in found if r["doc_id"] is not None and r["doc_id"] < 900)
    unknown = {r["doc_id"] for r in found if r["lang_pred"] == "und"}
    assert unknown == {900, 901, 902, 907}
    letters = [(k, t, None, None) for k, t in enumerate(["½ ² ①", "٣ _ 7", "½ ñ", "12 ʰ", "中"])]
    named = {r["row"]["doc_id"]: r["lang_pred"] != "und" for r in language.identify_languages(frame(spark, letters), *model).collect()}
    assert named == {0: False, 1: False, 2: True, 3: True, 4: True}
    empty = language.fit_languages(frame(spark, rows).limit(0))
    assert language.identify_languages(frame(spark, rows[:1]), *empty).first()["lang_pred"] == "und"


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    bad = [f"grumble{c}x" for c in "abcdefghij"]  # invented insults
    rows = []
    for k in range(600):
        text = prose(k, 40).split()
        if k % 5 == 0:
            for w in rng.sample(bad, 4):
                text.insert(rng.randrange(40), w)
        rows.append((k, " ".join(text), int(k % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.filter("doc_id < 400"))
    found = toxicity.toxicity_scores(df.filter("doc_id >= 400"), *model).select("row.toxic", "score").collect()
    assert all((r["score"] >= 0.3) == (r["toxic"] == 1) for r in found)
    odd = toxicity.toxicity_scores(frame(spark, odd_rows()), *model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r["score"] <= 1 for r in odd)
    assert toxicity.fit_toxicity(df.limit(0))[1] < -10


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 32))
    for k in range(100, 200):
        x[k] = x[k % 10] + 0.25 * rng.normal(size=32) * (k % 2 + 0.3)
    x[250:260] = x[0]
    rows = [(k, [float(v) for v in r]) for k, r in enumerate(x.astype(np.float32))]
    rows += [(900, None), (901, [0.0] * 32), (902, [float("nan")] * 32), (903, []), (904, [1.0] * 5), (905, [None] * 32)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    y = np.array([r[1] for r in rows[:300]], np.float32).astype(float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    link = y @ y.T >= 0.9
    np.fill_diagonal(link, False)
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(df).collect()}
    assert len(found) == len(rows)
    hits = sum(found[k]["n_links"] for k in range(300))
    assert 0.95 * link.sum() <= hits <= link.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(900, 906))
    assert all(found[k]["component_id"] == 0 for k in range(250, 260))
    assert vectors.near_duplicate_vectors(df.limit(0)).count() == 0


def test_links_of_vectors_with_a_common_direction(spark):
    rng = np.random.default_rng(4)
    common = np.eye(64)[0]
    x = rng.normal(size=(2000, 64))
    x = common + x / np.linalg.norm(x, axis=1, keepdims=True)  # the mean has a squared length of a half
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    pairs = vectors.turned(x[:1000], rng.normal(size=(1000, 64)), 0.901)
    rows = [(k, r.tolist()) for k, r in enumerate(np.concatenate([x, pairs]))]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.filter("vec_id >= 2000 and n_links > 0").count() >= 950


def test_vectors_of_every_length_are_compared(spark):
    rng = np.random.default_rng(5)
    rows = []
    for dims, n in ((32, 150), (16, 120), (8, 3)):
        x = rng.normal(size=(n, dims)).tolist()
        rows += [(len(rows) + k, v) for k, v in enumerate(x + x)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows) and all(r["n_links"] >= 1 for r in found)
    assert sum(r["kept"] for r in found) <= len(rows) // 2


def test_url_rules_equal_a_scan_of_all_rules(spark, monkeypatch):
    monkeypatch.setattr(urls, "PART_URLS", 3)  # so that one domain is swept in several parts
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow"),
             ("example.org", "/en/1", "block"), ("com", "", "block"), ("a.example.org", "/es/", "allow")]
    hosts = ["example.org", "a.example.org", "b.a.example.org", "notexample.org", "x.com", "com", "org", "x.net", ""]
    paths = ["", "/", "/es/", "/es/ok/1", "/es", "/en/12", "/en/2", "/ES/"]
    pages = [(k, f"http://{h.upper()}{p}{q}") for k, (h, p, q) in enumerate(
        (h, p, q) for h in hosts for p in paths for q in ("", "?a=/es/", "#x"))]
    pages += [(None, None), (1, "no scheme"), (1, "a://b://c")]

    def best(url):
        if url is None or "://" not in url:
            return ("", "", None, "allow")
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:]
        path = path[:min([path.find(c) for c in "?#" if c in path], default=len(path))]
        fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        top = max(fits, key=lambda r: (r[0].count("."), len(r[1])), default=None)
        return (host, path, top and top[0] + top[1], top[2] if top else "allow")

    df = spark.createDataFrame(pages, "page_id long, url string")
    found = urls.filter_urls(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert sorted(str(tuple(r)) for r in found) == sorted(str((k, *best(u))) for k, u in pages)


def test_patterns_see_disguised_words_and_shared_beginnings():
    def buckets(text):
        found, owner = toxicity._features([b"", text.encode()])
        assert (owner == 1).all()
        return set(found.tolist())

    # An insult made up for the test, spelled with digits and symbols.
    plain, disguised = buckets("idiot"), buckets("1d10t")
    patterns = {b for b in disguised if b % 2}
    assert len(patterns) == 1 and not any(b % 2 for b in plain)
    assert min(patterns) - 1 in plain
    assert not any(b % 2 for b in buckets("wonder wonder"))  # one word twice
    assert len({b for b in buckets("wonderful wonderfully") if b % 2}) == 2  # five and seven letters
