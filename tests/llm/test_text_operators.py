"""Text operators against brute force on small, invented rows, odd ones included."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardline.llm import components, curriculum, decontamination, license_scan, quality, set_join, toxicity, url_filter, virtual_slots
from wardline.llm.text import FIELDS, WORDS, tokenize
from wardline.workspace import run_dir

DOCUMENT = "doc_id long, text string, source string, score string"


def words_of(text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+") -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def documents(spark):
    """Random words with copies, near copies, and odd texts; ``score`` clashes with result names."""
    rng = random.Random(7)
    vocabulary = [f"w{i}é" for i in range(400)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    texts = [None, "", " \n", "One", "one", "x" * 3_000_000, "tiny text", "tiny  TEXT"]
    for edits in range(40):
        words = list(base)
        for _ in range(edits % 8):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [" ".join(base[:60] + [rng.choice(vocabulary) for _ in range(60)]) for _ in range(10)]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(n)) for n in range(1, 30)]
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[10], rows[10], (None, texts[10], "s1", "x")], DOCUMENT).repartition(4).cache()


def test_tokens_match_regular_expressions():
    texts = ["Ab c-D é x", None, "", "a" * 700_000 + " b", "İ ŞA9_9"]
    for alphabet, pattern in ((WORDS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (FIELDS, r"[^\x20\x09-\x0D]+")):
        hashes = [d.tolist() for t in tokenize(pa.array(texts), alphabet) for d in t.documents()]
        lists = [words_of(t, pattern) for t in texts]
        assert [len(h) for h in hashes] == [len(w) for w in lists]
        pairs = set(zip(itertools.chain(*lists), itertools.chain(*hashes), strict=True))
        assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(documents, percent):
    rule = set_join.Rule(words=3, percent=percent)
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    sets = []
    for _, text in rows:
        w = words_of(text, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = root[i], root[j]
            root = [a if r == b else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    want = sorted((str(k), len(s), str(least[r])) for (k, _), s, r in zip(rows, sets, root, strict=True))
    got = set_join.near_duplicates(documents, rule=rule).collect()
    assert sorted((str(r.doc_id), r["size"], str(r.component)) for r in got) == want


def test_rows_are_judged_one_by_one(spark):
    """Null and repeated keys: one row of each text stays, and each is mixed by its own size."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("a", 20), ("b", 30), ("c", 40), ("d", 50)))
    rows = [(None, a), (None, a), (None, b), (1, c), (1, c), (2, c), (2, d), (3, None), (3, None)]
    table = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    left = set_join.without_near_duplicates(table)
    assert left.columns == table.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in left.collect()) == sorted(
        [("None", a), ("None", b), ("1", c), ("2", d), ("3", "None"), ("3", "None")])
    mixed = [r.text for r in curriculum.mix_documents(table.where("text is not null"), share=2.0).collect()]
    assert sorted(mixed) == sorted(2 * [t for _, t in rows if t])


def test_masks_differ_in_no_more_bits_than_sets_in_shingles():
    draw = np.random.default_rng(5)
    pool = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    for size, changed in ((1, 1), (40, 3), (400, 60), (2500, 400)):
        a, b = pool[:size], np.append(pool[changed:size], pool[size:size + changed // 2])
        bits = [np.unpackbits(set_join.parity_mask(x).view(np.uint8)) for x in (a, b)]
        assert (bits[0] != bits[1]).sum() <= len(np.setxor1d(a, b))


def test_set_join_of_nothing(documents):
    assert set_join.near_duplicates(documents.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


@pytest.mark.parametrize("block", [1 << 20, 12])
def test_benchmark_spans_equal_a_word_by_word_search(spark, documents, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    source = [r for r in documents.collect() if r.text and 100 < len(words_of(r.text)) < 200][:3]
    items = [(1, " ".join(words_of(source[0].text)[5:30])), (2, "Tiny, text!"), (3, None), (4, "..."), (5, "never seen words here")]
    items += [items[0], (None, " ".join(words_of(source[1].text)[-10:]))]
    windows = {}
    for item, text in items:
        w = words_of(text)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add("" if item is None else str(item))
    found = decontamination.find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    for r in found.collect():
        w, hit, names = words_of(r.text), set(), set()
        for i in range(len(w)):
            for size in {len(x) for x in windows}:
                if i + size <= len(w) and tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(w[i:i + size])]
        assert hit == {i for s in r.found.spans for i in range(s.first, s.last + 1)}
        assert (r.found.n_words, r.found["items"]) == (len(w), sorted(names))


def test_an_empty_benchmark_hits_nothing(spark, documents):
    found = decontamination.find_benchmark_passages(documents, spark.createDataFrame([], "item_id long, text string"))
    assert found.where("size(found.items) > 0").count() == 0 and found.count() == documents.count()


def test_edited_notice_is_found_where_it_stands(spark):
    notice = words_of(license_scan.TEMPLATES[1][1])
    edited = [*notice[:20], "quite", "new", *notice[20:]]
    rows = [(1, " ".join(["before"] * 7 + edited)), (2, "the software is free"), (3, None), (4, "MIT License, MIT license"), (4, "MIT License, MIT license")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_base, r.first_word, r.last_word, r.labels) for r in license_scan.scan_licenses(table).collect() if r.doc_id != 3)
    assert got == [(1, 0, None, None, "mit"), (2, 0, None, None, ""), (4, 2, 0, 2, "mit"), (4, 2, 0, 2, "mit")]
    span = license_scan.license_spans(table, license_scan.row_key("doc_id"), "text").where("last_word > 50").first()
    assert (span.first_word, span.last_word) == (7, 7 + len(edited) - 1)


def test_one_word_decides_between_similar_notices(spark):
    notice = "Words before. This work is licensed under a Creative Commons {} International License. Words after."
    names = {
        "Attribution 4.0": "cc-by", "Attribution-NonCommercial 4.0": "cc-by-nc", "Attribution-Non-Commercial 4.0": "cc-by-nc",
        "Attribution-ShareAlike 4.0": "cc-by-sa", "Attribution-NoDerivatives 4.0": "cc-by-nd", "Attribution-NonCommercial 3.0": "cc-by-nc",
        "Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa", "Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
    }
    texts = {notice.format(n): label for n, label in names.items()}
    texts[" ".join(list(texts)[:2])] = "cc-by,cc-by-nc"
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(rows).collect()}
    assert got == dict(enumerate(texts.values()))


def test_shards_are_level_and_places_gapless(spark, documents):
    placed = virtual_slots.shard_documents(documents.where("length(text) < 10000 or text is null"), run_dir(spark, "test"), 5).toPandas()
    for _, rows in placed.groupby("shard"):
        assert sorted(rows.position) == list(range(len(rows)))
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= placed["size"].max()


def test_rebalancing_moves_few_slots_and_covers_new_shards():
    sizes = np.random.default_rng(1).integers(1, 100, 4096)
    before = virtual_slots.rebalanced(virtual_slots.first_map(24), sizes, 24)
    after = virtual_slots.rebalanced(before, sizes, 25)
    load = np.bincount(after, sizes, 25)
    assert load.max() - load.min() <= 100 and sizes[before != after].sum() < 0.06 * sizes.sum()


def test_mix_meets_targets_in_training_order(spark, documents):
    rows = documents.where("length(text) < 10000 or text is null")
    plan = curriculum.plan_mix(rows).toPandas()
    assert (plan.taken <= 2 * plan["size"]).all() and len(plan) == rows.count()
    assert (plan.taken == plan["size"] * plan.places.map(len)).all()
    by = plan.groupby(plan.source.fillna("~")).agg(size=("size", "sum"), most=("size", "max"), target=("target", "max"), taken=("taken", "sum"))
    assert (abs(by.taken - by.target) <= by.most / 2).all() and abs(by.target.sum() - 1.5 * by["size"].sum()) < 1e-3
    assert all(0 <= p["position"] <= 1 for places in plan.places for p in places)
    mixed = curriculum.mix_documents(rows.where("doc_id is not null").dropDuplicates(["doc_id"]))
    assert mixed.columns == rows.columns and mixed.count() > 0


def test_mix_of_many_small_sources_holds_whole_texts(spark):
    texts = {i: " ".join(f"d{i}w{j}" for j in range(12)) for i in range(9)}
    table = spark.createDataFrame([(i, t, f"s{i}") for i, t in texts.items()], "doc_id long, text string, source string")
    mixed = curriculum.mix_documents(table).collect()
    assert {r.doc_id for r in mixed} == set(texts) and all(r.text == texts[r.doc_id] for r in mixed)
    taken = {r.doc_id: r.taken for r in curriculum.plan_mix(table).collect()}
    assert taken == {i: 12 * sum(r.doc_id == i for r in mixed) for i in texts}


def test_demand_is_inverted(spark):
    schedule = (1.3, 1.0, 0.7)
    times = spark.range(101).select(curriculum.time_of_demand(F.col("id") / 100.0, schedule).alias("t")).toPandas().t
    grid = np.linspace(0, 1, 100_001)
    demand = np.cumsum(np.interp(grid, curriculum.KNOTS, schedule))
    assert np.allclose(np.interp(times, grid, demand / demand[-1]), np.arange(101) / 100, atol=1e-4)


def test_url_rules_and_model(spark):
    urls = [f"http://a{i}.org/good/{i}" for i in range(60)] + [f"http://b{i}.com/de/bad{i}" for i in range(60)]
    odd = ["HTTP://WWW.Example.ORG/es/1?x#y", "http://notexample.org", None, "", "no-scheme", "http://x.net/good/5", "http://x.net/de/bad5", "http://x.net?q/r"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls + odd + odd)], "page_id long, url string")
    got = {r.url: r.judged for r in url_filter.judge_urls(rows).collect()}
    assert got["HTTP://WWW.Example.ORG/es/1?x#y"][:4] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert got["http://notexample.org"].rule is None and got[None][:3] == ("", "", None) and got["http://x.net?q/r"].path == ""
    assert (got["http://x.net/good/5"].verdict, got["http://x.net/de/bad5"].verdict) == ("allow", "block")
    assert url_filter.judge_urls(rows).count() == len(urls) + 2 * len(odd)


def test_maximal_segments_equal_the_recursive_definition():
    rng = random.Random(3)

    def slow(scores, offset=0):
        spans = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        best = max(spans, default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return slow(scores[:a], offset) + [(offset + a, offset + b - 1, best[0])] + slow(scores[b:], offset + b)

    for _ in range(60):
        scores = [rng.choice([-2, -2, 3, 5, 7.5]) for _ in range(12)]
        at = [i for i, s in enumerate(scores) if s > 0]
        got = toxicity.maximal_segments(at, [scores[i] for i in at], -2)
        assert sum(s for *_, s in got) == pytest.approx(sum(s for *_, s in slow(scores)))
        assert max((s for *_, s in got), default=0) == max((s for *_, s in slow(scores)), default=0)


def test_rare_words_of_toxic_rows_alone_count():
    """Invented counts: rare words with and without a harmless use, and an even one."""
    toxic, other = np.array([94.0, 94.0, 12.0, 10.0]), np.array([0.0, 1.0, 0.0, 80.0])
    model = toxicity.build_model(np.arange(1, 5, dtype=np.uint64), toxic, other, toxic + other, 9e5, 7.2e6, 2.7e7, 0.1)
    assert model.terms.tolist() == [1, 2, 3] and model.scores[0] > model.scores[2]
    scores = np.zeros(80)
    scores[40] = model.scores[0]
    assert [p[:2] for p in toxicity.passages(scores, model)] == [(40, 40)]


def test_classifiers_learn_and_score_odd_texts(spark):
    """Invented words: 'vile' marks the toxic rows, runs of '!!' the poor ones."""
    rng = random.Random(5)
    text = lambda bad: " ".join(rng.choice(["vile", "calm!!"] if bad and i % 9 == 0 else [f"w{rng.randrange(300)}"]) for i in range(80))
    rows = [(i, int(i % 4 == 0), text(i % 4 == 0)) for i in range(400)]
    sample = spark.createDataFrame(rows, "doc_id long, y int, text string")
    tests = spark.createDataFrame([(0, "quiet words w1 w2 w3 " * 9), (1, "vile w4 w5 w6 w7 w8 " * 9), (2, None), (3, "")], "doc_id long, text string")
    model = toxicity.fit(sample, sample)
    harm = [r.toxicity.score for r in toxicity.score_documents(tests, model).orderBy("doc_id").collect()]
    assert harm[1] > 0.9 and max(harm[0], harm[2], harm[3]) < 0.3
    weights = quality.fit(sample)
    scores = [r.score for r in quality.score_documents(tests, weights).orderBy("doc_id").collect()]
    assert scores[1] > 0.5 > scores[0] and scores[2] == scores[3]
    empty = sample.limit(0)
    assert quality.score_documents(tests, quality.fit(empty)).where("score = 0.5").count() == 4
    assert toxicity.score_documents(tests, toxicity.fit(tests, empty)).where("toxicity.score < 0.3").count() == 4
