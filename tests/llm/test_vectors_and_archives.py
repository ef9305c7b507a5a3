"""Top-k search and revisit resolution against plain Python, on invented rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wardline.llm import ball_tree, revisits


def test_top_k_equals_brute_force_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 150)
    monkeypatch.setattr(ball_tree, "BLOCK_QUERIES", 20)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (600, 5))
    vectors[100:200] = vectors[7]  # a large group of copies: ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 5), (601, None), (602, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = ball_tree.top_k(table, F.col("vec_id") % 10 == 0, 7)
    want = []
    for q in range(0, 600, 10):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_large_integers_are_multiplied_exactly():
    points = np.array([[2**30, 1], [2**30, 2], [2**30, 3]])
    got = ball_tree.search(points[:1], np.array([9]), np.array([ball_tree._LOWEST]), points, np.array([1, 2, 3]), 2)
    assert [x.tolist() for x in got] == [[0, 0], [3, 2], [2**60 + 3, 2**60 + 2]]


def test_search_skips_branches_and_misses_nothing(monkeypatch):
    monkeypatch.setattr(ball_tree, "LEAF", 8)
    rng = np.random.default_rng(4)
    centres = rng.integers(-900, 900, (16, 3))
    points = np.concatenate([c + rng.integers(-5, 6, (64, 3)) for c in centres])
    ids, queries = np.arange(len(points)), points[::64]

    def size(ball):
        return 1 + sum(map(size, ball.parts))

    seen, bounds = [], ball_tree.Ball.bounds
    monkeypatch.setattr(ball_tree.Ball, "bounds", lambda ball, q, lengths: seen.append((ball, len(q))) or bounds(ball, q, lengths))
    number, found, score = ball_tree.search(queries, ids[::64], np.full(16, ball_tree._LOWEST), points, ids, 5)
    for i, q in enumerate(queries):
        best = sorted((-int(q @ p), j) for j, p in enumerate(points) if j != 64 * i)[:5]
        assert list(zip((-score[number == i]).tolist(), found[number == i].tolist())) == best
    nodes = size(ball_tree.ball_tree(points.astype(float)))
    assert len(seen) < nodes and sum(n for _, n in seen) < nodes * len(queries) / 3


def test_revisits_take_the_latest_earlier_response(spark):
    header = lambda **h: [(k.replace("_", "-"), v) for k, v in h.items()]
    rows = [
        ("r1", "response", "http://A.com:80", 10, 200, header(ETag='"1"', Content_Type="text/html"), "one"),
        ("r2", "response", "http://a.com/#x", 20, 200, header(ETag='"2"', Content_Type="text/html"), "two"),
        ("early", "revisit", "http://a.com/", 5, 304, [], None),
        ("first", "revisit", "http://a.com/", 20, 304, header(etag='W/"1"', Content_Type="no", Expires="later"), None),
        ("second", "revisit", "http://a.com/", 21, 304, None, None),
        ("changed", "revisit", "http://a.com/", 22, 304, header(ETag='"1"'), None),
        ("other", "revisit", "http://a.com/b", 22, 304, [], None), ("none", "revisit", None, None, 304, [], None),
    ]
    table = spark.createDataFrame(
        rows, "record_id string, record_type string, target_uri string, date long, status int, headers array<struct<name:string,value:string>>, body string")
    got = {r.record_id: r for r in revisits.resolve_revisits(table, ["body"]).collect()}
    assert {k: (r.outcome, r.body) for k, r in got.items()} == {
        "early": ("missing", None), "first": ("resolved", "one"), "second": ("resolved", "two"), "changed": ("changed", None),
        "other": ("missing", None), "none": ("missing", None)}
    unnamed = [(None, "revisit", "http://a.com/", 21, 304, [], None)] * 3 + [(None, "revisit", "http://a.com/", 1, 304, [], None)]
    more = revisits.resolve_revisits(spark.createDataFrame([*rows, *unnamed], table.schema), ["body"]).where("record_id is null").collect()
    assert sorted((r.date, r.outcome, r.body) for r in more) == [(1, "missing", None)] + [(21, "resolved", "two")] * 3
    assert {(h["name"], h["value"]) for h in got["first"].headers} == {("Content-Type", "text/html"), ("etag", 'W/"1"'), ("Expires", "later")}
