"""Collocations against plain counting, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from wardline.llm import collocations, runs


def plain(rows: list[tuple[str | None, str | None]], least: int, most: int) -> list[tuple]:
    """All phrases of up to five words, counted and scored one by one."""
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        n = sum(c for p, c in own.items() if len(p) == 1)
        usual = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        held = {q[i:i + k] for q in usual for k in range(2, len(q)) for i in range(len(q) - k + 1) if usual[q] >= usual.get(q[i:i + k], n)}
        scored = []
        for p, a in usual.items():
            if p not in held:
                score, _, left, right = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("container", [1 << 15, 40])
def test_collocations_equal_plain_counting(spark, monkeypatch, container):
    monkeypatch.setattr(collocations, "CONTAINER", container)
    monkeypatch.setattr(collocations, "HELD", 20 * container)
    rng = random.Random(3)
    common, rare = ["the", "of", "é", "a"], [f"w{i}" for i in range(60)]
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("fr", " .,"), (None, "New York, new york\nNEW york city")]
    for i in range(150):
        words = [rng.choice(common if rng.random() < 0.5 else rare) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words) + 1), rng.choice(["new york city hall", "ha ha ha ha ha ha", "x,y z. Q"]))
        rows.append((rng.choice(["en", "en", "fr", None]), rng.choice([" ", "  ", "\t"]).join(words)))
    rows += [("en", "very long " * 30_000)] + rows[20:40]
    table = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    got = collocations.collocations(table, least=5, most=25)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 25)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_runs_keep_their_numbers():
    columns = [np.array([1, 1, 2**64 - 1], np.uint64), np.array([5, 2**63, 0], np.uint64)]
    assert [c.tolist() for c in runs.unpack(runs.pack(*columns), 2)] == [c.tolist() for c in columns]
    assert [len(c) for c in runs.unpack(runs.pack(columns[0][:0]), 1)] == [0]
