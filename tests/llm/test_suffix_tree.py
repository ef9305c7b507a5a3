"""The suffix tree against a plain one built from dictionaries, on invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wardline.llm import suffix_tree

TREE = suffix_tree.Tree(strength=(20.0, 2.0), occurrences=2, gain=1.0)


def words_of(text: str | None) -> list[str | None]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


class PlainTree:
    """Counts, held contexts and smoothed probabilities, context by context."""

    def __init__(self, texts: list[str | None]) -> None:
        self.single, self.after = Counter(), defaultdict(Counter)
        for words in map(words_of, texts):
            self.single.update(words)
            for i, w in enumerate(words):
                for depth in (1, 2):
                    if i >= depth:
                        self.after[tuple(words[i - depth:i])][w] += 1
        self.held: set[tuple] = set()
        for context in sorted(self.after, key=len):
            times, strength = self.after[context].total(), TREE.strength[len(context) - 1]
            gain = 0.0
            for w, c in self.after[context].items():
                p = self.chance(w, context[1:])
                gain += c * math.log((c - 1 + strength * p) / (times - 1 + strength) / p)
            if times >= TREE.occurrences and gain >= TREE.gain:
                self.held.add(context)

    def chance(self, word: str | None, context: tuple) -> float:
        if not context:
            return (self.single[word] + 1) / (self.single.total() + len(self.single) + 1)
        p = self.chance(word, context[1:])
        if context not in self.held:
            return p
        strength = TREE.strength[len(context) - 1]
        return (self.after[context][word] + strength * p) / (self.after[context].total() + strength)


@pytest.mark.parametrize("chunk_bytes", [1 << 23, 900])
def test_scores_equal_a_plain_tree(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(suffix_tree, "CHUNK_BYTES", chunk_bytes)
    rng = random.Random(5)
    follow = {f"w{i}": [f"w{rng.randrange(40)}" for _ in range(3)] for i in range(40)}
    texts: list[str | None] = [None, "", " \n", "New words only"]
    for _ in range(80):
        words = ["w1"]
        for _ in range(rng.randrange(40)):
            words.append(rng.choice(follow[words[-1]]) if rng.random() < 0.8 else f"w{rng.randrange(40)}")
        texts.append(" ".join(words).replace("w1 ", "W1  "))
    texts += [texts[9], texts[9], "again " * 4_000]
    trained = [i % 4 != 3 for i in range(len(texts))]
    rows = [(None if i == 20 else i, t, k, "x") for i, (t, k) in enumerate(zip(texts, trained, strict=True))]
    table = spark.createDataFrame(rows, "doc_id long, text string, known boolean, score string").repartition(3)
    got = {r.doc_id: r for r in suffix_tree.score_texts(table, F.col("known"), tree=TREE).collect()}
    plain = PlainTree([t for t, k in zip(texts, trained, strict=True) if k])
    assert {len(c) for c in plain.held} == {1, 2} and len(got) == len(texts)
    assert sum(plain.chance(w, ("w2", "w1")) for w in plain.single) + plain.chance("unseen", ("w2", "w1")) == pytest.approx(1.0)
    for key, text, _, _ in rows:
        words, row = words_of(text), got[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in plain.single for w in words), plain.single.total())
        assert row.base_score == pytest.approx(sum(math.log10(plain.chance(w, ())) for w in words))
        longest = lambda i: tuple(words[max(0, i - 2):i])
        assert row.score == pytest.approx(sum(math.log10(plain.chance(w, longest(i))) for i, w in enumerate(words)), abs=1e-6)


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {r.doc_id: (r.n_tokens, r.n_known, r.score) for r in suffix_tree.score_texts(table, F.lit(None).cast("boolean")).collect()} == {
        1: (3, 0, 0.0), 2: (1, 0, 0.0)}
    assert suffix_tree.score_texts(table.limit(0), F.lit(True)).collect() == []
