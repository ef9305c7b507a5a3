"""Toxic passage search: maximum-scoring segments of word log-odds.

Each term, a word or the beginning of longer words, gets the log-odds between
toxic and other labelled documents, under a Dirichlet prior taken from the counts
of the whole corpus.  A word scores as its strongest term.  A linear scan
finds every maximal segment of positive total, and extreme-value statistics turn
the segment totals into the probability that harmless text holds such a passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import WORDS, Tokens, tokenize

#: Words of prior weight in each class.
PRIOR_WORDS = 2000.0
#: Bytes of the word beginnings that count as terms beside the whole words.
STEMS = (4, 6, 8)
#: Standard errors by which a term's log-odds must be proven, and the least to be proven: a common word's small bias is no sign.
SIGNIFICANT = 1.96
LEAST_ODDS = 1.0
#: Hits in toxic documents that a term needs: what occurs once may be any name.
LEAST_HITS = 2


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of known terms (sorted hashes), of all other words, and the calibration.

    ``decay`` is the rate at which the chance of a segment falls with its total;
    ``share`` is the share of toxic documents among the labelled ones.
    """

    terms: np.ndarray
    scores: np.ndarray
    other: float
    decay: float
    share: float


def decay_rate(chances: np.ndarray, scores: np.ndarray) -> float:
    """The positive root r of sum(chances * exp(r * scores)) = 1 for scores with a negative mean."""
    low, high = 0.0, 1.0
    value = lambda r: float((chances * np.exp(np.minimum(r * scores, 500))).sum())
    while value(high) < 1 and high < 1e6:
        high *= 2
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if value(middle) < 1 else (low, middle)
    return low or high


def proven_odds(toxic: np.ndarray, other: np.ndarray, toxic_words: float, other_words: float) -> np.ndarray:
    """Lower bound of the log-odds by the counts alone, from the score interval of each term's toxic share.

    It grows with the count and stays finite for a term that other documents never hold.
    """
    n, z = toxic + other, SIGNIFICANT ** 2
    low = toxic + z / 2 - np.sqrt(z * (toxic * other / n + z / 4))
    return np.log(low / (n + z - low)) - np.log(toxic_words / other_words)


def build_model(
    terms: np.ndarray, toxic: np.ndarray, other: np.ndarray, corpus: np.ndarray,
    toxic_words: float, other_words: float, corpus_words: float, share: float,
) -> ToxicityModel:
    """Model from each term's counts in toxic, other and all documents, and the three totals.

    A term too rare for its frequency in harmless text to be known scores what its counts prove.
    """
    prior = PRIOR_WORDS * np.maximum(corpus, 1) / max(corpus_words, 1.0)
    a, b = toxic + prior, other + prior
    odds = np.log(a / (toxic_words + PRIOR_WORDS - a)) - np.log(b / (other_words + PRIOR_WORDS - b))
    known = odds - SIGNIFICANT * np.sqrt(1 / a + 1 / b) > LEAST_ODDS
    odds = np.where(known, odds, np.minimum(odds, proven_odds(toxic, other, max(toxic_words, 1.0), max(other_words, 1.0))))
    keep = odds > LEAST_ODDS
    terms, odds, chances = terms[keep], odds[keep], b[keep] / (other_words + PRIOR_WORDS)
    order = np.argsort(terms)
    rest = -1.0
    if not len(terms):
        return ToxicityModel(terms, odds, rest, 1.0, share)
    spread = np.concatenate([chances, [max(1 - chances.sum(), 1e-9)]])
    values = np.concatenate([odds, [rest]])
    if (spread * values).sum() >= 0:  # unmarked words must outweigh chance hits
        rest = -2 * float((chances * odds).sum()) / spread[-1]
        values[-1] = rest
    return ToxicityModel(terms[order], odds[order], rest, decay_rate(spread, values), share)


def maximal_segments(at: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(first, last, total)`` of a text, in linear time.

    ``at`` and ``scores`` hold the positive positions; words between them score
    ``other``, which is negative.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, link to a lower sum before
    total, previous = 0.0, -1
    for i, s in zip(at, scores, strict=True):
        left = total + other * (i - previous - 1)
        total, previous = left + s, i
        first, right = i, total
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                found.append((first, i, left, right, j))
                break
            first, left = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, right - left) for first, last, left, right, _ in found]


def term_forms(tokens: Tokens) -> list[np.ndarray]:
    """Each word's terms: the whole word, then its beginnings, 0 where it is too short."""
    return [tokens.hashes, *tokens.heads(STEMS)]


def word_scores(tokens: Tokens, model: ToxicityModel) -> np.ndarray:
    """The strongest term's score of each word of a slice, 0 for words without one."""
    out = np.zeros(len(tokens.hashes))
    if len(model.terms):
        for form in term_forms(tokens):
            spot = np.minimum(np.searchsorted(model.terms, form), len(model.terms) - 1)
            np.maximum(out, np.where(model.terms[spot] == form, model.scores[spot], 0.0), out=out)
    return out


def passages(scores: np.ndarray, model: ToxicityModel) -> list[tuple[int, int, float]]:
    """Significant segments ``(first word, last word, surprise)`` of one document.

    The surprise is minus the log of the expected number of such segments in
    harmless text of this length; only positive ones are returned.
    """
    at = np.flatnonzero(scores)
    if not len(at):
        return []
    segments = maximal_segments(at.tolist(), scores[at].tolist(), model.other)
    length = math.log(len(scores))
    return [(a, b, x) for a, b, s in segments if (x := model.decay * s - length) > 0]


def probability(surprises: list[float], share: float) -> float:
    """Chance that a document is toxic, given its significant segments and the share of toxic ones."""
    return share / (share + (1 - share) * math.exp(-min(sum(surprises), 500.0)))


def _class_counts(sample: DataFrame, text: str) -> DataFrame:
    """``(term, toxic, other)`` counts of labelled rows, summed within each batch first; term 0 counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = batch["y"].to_numpy(zero_copy_only=False)
            for tokens in tokenize(batch[text], WORDS):
                forms = np.concatenate(term_forms(tokens))
                toxic = np.tile(np.repeat(y[tokens.first:tokens.last], tokens.counts()), 1 + len(STEMS))
                terms, spot = np.unique(forms[forms != 0], return_inverse=True)
                toxic = toxic[forms != 0]
                hits = np.bincount(spot, toxic, len(terms)).astype(np.int64)
                words = int((tokens.counts() * y[tokens.first:tokens.last]).sum())
                yield pa.RecordBatch.from_arrays([
                    np.append(terms.view(np.int64), 0), np.append(hits, words),
                    np.append(np.bincount(spot, minlength=len(terms)) - hits, len(tokens.hashes) - words),
                ], ["term", "toxic", "other"])

    parts = sample.select("y", text).mapInArrow(count, "term long, toxic long, other long")
    return parts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _corpus_counts(documents: DataFrame, text: str, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each of the sorted terms, and any word, occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(len(terms), np.int64), 0
        for batch in batches:
            for tokens in tokenize(batch[text], WORDS):
                for form in term_forms(tokens):
                    spot = np.minimum(np.searchsorted(terms, form), len(terms) - 1)
                    found += np.bincount(spot[terms[spot] == form], minlength=len(terms))
                total += len(tokens.hashes)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([np.append(at, -1), np.append(found[at], total)], ["at", "n"])

    rows = documents.select(text).mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(terms) + 1, np.int64)
    counts[rows["at"].to_numpy(np.int64)] = rows["n"].to_numpy()
    return counts[:-1], int(counts[-1])


def fit(documents: DataFrame, sample: DataFrame, text: str = "text") -> ToxicityModel:
    """Learn from ``(key, y, text)`` rows, with a prior from the texts of all ``documents``.

    All terms with ``LEAST_HITS`` hits in toxic rows reach Spark's driver; the size of
    the sample bounds their number.  Without toxic rows no term is
    significant and every document scores the same.
    """
    counts = _class_counts(sample, text)
    shares = sample.agg(F.avg("y")).first()[0]
    top = counts.where((F.col("toxic") >= LEAST_HITS) | (F.col("term") == 0)).toPandas()
    terms = top["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, toxic, other = terms[order], top["toxic"].to_numpy(float)[order], top["other"].to_numpy(float)[order]
    (toxic_words, toxic), (other_words, other), terms = (toxic[:1], toxic[1:]), (other[:1], other[1:]), terms[1:]
    share = min(max(float(shares or 0.0), 0.001), 0.25)
    if not len(terms):
        return ToxicityModel(terms, toxic, -1.0, 1.0, share)
    corpus, words = _corpus_counts(documents, text, terms)
    return build_model(terms, toxic, other, corpus, float(toxic_words[0]), float(other_words[0]), words, share)


def finder(model: ToxicityModel, text: str | Column = "text") -> Column:
    """A struct column: the document's ``score`` and its ``passages`` (first and last word, surprise)."""

    @F.arrow_udf("score double, passages array<struct<first:long,last:long,surprise:double>>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for tokens in tokenize(texts, WORDS):
            scores = word_scores(tokens, model)
            found += [passages(scores[a:b], model) for a, b in zip(tokens.offsets[:-1], tokens.offsets[1:], strict=True)]
        return pa.StructArray.from_arrays([
            pa.array([probability([x for _, _, x in p], model.share) for p in found], pa.float64()),
            pa.array([[{"first": a, "last": b, "surprise": x} for a, b, x in p] for p in found],
                     pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("surprise", pa.float64())]))),
        ], ["score", "passages"])

    return find.asNondeterministic()(text)  # keeps Spark from scanning twice


def score_documents(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``documents`` with a struct column ``name`` of score and passages, one scan and no shuffle.

    Null and empty texts have no passage and score the share of toxic labels,
    which is at most a quarter.
    """
    return documents.withColumn(name, finder(model, text))
