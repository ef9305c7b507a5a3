"""Benchmark passages inside documents, found by an exact, prefix-filtered join.

Each benchmark item is cut into windows of consecutive words.  A window can only
occur where all of its shingles occur, so looking for its rarest shingle in the
documents is enough; the shingles' frequencies come from all documents.  A match
gives the place where the window would have to stand, and all of its words are
compared there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.text import WORDS, Tokens, ngrams, tokenize, within_rows
from wardline.workspace import cut

WINDOW = 10
SHINGLE = 5
#: Windows that travel with the tasks at once; a larger benchmark takes several passes over the documents.
BLOCK_WINDOWS = 1 << 20

_FOUND = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int = WINDOW) -> DataFrame:
    """``(item, words)``: every run of ``window`` words of each item, or all words of a shorter one, as hashes."""

    @F.arrow_udf("array<array<long>>")
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for tokens in tokenize(texts, WORDS):
            for words in tokens.documents():
                size = min(window, len(words))
                runs = np.lib.stride_tricks.sliding_window_view(words.view(np.int64), size) if size else np.zeros((0, 0))
                rows.append(np.unique(runs, axis=0).tolist() if size else [])
        return pa.array(rows, pa.list_(pa.list_(pa.int64())))

    name = F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item")
    return benchmark.select(name, F.explode(cut(text)).alias("words")).distinct()


@dataclass(frozen=True)
class WindowIndex:
    """Windows found by one shingle each.

    ``keys`` are the sorted shingles per shingle length; the windows of a key are
    ``windows[firsts[i]:firsts[i + 1]]``, whose words start ``offsets`` before it.
    """

    words: np.ndarray
    lengths: np.ndarray
    items: list[str]
    keys: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _shingles(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per window length: shingle size, window numbers, and their shingles by offset."""
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        size = min(SHINGLE, length)
        flat = ngrams(words[rows, :length].ravel(), size)
        grid = np.arange(len(rows))[:, None] * length + np.arange(length - size + 1)
        yield size, rows, flat[grid]


def _corpus_frequency(documents: DataFrame, text: str, wanted: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Occurrences in all documents of the sorted shingles in ``wanted``, per shingle size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
        for batch in batches:
            for tokens in tokenize(batch[text], WORDS):
                for size, keys in wanted.items():
                    grams = ngrams(tokens.hashes, size)[within_rows(tokens.offsets, size)]
                    spot = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                    found[size] += np.bincount(spot[keys[spot] == grams], minlength=len(keys))
        for size, times in found.items():
            at = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([np.full(len(at), size), at, times[at]], ["size", "at", "n"])

    rows = documents.select(text).mapInArrow(count, "size long, at long, n long").groupBy("size", "at").agg(F.sum("n").alias("n")).toPandas()
    out = {size: np.zeros(len(keys), np.int64) for size, keys in wanted.items()}
    for size in wanted:
        own = rows[rows["size"] == size]
        out[size][own["at"].to_numpy(np.int64)] = own["n"].to_numpy()
    return out


def index_windows(documents: DataFrame, text: str, words: list[list[int]], items: list[str]) -> WindowIndex:
    """Index windows by their rarest shingle; ties go to the earliest one."""
    lengths = np.array([len(w) for w in words], np.int64)
    table = np.zeros((len(words), int(lengths.max(initial=1))), np.uint64)
    for i, w in enumerate(words):
        table[i, : len(w)] = np.array(w, np.int64).view(np.uint64)
    parts = list(_shingles(table, lengths))
    wanted = {size: np.unique(np.concatenate([s.ravel() for k, _, s in parts if k == size])) for size, _, _ in parts}
    frequency = _corpus_frequency(documents, text, wanted)
    keys = {}
    for size, distinct in wanted.items():
        own = [(rows, s) for k, rows, s in parts if k == size]
        rarest = [np.argmin(frequency[size][np.searchsorted(distinct, s)], axis=1) for _, s in own]
        prefix = np.concatenate([s[np.arange(len(s)), r] for (_, s), r in zip(own, rarest, strict=True)])
        rows, offsets = np.concatenate([r for r, _ in own]), np.concatenate(rarest)
        order = np.argsort(prefix, kind="stable")
        found, firsts = np.unique(prefix[order], return_index=True)
        keys[size] = (found, np.append(firsts, len(order)), rows[order], offsets[order])
    return WindowIndex(table, lengths, items, keys)


def occurrences(tokens: Tokens, index: WindowIndex) -> tuple[np.ndarray, np.ndarray]:
    """First word (within the slice) and window number of every occurrence in a slice."""
    starts, windows = [], []
    ends = np.repeat(tokens.offsets[1:], tokens.counts())
    begins = np.repeat(tokens.offsets[:-1], tokens.counts())
    for size, (keys, firsts, rows, offsets) in index.keys.items():
        grams = ngrams(tokens.hashes, size)
        spot = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        at = np.flatnonzero(keys[spot] == grams)
        times = firsts[spot[at] + 1] - firsts[spot[at]]
        nth = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(firsts[spot[at]], times) + nth
        place = np.repeat(at, times)
        start, row = place - offsets[entry], rows[entry]
        fits = (start >= begins[place]) & (start + index.lengths[row] <= ends[place])
        start, row = start[fits], row[fits]
        same = np.ones(len(start), bool)
        for i in range(index.words.shape[1]):
            inside = i < index.lengths[row]
            same &= ~inside | (tokens.hashes[np.where(inside, start + i, start)] == index.words[row, i])
        starts.append(start[same])
        windows.append(row[same])
    return np.concatenate(starts), np.concatenate(windows)


def _find(texts: pa.Array, earlier: pa.Array, index: WindowIndex | None) -> pa.Array:
    counts, spans, items = [], [], []
    known = earlier.to_pylist()
    for tokens in tokenize(texts, WORDS):
        start, row = occurrences(tokens, index) if index else (np.zeros(0, np.int64),) * 2
        doc = np.searchsorted(tokens.offsets, start, "right") - 1
        counts += tokens.counts().tolist()
        by_doc: dict[int, tuple[list, set]] = {}
        for i, a, r in zip(doc.tolist(), (start - tokens.offsets[doc]).tolist(), row.tolist(), strict=True):
            own = by_doc.setdefault(i, ([], set()))
            own[0].append((a, a + int(index.lengths[r]) - 1))
            own[1].add(index.items[r])
        for i in range(tokens.last - tokens.first):
            places, names = by_doc.get(i, ([], set()))
            if old := known[tokens.first + i]:
                places += [(s["first"], s["last"]) for s in old["spans"]]
                names |= set(old["items"])
            merged: list[dict[str, int]] = []
            for a, b in sorted(places):
                if merged and a <= merged[-1]["last"] + 1:
                    merged[-1]["last"] = max(b, merged[-1]["last"])
                else:
                    merged.append({"first": a, "last": b})
            spans.append(merged)
            items.append(sorted(names))
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(spans, _SPANS), pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])


def _finder(text: str, earlier: Column, index: WindowIndex | None) -> Column:
    find = F.arrow_udf(lambda texts, known: _find(texts, known, index), _FOUND)
    return find.asNondeterministic()(F.col(text), earlier)  # keeps Spark from searching twice


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", name: str = "found", window: int = WINDOW,
) -> DataFrame:
    """``documents`` with a struct column ``name``: ``n_words``, the hit ``spans`` of words, and the ``items`` found.

    Every row and every word is searched; no document is shuffled.  The benchmark
    is taken in blocks of at most about ``BLOCK_WINDOWS`` windows, each of which
    costs one pass; between passes the documents found so far are checkpointed.  Null and empty texts have no words and no hits; an item without
    an id has the empty id; repeated items count once.
    """
    windows = benchmark_windows(benchmark, item, text, window)
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    found = F.lit(None).cast(f"struct<{_FOUND.replace(' ', ':', 1).replace(', spans ', ',spans:').replace(', items ', ',items:')}>")
    out = documents.withColumn(name, found)
    for block in range(blocks):
        if block:
            out = cut(out)  # lets go of the index before: only one is held at a time
        rows = windows.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        if rows:
            index = index_windows(documents, text, [r["words"] for r in rows], [r["item"] for r in rows])
            out = out.withColumn(name, _finder(text, F.col(name), index))
    return out if blocks else out.withColumn(name, _finder(text, F.col(name), None))
