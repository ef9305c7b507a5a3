"""Collocations: word sequences that occur together more often than their parts suggest.

Phrases are counted in tries whose leaves are containers of counted phrases.  A full
container bursts into smaller ones; when a task holds too much, whole subtrees leave it
as sorted runs, which are merged per prefix, the phrase's first two words.

A phrase is no more frequent than its parts.  So words are counted first, then pairs of
frequent words, then longer phrases of which all pairs are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.runs import pack, unpack
from wardline.llm.text import Tokens, alphabet, mix, tokenize
from wardline.workspace import run_dir, save

_BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Runs of anything but blanks and the marks that end a piece of text, A-Z lower-cased.
PIECE_WORDS = alphabet(b" \t" + _BREAKS)
_IS_BREAK = np.isin(PIECE_WORDS.folded, PIECE_WORDS.folded[list(_BREAKS)])
#: Phrases that a container holds before it bursts, containers that it bursts into, and phrases that a task holds.
CONTAINER, FANOUT, HELD = 1 << 15, 16, 1 << 21
#: Bits of a filter of frequent words or pairs.  Others that fall on a set bit are counted in vain; nothing is lost.
FILTER_BITS = 1 << 25


def chained(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Ids of phrases that go on by one word."""
    return mix(phrase * np.uint64(0x9E3779B97F4A7C15) + word)


class HatTrie:
    """Counts of phrases ``(parent, word)``: a phrase's id and the word after it.

    Leaves hold ranges of prefixes in containers; each container is a list of columns
    prefix, parent, word and count, counted up when it is full.
    """

    def __init__(self) -> None:
        self.starts, self.leaves, self.sizes = [0], [[]], [0]

    def add(self, columns: list[np.ndarray]) -> None:
        """Add columns prefix, parent, word and count."""
        order = np.argsort(columns[0])
        columns = [c[order] for c in columns]
        cuts = [0, *np.searchsorted(columns[0], np.array(self.starts[1:], np.uint64)).tolist(), len(order)]
        for leaf in range(len(self.starts) - 1, -1, -1):
            a, b = cuts[leaf:leaf + 2]
            if a < b:
                self.leaves[leaf].append([c[a:b] for c in columns])
                self.sizes[leaf] += b - a
                if self.sizes[leaf] > CONTAINER:
                    self._count_up(leaf)

    def _count_up(self, leaf: int) -> None:
        counted = summed([np.concatenate(c) for c in zip(*self.leaves[leaf], strict=True)])
        self.leaves[leaf], self.sizes[leaf] = [counted], len(counted[0])
        start, end = self.starts[leaf], [*self.starts, 1 << 64][leaf + 1]
        if self.sizes[leaf] * 2 > CONTAINER and end - start >= FANOUT:
            starts = [start + i * (end - start) // FANOUT for i in range(FANOUT)]
            child = np.searchsorted(np.array(starts, np.uint64), counted[0], "right") - 1
            parts = [[c[child == i] for c in counted] for i in range(FANOUT)]
            self.starts[leaf:leaf + 1] = starts
            self.leaves[leaf:leaf + 1] = [[p] for p in parts]
            self.sizes[leaf:leaf + 1] = [len(p[0]) for p in parts]

    def spill(self, partitions: int, most: int) -> Iterator[tuple[int, bytes]]:
        """Take out the largest subtrees until at most ``most`` phrases are held; yields ``(partition, run)``."""
        out, held = [], sum(self.sizes)
        for leaf in np.argsort(self.sizes)[::-1].tolist():
            if held <= most or not self.sizes[leaf]:
                break
            out += self.leaves[leaf]
            held -= self.sizes[leaf]
            self.leaves[leaf], self.sizes[leaf] = [], 0
        if out:
            prefix, parent, word, count = summed([np.concatenate(c) for c in zip(*out, strict=True)])
            part = (prefix % np.uint64(partitions)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(partitions + 1))
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[i]:cuts[i + 1]]
                yield i, pack(parent[own], word[own], count[own])


def summed(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Equal phrases of the columns ``(..., parent, word, count)`` as one, sorted by parent and word."""
    order = np.lexsort((columns[-2], columns[-3]))
    columns = [c[order] for c in columns]
    new = np.append(True, (columns[-3][1:] != columns[-3][:-1]) | (columns[-2][1:] != columns[-2][:-1]))[:len(order)]
    firsts = np.flatnonzero(new)
    return [*(c[firsts] for c in columns[:-1]), np.add.reduceat(columns[-1], firsts) if len(firsts) else columns[-1]]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Tokens]]:
    """Per slice of the columns lang (an id) and text: each word's language and id in it, and whether the next word goes on."""
    for batch in batches:
        lang = batch[0].to_numpy().view(np.uint64)
        for tokens in tokenize(batch[1], PIECE_WORDS):
            own = np.repeat(lang[tokens.first:tokens.last], tokens.counts())
            ended = np.append(0, np.cumsum(_IS_BREAK[(tokens.folded - np.uint64(1)).astype(np.int64)])) if len(tokens.folded) else np.zeros(1, np.int64)
            goes_on = np.append(ended[tokens.starts[1:]] == ended[tokens.ends[:-1]], False)[:len(own)]
            last = tokens.offsets[1:] - 1
            goes_on[last[last >= 0]] = False
            yield own, chained(own, tokens.hashes), goes_on, tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, word, n)`` of every slice group; parent is the language here."""
    held, size = [], 0
    for lang, word, _, _ in _words(batches):
        held.append(summed([lang, word, np.ones(len(word), np.uint64)]))
        size += len(held[-1][0])
        if size > HELD:
            held = [summed([np.concatenate(c) for c in zip(*held, strict=True)])]
            if len(held[0][0]) > HELD // 2:
                yield _batch(held.pop(), ["lang", "word", "n"])
            size = sum(len(h[0]) for h in held)
    if held:
        yield _batch(summed([np.concatenate(c) for c in zip(*held, strict=True)]), ["lang", "word", "n"])


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names)


def frequency_filter(ids: DataFrame, column: str) -> np.ndarray:
    """A fixed number of bits, one of which is set for each id; 64 bits reach Spark's driver in a row."""
    at = F.col(column).bitwiseAND(FILTER_BITS - 1)
    cells = ids.select(F.shiftright(at, 6).alias("cell"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
    rows = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[rows["cell"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return out.view(np.uint64)


def _passes(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids & np.uint64(FILTER_BITS - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrases(word: np.ndarray, goes_on: np.ndarray, frequent: np.ndarray, pairs: np.ndarray | None, longest: int) -> Iterator[list[np.ndarray]]:
    """Columns of the phrases of one slice: pairs of frequent words, or longer phrases of frequent pairs."""
    usual = _passes(frequent, word)
    start = np.flatnonzero(goes_on[:-1] & usual[:-1] & usual[1:])
    prefix = phrase = chained(word[start], word[start + 1])
    if pairs is None:
        yield [prefix, word[start], word[start + 1], np.ones(len(start), np.uint64)]
        return
    fits = np.zeros(len(word), bool)
    fits[start] = _passes(pairs, prefix)
    start, prefix = start[fits[start]], prefix[fits[start]]
    phrase = prefix
    for length in range(3, longest + 1):
        longer = np.flatnonzero(fits[np.minimum(start + length - 2, len(word) - 1)] & (start + length <= len(word)))
        start, prefix, phrase = start[longer], prefix[longer], phrase[longer]
        last = word[start + length - 1]
        yield [prefix, phrase, last, np.ones(len(start), np.uint64)]
        phrase = chained(phrase, last)


def _frequent_phrases(texts: DataFrame, least: int, words: np.ndarray, pairs: np.ndarray | None, longest: int, path: str) -> DataFrame:
    """``(parent, word, phrase, n)`` of the phrases that occur ``least`` times or more in all documents."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = HatTrie()
        for _, word, goes_on, _ in _words(batches):
            for columns in _phrases(word, goes_on, words, pairs, longest) if len(word) else ():
                trie.add(columns)
            if sum(trie.sizes) > HELD:
                yield from rows(trie, HELD // 2)
        yield from rows(trie, 0)

    def rows(trie: HatTrie, most: int) -> Iterator[pa.RecordBatch]:
        for part, run in trie.spill(partitions, most):
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "run": pa.array([run], pa.binary())})

    def merge(runs: pa.Table) -> pa.Table:
        parent, word, n = summed([np.concatenate(c) for c in zip(*(unpack(r.as_py(), 3) for r in runs["run"]), strict=True)])
        keep = n >= least
        found = [parent[keep], word[keep], chained(parent[keep], word[keep]), n[keep]]
        return pa.table(_batch(found, ["parent", "word", "phrase", "n"]).to_pydict(), pa.schema([(c, pa.int64()) for c in ("parent", "word", "phrase", "n")]))

    runs = texts.mapInArrow(count, "part int, run binary")
    return save(runs.groupBy("part").applyInArrow(lambda t: merge(t), "parent long, word long, phrase long, n long"), path)


def _spelled(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``(word, text)`` of the words that pass the filter."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        for _, word, _, tokens in _words(batches):
            new, at = np.unique(word, return_index=True)
            own = _passes(wanted, new) & ~np.isin(new, known)
            new, at = new[own], at[own]
            known = np.concatenate([known, new])
            data = (tokens.folded - np.uint64(1)).astype(np.uint8).tobytes() if len(new) else b""
            texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(tokens.starts[at].tolist(), tokens.ends[at].tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"word": new.view(np.int64), "text": pa.array(texts, pa.string())})

    return texts.mapInArrow(spell, "word long, text string").groupBy("word").agg(F.min("text").alias("text"))


def _ratio(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Whole part of 1000 a n / (left right), in decimals of 38 digits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", wide(a) * 1000 * wide(n), wide(left) * wide(right))


def collocations(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, most: int = 2000,
) -> DataFrame:
    """The ``most`` best phrases of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Words end at blanks, phrases also at marks of punctuation and line ends.  ``a`` counts
    all places of a phrase of 2 to ``longest`` words and must reach ``least``; ``n`` counts the
    language's words.  Of a phrase's cuts into two parts with counts l and r, the one with
    the lowest score 1000 a n / (l r) decides.  Phrases that occur only inside one longer
    phrase are left out.  A null language is ``und``; null and empty texts have no words.
    """
    folder = run_dir(documents.sparkSession, "collocations")
    name = F.coalesce(F.col(lang).cast("string"), F.lit("und"))
    texts = documents.select(F.xxhash64(name).alias("lang"), F.col(text).alias("text"))
    vocabulary = save(texts.mapInArrow(_count_words, "lang long, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), f"{folder}/words")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    named = documents.select(name.alias("name"), F.xxhash64(name).alias("lang")).distinct().join(totals, "lang")
    usual = vocabulary.where(F.col("n") >= least)
    frequent = frequency_filter(usual, "word")
    pairs = _frequent_phrases(texts, least, frequent, None, longest, f"{folder}/pairs")
    longer = _frequent_phrases(texts, least, frequent, frequency_filter(pairs, "phrase"), longest, f"{folder}/longer")

    spelled = pairs.select("phrase", F.array("parent", "word").alias("words"), "n")
    found, latest = spelled, spelled
    for _ in range(3, longest + 1):
        before = latest.select(F.col("phrase").alias("parent"), F.col("words").alias("before"))
        latest = longer.join(before, "parent").select("phrase", F.concat("before", F.array("word")).alias("words"), "n")
        found = found.unionByName(latest)
    found = save(found.select("words", "n"), f"{folder}/phrases")

    inner = found.where(F.size("words") > 2).select(
        F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "n").distinct()
    kept = found.join(inner, ["words", "n"], "left_anti").join(usual.select(F.array("word").alias("first"), "lang"), F.expr("slice(words, 1, 1)") == F.col("first"))
    parts = found.unionByName(usual.select(F.array("word").alias("words"), "n"))
    cuts = kept.select("words", "lang", F.col("n").alias("a"), F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    scored = (
        cuts.withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words))"))
        .join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
        .join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
        .join(named, "lang")
    )
    cut = F.struct(_ratio(F.col("a"), F.col("total"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")
    best = save(scored.groupBy("name", "words", "a", "total").agg(F.min(cut).alias("cut")), f"{folder}/scored")

    letters = best.select("name", "words", "a", "total", "cut", F.posexplode("words").alias("place", "word"))
    wanted = frequency_filter(letters.select("word"), "word")
    written = letters.join(_spelled(texts, wanted), "word").groupBy("name", "words", "a", "total", "cut").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "text"))), lambda w: w["text"]), " ").alias("phrase"))
    order = Window.partitionBy("name").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return written.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        F.col("name").alias("lang"), "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
