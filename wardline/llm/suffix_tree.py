"""Scoring texts with a probabilistic suffix tree over words.

The state of a word is the longest context before it that the tree holds.  A context is
held if the words after it are distributed otherwise than after its own suffix, judged
by how much better it predicts training words that are left out of its counts.  Its
distribution is smoothed with the suffix's, down to single words' frequencies.

The tree is as large as the corpus makes it, so no task and no broadcast holds it.
Documents stay in chunks.  For each depth a chunk asks for what all chunks know of the
contexts and phrases that it holds: it sends its own sums, sorted, and gets back the
sums over all chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.runs import pack, unpack
from wardline.llm.text import FIELDS, mix, tokenize
from wardline.workspace import cut, run_dir, save

#: Text that a chunk holds, unless a single document is longer.
CHUNK_BYTES = 1 << 23
#: Bits of a phrase's id beyond those that count all words: the chance that two phrases share an id.
SPARE_BITS = 24
_END = np.uint64(0x5851F42D4C957F2D)
_UNIT = 1024.0

#: Ids and values to be summed over all chunks, answered by the sum for each id.
Question = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Tree:
    """What contexts it takes: ``strength`` is the weight of the suffix's distribution at each depth."""

    strength: tuple[float, ...] = (500.0, 4.0)
    #: Training occurrences of a context, and what it must gain in natural log-likelihood.
    occurrences: int = 2
    gain: float = 3.0


@dataclass(frozen=True)
class Corpus:
    """Tokens and distinct tokens of the training texts."""

    tokens: int = 0
    distinct: int = 0

    @property
    def shift(self) -> np.uint64:
        return np.uint64(max(0, 64 - SPARE_BITS - max(self.tokens, 1).bit_length()))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the words of all texts, each text closed by an end, and the number of tokens per text."""
    words, counts = [], []
    for tokens in tokenize(texts, FIELDS):
        words.append(np.insert(tokens.hashes, tokens.offsets[1:], _END))
        counts.append(tokens.counts() + 1)
    return (np.concatenate(words), np.concatenate(counts)) if words else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def score_chunk(texts: pa.Array, trained: np.ndarray, corpus: Corpus, tree: Tree) -> Generator[Question, np.ndarray, dict[str, np.ndarray]]:
    """Asks its questions in turn; returns tokens, known tokens, and both scores of every text."""
    word, counts = _tokens(texts)
    begins = np.cumsum(counts) - counts
    place, own = np.arange(len(word)) - np.repeat(begins, counts), np.repeat(trained, counts)
    seen = yield word, own.astype(np.float64)
    chance = (seen + 1) / (corpus.tokens + corpus.distinct + 1)
    total = lambda x: np.add.reduceat(x, begins) if len(begins) else x
    out = {"n_tokens": counts, "n_known": total((seen > 0).astype(np.int64)), "base_score": total(np.log10(chance))}
    phrase, times = word, seen
    for depth, strength in enumerate(tree.strength, 1):
        at = np.flatnonzero((place >= depth) & (np.roll(times, 1) >= tree.occurrences))
        before, context = times[at - 1], phrase[at - 1]
        phrase = mix(np.roll(phrase, 1) * np.uint64(0x9E3779B97F4A7C15) + word)
        after = yield phrase[at], own[at].astype(np.float64)
        usual = strength * chance[at]
        others = np.maximum(after - 1 + usual, 1e-300) / (np.maximum(before - 1, 0) + strength)  # without the word itself
        gained = yield context, np.where(own[at], np.rint(_UNIT * np.log(others / chance[at])), 0.0)
        held = gained >= _UNIT * tree.gain
        chance[at[held]] = ((after + usual) / (before + strength))[held]
        times = np.zeros(len(word))
        times[at] = after
    return out | {"score": total(np.log10(chance))}


def _answered(question: Question, shift: np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shortened ids, their summed values, and the place of each given id among them."""
    ids, place = np.unique(question[0] >> shift, return_inverse=True)
    return ids, np.bincount(place, question[1], len(ids)), place


def _chunks(documents: DataFrame, key: str, text: str, trained: Column) -> DataFrame:
    """``(chunk, data)``: documents in packed chunks, placed by chunk once and for all."""

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + 8)
            first = 0
            while first < batch.num_rows:
                last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK_BYTES, "right")))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                    stream.write_batch(batch.slice(first, last - first))
                yield pa.RecordBatch.from_pydict({"data": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                first = last

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    packed = rows.mapInArrow(chunk, "data binary").withColumn("chunk", F.monotonically_increasing_id())
    return cut(packed.repartition(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "chunk"))


def _replayed(data: pa.Table, answers: pa.Table, corpus: Corpus, tree: Tree) -> tuple[pa.Table, Question | None, dict[str, np.ndarray] | None]:
    """Run a chunk with the answers so far: its rows, and its next question or its results."""
    rows = pa.ipc.open_stream(data["data"][0].as_buffer()).read_all().combine_chunks()
    texts = rows["text"].chunk(0) if rows["text"].num_chunks else pa.array([], pa.string())
    run = score_chunk(texts, rows["trained"].to_numpy(), corpus, tree)
    known: dict[int, list[tuple[int, bytes]]] = {}
    for r in answers.select(["step", "part", "run"]).to_pylist():
        known.setdefault(r["step"], []).append((r["part"], r["run"]))
    question, step = next(run), 0
    while step in known or not len(question[0]):
        _, _, place = _answered(question, corpus.shift if step else np.uint64(0))
        sums = [unpack(r, 2)[1].view(np.int64) for _, r in sorted(known.get(step, []))]
        try:
            question = run.send(np.concatenate(sums)[place].astype(np.float64) if sums else np.zeros(0))
        except StopIteration as end:
            return rows, None, end.value
        step += 1
    return rows, question, None


def score_texts(documents: DataFrame, trained: Column, key: str = "doc_id", text: str = "text", tree: Tree = Tree()) -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    Learns from the documents that ``trained`` marks.  A text's tokens are its words and
    one end; null and empty texts have the end only.  ``base_score`` and ``score`` are base-10
    logarithms of the text's probability, by single words and by the tree.  Every row is
    scored, repeated ones and those without a key included.
    """
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "suffix_tree")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = _chunks(documents, key, text, trained)
    answers = spark.createDataFrame([], "step int, chunk long, part int, run binary, tokens long, distinct long")
    corpus = Corpus()

    def asker(corpus: Corpus, shift: np.uint64) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def ask(data: pa.Table, known: pa.Table) -> pa.Table:
            schema = pa.schema([("chunk", pa.int64()), ("part", pa.int32()), ("run", pa.binary())])
            question = _replayed(data, known, corpus, tree)[1] if data.num_rows else None
            if question is None:
                return schema.empty_table()
            ids, values, _ = _answered(question, shift)
            width = (1 << 64 >> int(shift)) // parts + 1
            cuts = np.searchsorted(ids, np.array([i * width for i in range(1, parts)], np.uint64)).tolist()
            pairs = [(i, a, b) for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ids)], strict=True)) if a < b]
            sent = values.astype(np.int64)
            runs = [pack(ids[a:b], (sent[a:b] << 1) ^ (sent[a:b] >> 63)) for _, a, b in pairs]
            return pa.table([[data["chunk"][0].as_py()] * len(pairs), [i for i, _, _ in pairs], runs], schema=schema)

        return ask

    def answer(asked: pa.Table) -> pa.Table:
        runs = [unpack(r.as_py(), 2) for r in asked["run"]]
        ids, place = np.unique(np.concatenate([r[0] for r in runs]), return_inverse=True)
        signed = np.concatenate([r[1] for r in runs]).view(np.int64)
        sums = np.bincount(place, (signed >> 1) ^ -(signed & 1), len(ids)).astype(np.int64)
        ends = np.cumsum([len(r[0]) for r in runs])
        back = [pack(np.zeros(len(s), np.uint64), s) for s in np.split(sums[place], ends[:-1])]
        count = len(back)
        totals = [[int(sums.sum())] + [0] * (count - 1), [int((sums > 0).sum())] + [0] * (count - 1)]
        return pa.table([asked["chunk"], asked["part"], pa.array(back, pa.binary()), *totals], names=["chunk", "part", "run", "tokens", "distinct"])

    for step in range(1 + 2 * len(tree.strength)):
        shift = corpus.shift if step else np.uint64(0)
        asked = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
            asker(corpus, shift), "chunk long, part int, run binary")
        replies = asked.groupBy("part").applyInArrow(lambda t: answer(t), "chunk long, part int, run binary, tokens long, distinct long")
        latest = save(replies.select(F.lit(step).alias("step"), "*"), f"{folder}/{step}")
        if not step:
            tokens, distinct = latest.agg(F.sum("tokens"), F.sum("distinct")).first()
            corpus = Corpus(tokens or 0, distinct or 0)
        answers = answers.unionByName(latest) if step else latest

    kind = documents.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    fields = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}

    def finish(data: pa.Table, known: pa.Table) -> pa.Table:
        rows, _, found = _replayed(data, known, corpus, tree)
        return pa.table({"key": rows["key"], **{f: found[f] for f in fields}})

    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda d, k: finish(d, k), f"key {kind}, " + ", ".join(f"{f} {t}" for f, t in fields.items()))
    return scored.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")
