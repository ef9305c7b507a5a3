"""Near-duplicate documents by an exact Jaccard join of word shingles.

Shingles are ordered by rarity, so that documents this similar must share one of
their first, rarest ones.  A document whose prefix would meet many others gets a
longer prefix, and then has to share correspondingly more shingles before a pair is
verified.

Only the groups are wanted, so pairs inside a group are not enumerated.  Documents
with equal sets are one node.  Each shared shingle first proposes its documents to a
single leader; the links found there form groups, and only pairs between different
groups are joined afterwards.  No link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.text import FIELDS, shingle_set, tokenize
from wardline.workspace import cut, run_dir, save, with_row_id

#: Frequent shingles whose order is known; all others count as rare, which changes the work, not the result.
FREQUENT = 1 << 16
#: Most shared shingles asked for.
MOST_NEEDED = 8
#: Cost of verifying a pair, in shingle matches.
VERIFYING = 20.0
#: Other documents expected to have a shingle that is not known to be frequent.
UNKNOWN = 0.05
#: Texts up to this number are looked up by a broadcast of their keys; more by a shuffle.
BROADCAST_KEYS = 1 << 21
#: Texts, and pairs of texts, that a Python worker holds at once.
TEXTS_AT_ONCE = 2_000
PAIRS_AT_ONCE = 500
#: 64-bit words of a set's parity mask.
MASK_WORDS = 8
#: Shingles that are counted together.
COUNTED_AT_ONCE = 1 << 21


@contextmanager
def _batches_of(spark: SparkSession, most: int) -> Iterator[None]:
    """Jobs run inside send at most so many rows to a Python worker at once."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    rows = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(rows), most) if int(rows) > 0 else most))
    try:
        yield
    finally:
        spark.conf.set(setting, rows)


@dataclass(frozen=True)
class Rule:
    """Two sets are linked if ``percent`` of their union is shared; shingles have ``words`` words."""

    words: int = 5
    percent: int = 80

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Shingles that a set shares with any set linked to it."""
        return -(-sizes * self.percent // 100)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return bool(shared) and 100 * shared >= self.percent * (len(a) + len(b) - shared)


def frequent_shingles(documents: DataFrame, text: str, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted by hash, and their counts.

    All documents are counted, in groups of about ``COUNTED_AT_ONCE`` shingles.  One
    that occurs once in a group is left out there, so only repeated ones are shuffled
    and a count can be short by one a group.
    """

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        sets.clear()
        found.sort()
        shingles, times = np.unique(found[1:][found[1:] == found[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([shingles.view(np.int64), times + 1], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = [], 0
        for batch in batches:
            for tokens in tokenize(batch[text], FIELDS):
                for words in tokens.documents():
                    sets.append(shingle_set(words, rule.words))
                    held += len(sets[-1])
                if held > COUNTED_AT_ONCE:
                    yield repeated(sets)
                    held = 0
        yield repeated(sets)

    counts = documents.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["n"].to_numpy(np.int64)[order]


def prefix(shingles: np.ndarray, frequency: np.ndarray, rule: Rule) -> tuple[int, np.ndarray]:
    """How many shingles a partner must share, and the places of the prefix in which it does, rarest first."""
    order = np.lexsort((shingles, frequency))
    size, least = len(order), int(rule.least_shared(np.array(len(order))))
    met = np.cumsum(np.maximum(frequency[order] - 1.0, UNKNOWN))
    need = np.arange(1, min(MOST_NEEDED, least) + 1)
    cost = met[size - least + need - 1]
    best = int(np.argmin(cost + VERIFYING * cost / need)) + 1
    return best, order[: size - least + best]


def parity_mask(shingles: np.ndarray) -> np.ndarray:
    """``MASK_WORDS`` 64-bit words; bit i tells whether an odd number of the shingles fall to i.

    Two masks differ in no more bits than the sets differ in shingles.
    """
    bits = 64 * MASK_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _describe(text: str, rule: Rule, frequent: np.ndarray, counts: np.ndarray) -> Column:
    """Struct of set size, signature, shingles needed, number of rare prefix shingles, the prefix, and the parity mask."""

    @F.arrow_udf("size int, signature long, need int, rare int, prefix array<long>, mask array<long>")
    def describe(texts: pa.Array) -> pa.Array:
        sizes, signatures, needs, rares, prefixes, masks = [], [], [], [], [], []
        for tokens in tokenize(texts, FIELDS):
            for words in tokens.documents():
                own = shingle_set(words, rule.words)
                sizes.append(len(own))
                if not len(own):
                    for column in (signatures, needs, rares, prefixes, masks):
                        column.append(None)
                    continue
                frequency = np.ones(len(own), np.int64)
                if len(frequent):
                    spot = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    frequency = np.where(frequent[spot] == own, counts[spot], 1)
                need, first = prefix(own, frequency, rule)
                factors = own * np.uint64(0x9E3779B97F4A7C15) ^ (own >> np.uint64(29))
                signatures.append(int((factors * (factors | np.uint64(1))).sum(dtype=np.uint64).view(np.int64)))
                needs.append(need)
                rares.append(int((frequency[first] == 1).sum()))
                prefixes.append(own[first].view(np.int64))
                masks.append(parity_mask(own))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), pa.array(signatures, pa.int64()), pa.array(needs, pa.int32()), pa.array(rares, pa.int32()),
             pa.array(prefixes, pa.list_(pa.int64())), pa.array(masks, pa.list_(pa.int64()))],
            ["size", "signature", "need", "rare", "prefix", "mask"])

    return describe.asNondeterministic()(text)  # keeps Spark from tokenising once a field


_POSTING = ["shingle", "node", "size", "place", "need"]
_LED = "shingle long, node long, size int, place int, need int, leader long, leader_size int, leader_place int"


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle: those whose shingle another row has, with the first such row as leader.

    One row is held back between batches, so a frequent shingle needs no memory.
    The outermost rows of a partition are kept, as their neighbours may be elsewhere.
    """
    names = [*_POSTING, "leader", "leader_size", "leader_place"]
    held, kept = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch[n].to_numpy(zero_copy_only=False) for n in _POSTING]
        if held is not None:
            rows = [np.append(h, r) for h, r in zip(held, rows, strict=False)]
        again = np.append(False, rows[0][1:] == rows[0][:-1])
        first = np.maximum.accumulate(np.where(again, 0, np.arange(len(again))))
        leaders = [r[first] for r in rows[1:4]]
        if held is not None:
            for own, old in zip(leaders, held[5:], strict=True):
                own[first == 0] = old[0]
        keep = again | np.append(again[1:], False)
        keep[0] |= kept
        rows += leaders
        yield pa.RecordBatch.from_arrays([pa.array(r[:-1][keep[:-1]]) for r in rows], names)
        held, kept = [r[-1:] for r in rows], bool(keep[-1])
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in held], names)


def _verified(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole texts are linked."""

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = zip(*[(shingle_set(d, rule.words) for t in tokenize(side, FIELDS) for d in t.documents()) for side in (left, right)], strict=True)
        return pa.array([rule.linked(a, b) for a, b in sets], pa.bool_())

    sides = [texts.select(F.col("node").alias(n), F.col("text").alias(f"text_{n}")) for n in ("a", "b")]
    with _batches_of(pairs.sparkSession, PAIRS_AT_ONCE):
        return cut(pairs.join(sides[0], "a").join(sides[1], "b").where(linked("text_a", "text_b")).select("a", "b"))


def _texts(documents: DataFrame, text: str, nodes: DataFrame, wanted: DataFrame, path: str) -> DataFrame:
    """``(node, text)``: one text for each wanted node."""
    keys = cut(nodes.join(wanted, "node", "left_semi").select("node", "copy"))
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    found = documents.select(F.col(text).alias("text"), F.xxhash64(text).alias("copy")).join(keys, "copy")
    return save(found.groupBy("node").agg(F.min("text").alias("text")), path)


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", rule: Rule = Rule()) -> DataFrame:
    """``(key, size, component)`` of every document: its set's size and the smallest key it is linked to.

    Links are transitive.  Texts of fewer words than a shingle are one shingle; null
    and empty texts are linked with nothing and are their own component.  Repeated
    rows are copies of each other.
    """
    folder = run_dir(documents.sparkSession, "set_join")
    with _batches_of(documents.sparkSession, TEXTS_AT_ONCE):
        described = _describe(text, rule, *frequent_shingles(documents, text, rule)).alias("s")
        sets = save(
            documents.select(F.col(key).alias("key"), F.xxhash64(text).alias("copy"), described).select("key", "copy", "s.*"),
            f"{folder}/sets")
    nodes = save(
        sets.where("size > 0").groupBy(F.col("signature").alias("node"))
        .agg(F.min("key").alias("key"), F.min("copy").alias("copy"), *[F.first(c).alias(c) for c in ("size", "need", "rare", "prefix", "mask")]),
        f"{folder}/nodes")
    spelled = nodes.select("node", "size", "need", "rare", F.posexplode("prefix").alias("place", "shingle"))
    ordered = spelled.repartitionByRange("shingle", "rare", "node").sortWithinPartitions("shingle", "rare", "node")
    shared = save(
        ordered.select(*_POSTING).mapInArrow(_shared, _LED), f"{folder}/shared")

    led = shared.where("node != leader").groupBy(F.col("node").alias("a"), F.col("leader").alias("b")).agg(
        F.count("place").alias("n"), F.first("need").alias("need"), *_last_places("size", "leader_size", "place", "leader_place"))
    proposed = cut(led.where(_can_link(rule)).select("a", "b"))
    links = _verified(proposed, _texts(documents, text, nodes, _ends(proposed), f"{folder}/led_texts"), rule)
    groups = connected_components(links)

    # The first shingle that two linked documents share leaves each enough to reach the overlap.
    early = shared.select("shingle", "node", "size", "place").where((F.col("size") - F.col("place")) * 100 >= F.col("size") * rule.percent)
    rooted = cut(early.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")))
    open_ = rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    rest = cut(rooted.join(open_.select("shingle"), "shingle", "left_semi").join(nodes.select("node", "mask"), "node"))
    pairs = cut(_crossing(rest, nodes, rule))
    more = _verified(pairs, _texts(documents, text, nodes, _ends(pairs), f"{folder}/crossing_texts"), rule)
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    joined = nodes.select("node", "key").join(groups, "node")
    least = joined.groupBy("root").agg(F.min("key").alias("component"))
    grouped = joined.join(least, "root").select("node", "component")
    of_node = cut(nodes.select("node", "key").join(grouped, "node", "left").select(
        F.col("node").alias("signature"), F.coalesce("component", "key").alias("component")))
    return sets.select("key", "size", "signature").join(of_node, "signature", "left").select(
        F.col("key").alias(key), "size", F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("key")).alias("component"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _sizes_fit(a: str, b: str, rule: Rule) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * rule.percent


def _masks_fit(a: str, b: str, size_a: str, size_b: str, rule: Rule) -> Column:
    """Whether the masks differ in no more bits than linked sets of these sizes may differ in shingles."""
    apart = sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(MASK_WORDS)), F.lit(0))
    return apart * (100 + rule.percent) <= (F.col(size_a) + F.col(size_b)) * (100 - rule.percent)


def _last_places(size_a: str, size_b: str, place_a: str, place_b: str) -> list[Column]:
    """Aggregates of a pair's shared prefix shingles: both sizes and what follows the last shared one."""
    return [F.first(size_a).alias("size_a"), F.first(size_b).alias("size_b"),
            F.min(F.least(F.col(size_a) - F.col(place_a), F.col(size_b) - F.col(place_b)) - 1).alias("after")]


def _can_link(rule: Rule) -> Column:
    """Enough shingles are shared in the prefixes, and enough follow the last of them to reach the overlap."""
    most = F.col("n") + F.col("after")
    overlap = (F.col("size_a") + F.col("size_b")) * rule.percent
    return (F.col("n") >= F.col("need")) & _sizes_fit("size_a", "size_b", rule) & (most * (100 + rule.percent) >= overlap)


def _crossing(rows: DataFrame, nodes: DataFrame, rule: Rule) -> DataFrame:
    """Candidate pairs between different groups: enough shared prefix shingles.

    Two documents meet only in a shingle that can be the first they share: what follows
    it in both sets must suffice for a link, and their parity masks must not differ too
    much.  In a passage that many documents hold among much else, hardly any two do.
    The shared shingles of those that meet are then counted.
    """
    x, y = rows.alias("x"), rows.alias("y")
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    first = left * (100 + rule.percent) >= (F.col("x.size") + F.col("y.size")) * rule.percent
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.node") < F.col("y.node"))
                 & (F.col("x.root") != F.col("y.root")) & _sizes_fit("x.size", "y.size", rule) & first
                 & _masks_fit("x.mask", "y.mask", "x.size", "y.size", rule))
    pairs = met.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    sides = [nodes.select(F.col("node").alias(n), F.col("need").alias(f"need_{n}"), F.col("prefix").alias(f"prefix_{n}")) for n in ("a", "b")]
    shared = F.size(F.array_intersect("prefix_a", "prefix_b"))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(shared >= F.least("need_a", "need_b")).select("a", "b")


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", rule: Rule = Rule()) -> DataFrame:
    """``documents`` less all but the first row of each group, by key, null keys last.

    Each row is judged by its own text, also where keys are null or repeated.
    """
    rows = with_row_id(documents, f"{run_dir(documents.sparkSession, 'set_join')}/rows")
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("__row").alias("row"))
    found = near_duplicates(rows.select(place.alias("__place"), text), "__place", text, rule)
    extra = cut(found.where(F.col("__place") != F.col("component")).select(F.col("__place.row").alias("__row")))
    if extra.count() <= BROADCAST_KEYS:
        extra = F.broadcast(extra)
    return rows.join(extra, "__row", "left_anti").select(*documents.columns)
