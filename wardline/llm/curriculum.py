"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that changes over training.  Its integral, scaled to the
source's target, is the source's cumulative demand for words; inverting the demand
at a document's place in its source gives the time at which it is trained on.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.ranking import with_row_number, with_running_sums
from wardline.workspace import run_dir, save, with_row_id

#: Weights of the sources in code point order, repeating, and each one's schedule:
#: relative weight at the knots, linear between them.
WEIGHTS = (5, 2, 1)
KNOTS = (0.0, 0.5, 1.0)
SCHEDULES = ((1.3, 1.0, 0.7), (1.0, 1.0, 1.0), (0.4, 1.0, 1.6))

#: Plans of up to so many rows go to the documents by a broadcast; larger ones meet them in a shuffle.
BROADCAST_ROWS = 1 << 20

#: Words by white space.
WORD = r"[^\x20\x09-\x0D]+"


def time_of_demand(met: Column, schedule: tuple[float, ...], knots: tuple[float, ...] = KNOTS) -> Column:
    """Training time in 0 to 1 at which the share ``met`` of a source's demand is reached."""
    parts = [(t1 - t0) * (w0 + w1) / 2 for (t0, t1), (w0, w1) in zip(pairwise(knots), pairwise(schedule), strict=True)]
    total, before, out = sum(parts), 0.0, F.lit(float(knots[-1]))
    found = None
    for (t0, t1), (w0, w1), part in zip(pairwise(knots), pairwise(schedule), parts, strict=True):
        rest = met * total - before
        slope = (w1 - w0) / (t1 - t0)
        time = t0 + 2 * rest / (w0 + F.sqrt(F.greatest(w0 * w0 + 2 * slope * rest, F.lit(0.0))))
        inside = met * total < before + part
        found = F.when(inside, time) if found is None else found.when(inside, time)
        before += part
    return found.otherwise(out)


def source_targets(sizes: DataFrame, source: str, share: float, most: float, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Targets of ``(source, source_size)`` rows that sum to ``share`` of all words.

    A source gets words by weight, up to ``most`` times its size; what is left over
    is shared among the others by weight until none is above its limit.  Adds
    ``begin``, the words of all earlier sources, ``turn``, the weight's index, and
    ``target``.
    """
    order = [F.col(source).asc_nulls_last()]
    ranked = with_row_number(with_running_sums(sizes, order, ["source_size"]), order, "turn")
    turn = (F.col("turn") % len(weights)).cast("int")
    ranked = ranked.withColumn("turn", turn).withColumn("begin", F.col("source_size_cum") - F.col("source_size"))
    ranked = ranked.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("turn") + 1))
    limited = with_running_sums(
        ranked.withColumn("full", F.col("source_size") * F.lit(float(most))),
        [F.col("full") / F.col("weight"), *order], ["full", "weight"])
    words, weight = limited.agg(F.sum("source_size"), F.sum("weight")).first()
    words = (words or 0) * share
    left = (F.lit(words) - F.col("full_cum") + F.col("full")) / (F.lit(weight or 1.0) - F.col("weight_cum") + F.col("weight"))
    capped = F.col("full") / F.col("weight") <= left
    full, taken = limited.where(capped).agg(F.sum("full"), F.sum("weight")).first()
    rest = (weight or 0.0) - (taken or 0.0)
    level = (words - (full or 0.0)) / rest if rest > 1e-9 else float("inf")
    target = F.least(F.col("full"), F.lit(level) * F.col("weight"))
    return limited.select(source, "source_size", "begin", "turn", target.alias("target"))


def plan_mix(
    documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", share: float = 1.5, most: float = 2.0,
    kept: tuple[str, ...] = (),
) -> DataFrame:
    """``(key, source, size, source_size, target, taken, places)`` of every document, and its columns ``kept``.

    ``places`` lists the document's copies in the mix with the training position
    (0 to 1) and words of each.  A source is passed through in a fixed random order,
    again from its start when it is used up, until its target is met.  Documents are
    taken whole: the last one is taken or left, whichever comes nearer to the target.
    Null sources form one source, sorted last; null and empty texts have no words and
    no places.  Running sums go over one range-partitioned sort, so a large source is
    spread over many tasks.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    light = documents.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size"), *kept)
    summed = with_running_sums(light, [F.col("source").asc_nulls_last(), F.xxhash64("key", "size"), "key", *kept], ["size"])
    sizes = summed.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = save(source_targets(sizes, "source", share, most), f"{run_dir(documents.sparkSession, 'curriculum')}/targets")
    rows = summed.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    place = F.col("size_cum") - F.col("size") - F.col("begin")
    copies = []
    for copy in range(-int(-most // 1)):
        start = place + F.lit(copy) * F.col("source_size")
        words = F.when((F.col("target") - start) * 2 >= F.col("size"), F.col("size")).otherwise(0)
        met = start / F.greatest("target", F.lit(1.0))
        time = F.coalesce(*[F.when(F.col("turn") == i, time_of_demand(met, s)) for i, s in enumerate(SCHEDULES)])
        copies.append(F.struct(time.alias("position"), words.alias("words")))
    places = F.filter(F.array(*copies), lambda c: c["words"] > 0)
    return rows.select(
        F.col("key").alias(key), F.col("d.source").alias(source), "size", "source_size", "target", places.alias("places"), *kept,
    ).withColumn("taken", F.aggregate("places", F.lit(0).cast("long"), lambda n, c: n + c["words"]))


def mix_documents(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **targets: float) -> DataFrame:
    """The mix itself: the rows of ``documents``, once per copy taken, range-sorted by training position.

    All columns are kept, and texts are whole.  Each row has its own plan, also where
    keys are null or repeated.
    """
    folder = run_dir(documents.sparkSession, "curriculum")
    numbered = with_row_id(documents, f"{folder}/rows")
    plan = plan_mix(numbered, key, source, text, **targets, kept=("__row",)).where("taken > 0")
    plan = save(plan.select("__row", F.col("places").alias("__places")), f"{folder}/plan")
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    rows = numbered.join(plan, "__row").withColumn("__place", F.explode("__places")).orderBy("__place.position", F.xxhash64(key))
    return rows.select(*documents.columns)
