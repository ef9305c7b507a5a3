"""Jobs over the shared text and vector tables: ``(spark, data_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    ball_tree, collocations, curriculum, decontamination, labels, license_scan, quality, set_join, suffix_tree, toxicity,
    url_filter, virtual_slots, whitening,
)
from wardline.workspace import run_dir

#: Most labelled documents that a classifier is fitted on.
TRAINING_ROWS = 20_000


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, through virtual slots."""
    placed = virtual_slots.shard_documents(_table(spark, data_dir, "documents"), run_dir(spark, "shards"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def _in_steps(vectors: DataFrame, steps: int) -> DataFrame:
    """``(vec_id, vector)``: finite vectors in whole steps of 1 / ``steps``."""
    x = F.col("embedding")
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(whole).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * steps).cast("long")).alias("vector"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in steps of 1/64."""
    return ball_tree.top_k(_in_steps(_table(spark, data_dir, "embeddings"), 64), F.col("vec_id") % 20 == 0, 20)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors, in steps of 1/256, along the four directions in which they vary most, at unit variance."""
    return whitening.whiten(_in_steps(_table(spark, data_dir, "embeddings"), 256), 4)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its URL."""
    judged = url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of each document when sources are mixed to one and a half times the corpus."""
    plan = curriculum.plan_mix(_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", F.transform("places", lambda p: p["position"]).alias("positions"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each document repeat ten-word passages of the benchmark."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(documents, _table(spark, data_dir, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of each document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language, of those that occur a hundred times."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    found = set_join.near_duplicates(_table(spark, data_dir, "documents"), rule=set_join.Rule(words=4, percent=85))
    return found.select("doc_id", F.col("size").cast("long").alias("n_shingles"), F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt without fold 2 of 4."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    known = _table(spark, data_dir, "labels").where(labels.fold("doc_id", 4) != 2)
    sample = labels.labelled_sample(documents, known, "toxic", "doc_id", "text", TRAINING_ROWS)
    scored = toxicity.score_documents(documents, toxicity.fit(documents, sample))
    return scored.select(
        "doc_id", (labels.fold("doc_id", 4) == 2).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.3).cast("int").alias("predicted"), F.size("toxicity.passages").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learnt without fold 0 of 5."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    known = _table(spark, data_dir, "labels").where(labels.fold("doc_id", 5) != 0)
    sample = labels.labelled_sample(documents, known, "quality", "doc_id", "text", TRAINING_ROWS)
    scored = quality.score_documents(documents, quality.fit(sample))
    return scored.select(
        "doc_id", (labels.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood of each document, learnt without fold 2 of 7."""
    held_out = labels.fold("doc_id", 7) == 2
    scored = suffix_tree.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
