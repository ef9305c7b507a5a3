"""From raw documents to a sharded training corpus, stage by stage.

Each stage takes the documents that the one before has kept, and the folder of the
other tables.  ``run`` writes every stage's result and reads it back, so a lost
executor costs at most one stage.

Every row is judged by itself, also where ids are null or repeated.  Null and empty texts
are documents like others until the mix, which has no words to take from them.  An empty
table gives an empty corpus.  Further columns are kept, but for ``shard`` and ``position``,
which the last stage sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import curriculum, decontamination, labels, quality, set_join, virtual_slots
from wardline.workspace import run_dir, save, with_stored_place

SHARDS = 24
#: Documents that score less are rejected.
LEAST_QUALITY = 0.3
TRAINING_ROWS = 20_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    known = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = quality.fit(labels.labelled_sample(docs, known, "quality", "doc_id", "text", TRAINING_ROWS))
    return docs.where(quality.scorer(weights, F.col("text")) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return set_join.without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(docs, benchmark, name="__found")
    return found.where(F.size("__found.items") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order."""
    return curriculum.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and its place in the whole training order, and store every shard in that order.

    ``docs`` is read from files, whose order is the training order.
    """
    placed = virtual_slots.assign_shards(with_stored_place(docs, "position"), run_dir(spark, "shards"), SHARDS)
    order = ["shard", "position"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = save(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
