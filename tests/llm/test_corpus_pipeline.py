"""The corpus pipeline over small, invented tables, stage by stage."""

from __future__ import annotations

import random

import corpus_pipeline
from wardline.llm import curriculum
from wardline.workspace import run_dir


def test_stages_take_effect_and_shards_keep_the_training_order(spark):
    rng = random.Random(8)
    folder = run_dir(spark, "test_corpus")
    prose = lambda n: " ".join(f"w{rng.randrange(500)}" for _ in range(n))
    junk = [" ".join(rng.choice(["$$$", "click", "win"]) for _ in range(40)) for _ in range(60)]
    exam = prose(30)
    good = [prose(60) for _ in range(150)]
    texts = [*good, *junk, good[0], good[0] + " end", f"{prose(40)} {exam} {prose(40)}", None, ""]
    rows = [(i if i % 50 else None, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, shard string")
    documents.repartition(5).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", exam)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(r[0], int(i < 150), 0) for i, r in enumerate(rows) if r[0] and i < 210]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        kept.append([r.text for r in docs.collect()])
        assert i == 4 or docs.columns == documents.columns
    assert not set(kept[0]) & set(junk) and set(good) <= set(kept[0])
    assert sum(t == good[0] or t == good[0] + " end" for t in kept[1]) == 1 and len(set(good) & set(kept[1])) >= 149
    assert [t for t in kept[1] if t not in kept[2]] == [texts[-3]]
    assert set(kept[4]) == set(kept[3]) <= set(kept[2]) and len(kept[4]) == len(kept[3]) > len(kept[2])
    placed = docs.collect()
    assert sorted(r.position for r in placed) == list(range(len(placed))) and {type(r.shard) for r in placed} == {int}
    mixed = curriculum.mix_documents(spark.read.parquet(f"{folder}/2")).collect()
    assert [r.text for r in sorted(placed, key=lambda r: r.position)] == [r.text for r in mixed]
    stored = spark.read.parquet(f"{folder}/4").selectExpr("_metadata.file_name f", "_metadata.row_index i", "shard", "position").collect()
    assert [(r.shard, r.position) for r in sorted(stored)] == sorted((r.shard, r.position) for r in placed)


def test_empty_tables(spark):
    folder = run_dir(spark, "test_corpus")
    for name, schema in (("documents", "doc_id long, text string, source string"), ("benchmark", "item_id string, text string"),
                         ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
