"""License notices in documents by diagonal voting.

All runs of ``GRAM`` words of the documents are joined to the positions of the
same runs in license templates.  A copied notice gives many matches whose document
and template positions differ by the same amount: a diagonal.  Neighbouring
diagonals, as small edits make them, are merged, and a span counts when it covers
enough of its template.  Notices of different licenses may differ in one word: where
their spans overlap, the template whose words fit best gives the label.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.text import WORDS, ngrams, tokenize, within_rows

GRAM = 3
#: Words inserted or lost between two parts of one notice.
SLACK = 4
#: Share of a template's word runs that a span must hold.
COVERAGE = 0.6
#: Template positions up to this number are broadcast; more are joined by a shuffle.
BROADCAST_POSITIONS = 1 << 20

#: Phrases that always give their label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Restrictions of Creative Commons licenses, as they are spelled in notices.
RESTRICTIONS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "sa": ("ShareAlike", "Share-Alike"),
    "nd": ("NoDerivatives", "No-Derivatives", "NoDerivs"),
}


def _restricted(*terms: str) -> list[tuple[str, str]]:
    """Short and long notices of the attribution license with these restrictions."""
    code = "-".join(["by", *terms])
    long = ["-".join(["Attribution", *names]) for names in product(*[RESTRICTIONS[t] for t in terms])]
    return [(f"cc-{code}", f"Licensed under CC {code.upper()} 4.0."),
            *[(f"cc-{code}", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for name in long]]


#: Notices by label.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so."),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
            "later version."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *_restricted(), *_restricted("sa"), *_restricted("nc"), *_restricted("nd"), *_restricted("nc", "sa"), *_restricted("nc", "nd"),
]


def _grams(text: str | Column) -> Column:
    """Hashes of all word runs of a text, by position."""

    @F.arrow_udf("array<long>")
    def cut(texts: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.list_(pa.int64()))]
        for tokens in tokenize(texts, WORDS):
            inside = within_rows(tokens.offsets, GRAM)
            ends = np.concatenate([[0], np.cumsum(np.maximum(tokens.counts() - GRAM + 1, 0))])
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ngrams(tokens.hashes, GRAM)[inside].view(np.int64))))
        return pa.concat_arrays(parts)

    return cut(text)


def template_positions(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(gram, template, label, place, length)`` of every word run of the templates."""
    table = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, label string, notice string")
    grams = table.withColumn("grams", _grams("notice")).withColumn("length", F.size("grams"))
    positions = grams.select("template", "label", "length", F.posexplode("grams").alias("place", "gram"))
    return F.broadcast(positions) if positions.count() <= BROADCAST_POSITIONS else positions


def row_key(*columns: str) -> Column:
    """One key for equal rows: their findings are equal too."""
    return F.xxhash64(*columns)


def _best_fitting(spans: DataFrame) -> DataFrame:
    """``spans`` less those that overlap a better fitting one of another label."""
    line = Window.partitionBy("key").orderBy("first_word", "last_word")
    reach = F.max("last_word").over(line.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce((F.col("first_word") > reach).cast("int"), F.lit(1))
    span = F.struct("fit", "covered", "label", "first_word", "last_word", "coverage")
    places = spans.withColumn("fresh", fresh).withColumn("place", F.sum("fresh").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    places = places.groupBy("key", "place").agg(F.sort_array(F.collect_list(span), asc=False).alias("spans"))

    def add(kept: Column, new: Column) -> Column:
        beaten = F.exists(kept, lambda k: (k["label"] != new["label"]) & (k["first_word"] <= new["last_word"]) & (new["first_word"] <= k["last_word"]))
        return F.when(beaten, kept).otherwise(F.concat(kept, F.array(new)))

    return places.select("key", F.inline(F.aggregate("spans", F.slice("spans", 1, 0), add)))


def license_spans(documents: DataFrame, key: Column, text: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``(key, label, first_word, last_word, coverage)`` of every notice in the documents."""
    places = template_positions(documents.sparkSession, templates)
    grams = documents.select(key.alias("key"), _grams(text).alias("grams")).select("key", F.posexplode("grams").alias("at", "gram"))
    votes = (
        grams.join(places, "gram")
        .groupBy("key", "template", "label", "length", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places"))
    )
    line = Window.partitionBy("key", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(line) > SLACK).cast("int"), F.lit(1))
    merged = (
        votes.withColumn("apart", apart).withColumn("band", F.sum("apart").over(line))
        .groupBy("key", "template", "label", "length", "band")
        .agg(F.min("first").alias("first_word"), (F.max("last") + GRAM - 1).alias("last_word"),
             F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"))
    )
    runs = F.col("last_word") - F.col("first_word") + 2 - GRAM
    spans = merged.withColumn("coverage", F.col("covered") / F.col("length")).where(F.col("coverage") >= COVERAGE)
    spans = spans.withColumn("fit", F.col("covered") / (F.col("length") + runs - F.col("covered")))
    return _best_fitting(spans).select("key", "label", "first_word", "last_word", "coverage")


def _phrase_places(text: str, phrases: dict[str, str]) -> Column:
    """Struct of ``n_words``, number, first and last place, and labels of the phrases' places."""
    listed = [next(tokenize(pa.array([p]), WORDS)).hashes for p in phrases]
    labels = list(phrases.values())

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base array<string>")
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for tokens in tokenize(texts, WORDS):
            found: dict[int, list[tuple[int, str]]] = {}
            for words, label in zip(listed, labels, strict=True):
                runs, wanted = ngrams(tokens.hashes, len(words)), ngrams(words, len(words))
                at = np.flatnonzero((runs == wanted) & within_rows(tokens.offsets, len(words)))
                for i, a in zip((np.searchsorted(tokens.offsets, at, "right") - 1).tolist(), at.tolist(), strict=True):
                    found.setdefault(i, []).append((a - int(tokens.offsets[i]), label))
            for i, n in enumerate(tokens.counts().tolist()):
                own = found.get(i, [])
                places = [a for a, _ in own]
                rows.append({"n_words": n, "n_base": len(own), "first_word": min(places, default=None),
                             "last_word": max(places, default=None), "base": sorted({x for _, x in own})})
        return pa.array(rows, pa.struct([(x, pa.int64()) for x in ("n_words", "n_base", "first_word", "last_word")] + [("base", pa.list_(pa.string()))]))

    return find.asNondeterministic()(text)  # keeps Spark from searching twice


def scan_licenses(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text",
    templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
) -> DataFrame:
    """One row per document: its phrase places, all labels, and the best coverage of a notice.

    A phrase counts as full coverage.  Null and empty texts have no labels and
    score 0.  Repeated rows each get their own, equal result.
    """
    spans = license_spans(documents, row_key(id_column, text), text, templates)
    found = spans.groupBy("key").agg(F.collect_set("label").alias("found"), F.max("coverage").alias("coverage"))
    rows = documents.select(id_column, row_key(id_column, text).alias("key"), _phrase_places(text, phrases).alias("base"))
    labels = F.array_sort(F.array_union("base.base", F.coalesce("found", F.array().cast("array<string>"))))
    return rows.join(found, "key", "left").select(
        id_column, "base.n_words", "base.n_base", "base.first_word", "base.last_word",
        F.array_join("base.base", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"),
        F.when(F.col("base.n_base") > 0, 1.0).otherwise(F.coalesce("coverage", F.lit(0.0))).alias("score"),
    )
