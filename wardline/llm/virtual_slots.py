"""Sharding through a fixed number of virtual slots.

A record's key decides its slot for good; a versioned map says which shard holds
a slot.  Rebalancing measures the bytes of each slot and edits the map, so whole
slots move and everything else stays where it is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.ranking import with_row_number
from wardline.workspace import cut

SLOTS = 4096


def slot_of(key: Column, spare: Column, slots: int = SLOTS) -> Column:
    """Slot of a key; rows without a key are spread by ``spare``."""
    return F.pmod(F.xxhash64(key, F.when(key.isNull(), spare)), F.lit(slots)).cast("int")


def slot_bytes(records: DataFrame, slot: str, size: str, slots: int = SLOTS) -> np.ndarray:
    """Bytes per slot; one number a slot reaches Spark's driver."""
    rows = records.groupBy(slot).agg(F.sum(size).alias("bytes")).toPandas()
    out = np.zeros(slots, np.int64)
    out[rows[slot].to_numpy(np.int64)] = rows["bytes"].to_numpy(np.int64)
    return out


def first_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """Version 1 of a map: slots dealt to shards in turn."""
    return np.arange(slots) % shards


def rebalanced(shard_of: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """An edited map with near equal bytes per shard.

    Largest first, a slot stays if its shard has room for it under the mean; the
    others go to the lightest shard.  Slots of shards that no longer exist move.
    """
    out, load, room = shard_of.copy(), np.zeros(shards, np.int64), sizes.sum() / shards
    order, moved = np.argsort(-sizes, kind="stable").tolist(), []
    for slot in order:
        own = int(shard_of[slot])
        if own < shards and load[own] + sizes[slot] <= room:
            load[own] += sizes[slot]
        else:
            moved.append(slot)
    for slot in moved:
        out[slot] = int(np.argmin(load))
        load[out[slot]] += sizes[slot]
    return out


def save_map(spark: SparkSession, folder: str, version: int, shard_of: np.ndarray) -> None:
    """Store a new version of the map; an existing version is never overwritten."""
    rows = [(slot, int(shard)) for slot, shard in enumerate(shard_of)]
    spark.createDataFrame(rows, "slot int, shard int").coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """``(slot, shard)`` of one stored version."""
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def balance(records: DataFrame, folder: str, shards: int, slot: str, size: str) -> DataFrame:
    """Store version 1 and, from the measured bytes, version 2 of a map; return version 2."""
    spark, start = records.sparkSession, first_map(shards)
    save_map(spark, folder, 1, start)
    save_map(spark, folder, 2, rebalanced(start, slot_bytes(records, slot, size), shards))
    return load_map(spark, folder, 2)


def place_in_shards(records: DataFrame, slot_map: DataFrame, slot: str, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``position``: the row's gapless place in its shard, from 0.

    Rows are numbered by one range-partitioned sort, so no task holds a shard.
    The map has a fixed number of rows and is broadcast.
    """
    placed = records.join(F.broadcast(slot_map.withColumnRenamed("slot", slot)), slot)
    numbered = with_row_number(placed, ["shard", slot, *order], "position")
    begins = numbered.groupBy("shard").agg(F.min("position").alias("begin"))
    return numbered.join(F.broadcast(begins), "shard").withColumn("position", F.col("position") - F.col("begin")).drop("begin")


def assign_shards(documents: DataFrame, folder: str, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with ``shard`` added (or replaced): whole slots, near equal bytes, no row moved yet.

    A row counts its UTF-8 bytes plus 8; null texts count 8.  Rows without a key
    are spread by their text; repeated rows share a slot.
    """
    slot = slot_of(F.col(key), F.col(text))
    sizes = documents.select(slot.alias("slot"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"))
    slot_map = balance(sizes, folder, shards, "slot", "size")
    lookup = F.broadcast(slot_map.select(F.col("slot").alias("__slot"), F.col("shard").alias("__shard")))
    return documents.join(lookup, slot == F.col("__slot"), "left").withColumn("shard", F.col("__shard")).drop("__slot", "__shard")


def shard_documents(documents: DataFrame, folder: str, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, size, text_crc32, virtual_slot, shard, position)`` of every document."""
    light = cut(documents.select(
        key, (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col(text).cast("binary")).cast("long").alias("text_crc32"),
        slot_of(F.col(key), F.col(text)).alias("virtual_slot"),
    ))
    return place_in_shards(light, balance(light, folder, shards, "virtual_slot", "size"), "virtual_slot", [key, "text_crc32", "size"])
