"""Shared output folders and lineage cuts.

Every job writes its side outputs below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), in a fresh run folder, so executors on any host can
read them back.  A session that names none gets one under its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set to one in the warehouse folder if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/wardline-checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/wardline/{job}/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint to bound lineage and fix ids."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def save(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` to ``path`` (overwrite) and return the table read back."""
    df.write.mode("overwrite").options(**options).format(fmt).save(path)
    return df.sparkSession.read.format(fmt).options(**options).load(path)


def with_row_id(df: DataFrame, path: str, name: str = "__row") -> DataFrame:
    """``df`` with an id of its own for each row, equal rows included.

    A row that comes straight from a file is known by the file and its place there, so
    nothing is written.  Other rows are numbered, written to ``path`` and read back.
    """
    try:
        return df.withColumn(name, F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        return save(df.withColumn(name, F.monotonically_increasing_id()), path)


def with_stored_place(df: DataFrame, name: str) -> DataFrame:
    """``df``, which comes straight from files, with each row's place from 0 as it was written.

    Spark writes sorted rows to files in the order of their names, but reads them back
    in another order.  One row per file is broadcast.
    """
    file = F.col("_metadata.file_name")
    sizes = df.groupBy(file.alias("__file")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.sum("rows").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))
    begins = sizes.select("__file", F.coalesce(before, F.lit(0)).alias("__begin"))
    placed = df.withColumns({"__name": file, "__index": F.col("_metadata.row_index")})
    return placed.join(F.broadcast(begins), F.col("__name") == F.col("__file")).withColumn(
        name, F.col("__begin") + F.col("__index")).drop("__name", "__index", "__file", "__begin")
