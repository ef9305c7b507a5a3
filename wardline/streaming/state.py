"""Model state committed once per micro-batch.

A ``foreachBatch`` sink may run a batch again after a failure.  Each batch's
resulting model state is written under ``<folder>/batch_id=<n>`` only after the
batch's work is done, and a batch whose id is not above the last committed one
is skipped, so no batch is applied twice and a restarted query continues from
the last committed model.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.ranking import dense_ids


class CommittedState:
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema

    def last(self) -> tuple[int, DataFrame | None]:
        """(last committed batch id or -1, that batch's state rows)."""
        try:
            table = self.spark.read.schema(f"{self.schema}, batch_id long").parquet(self.folder)
            last = table.agg(F.max("batch_id")).first()[0]
        except AnalysisException:
            return -1, None
        if last is None:
            return -1, None
        return int(last), table.where(F.col("batch_id") == last).drop("batch_id")

    def commit(self, batch_id: int, state: DataFrame) -> None:
        state.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch_id}")


#: Most rows in a staged file, which is written by one task; only rows of one ``order`` value may exceed it.
FILE_ROWS = 8_000_000


def stage_as_files(rows: DataFrame, folder: str, order: str, files: int, file_rows: int = FILE_ROWS) -> None:
    """Replay a table as a stream source: at least ``files`` parquet files in ascending
    ``order``, more if they would exceed about ``file_rows`` rows.  Rows sharing an
    ``order`` value stay in one file.

    All files are written in one pass, out of the stream's sight.  They then appear one
    after another with ascending times, by which a file source orders them.
    """
    keys = dense_ids(rows, order, "_rank")
    n = keys.count()
    if not n:
        return
    per_file = -(-n // max(files, -(-rows.count() // file_rows), 1))
    placed = rows.join(keys.select(order, (F.col("_rank") / per_file).cast("int").alias("_file")), order)
    staged = f"{folder}/_staged-{uuid.uuid4().hex}"
    placed.repartitionById(-(-n // per_file), "_file").sortWithinPartitions(order).drop("_file").write.parquet(staged)

    spark = rows.sparkSession
    hadoop = spark._jvm.org.apache.hadoop.fs
    source = hadoop.Path(folder)
    store = source.getFileSystem(spark._jsc.hadoopConfiguration())
    written = [f.getPath() for f in store.listStatus(hadoop.Path(staged)) if f.getPath().getName().startswith("part-")]
    now = int(time.time() * 1000)
    for place, file in enumerate(sorted(written, key=lambda f: f.getName())):
        store.setTimes(file, now + place, -1)
        store.rename(file, hadoop.Path(source, file.getName()))


def run_available(source: DataFrame, step, checkpoint: str) -> None:
    """Process everything the source holds now, batch by batch, then stop."""
    query = (
        source.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
