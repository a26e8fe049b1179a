"""Idempotent per-batch output for ``foreachBatch`` sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import folder_names, path_exists

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Replace this batch's partition of ``table_dir`` (and nothing else)."""
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COL).parquet(table_dir))


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All rows written so far (optionally only by batches before ``before``),
    without the batch column; ``None`` when nothing was written yet."""
    if not path_exists(spark, table_dir):
        return None
    df = spark.read.parquet(table_dir)
    if before is not None:
        df = df.where(F.col(BATCH_COL) < before)
    return df.drop(BATCH_COL)


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/{BATCH_COL}={batch_id}"


def last_batch(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The last batch (of those before ``before``) that ``table_dir`` has a folder of."""
    names = [x.split("=") for x in folder_names(spark, table_dir) if x.startswith(f"{BATCH_COL}=")]
    return max((int(n) for _, n in names if before is None or int(n) < before), default=None)


def run_to_end(writer, checkpoint_dir: str, timeout_s: float | None = None):
    """Start a stream that processes everything available, then stops."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return query
