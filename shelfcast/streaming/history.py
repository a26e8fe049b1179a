"""Keeping the current-version sales table up to date from a history stream.

Each micro-batch of sales-history rows is merged with the same order-free,
idempotent merge as the batch job, so late rows (weeks or months after their
week) simply update their week's partition, nothing is dropped for
lateness, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfcast.plans.merge import BUCKETS, merge_into_current
from shelfcast.streaming.sinks import run_to_end


def history_stream(spark: SparkSession, landing_dir: str, schema, table_dir: str, checkpoint_dir: str,
                   files_per_batch: int = 1, buckets: int = BUCKETS):
    """Merge everything landed so far into ``table_dir`` and stop; rerun to continue.
    ``buckets`` lays out a new table (see ``merge_into_current``)."""
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def merge(batch, batch_id):
        batch = batch.persist()
        try:
            merge_into_current(spark, batch, table_dir, buckets=buckets)
        finally:
            batch.unpersist()

    return run_to_end(src.writeStream.foreachBatch(merge), checkpoint_dir)
