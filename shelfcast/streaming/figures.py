"""Which sales figures a micro-batch changes, and what they replace.

A table ``figures``, partitioned by batch, keeps the versions that each batch brought in,
each beside the values of the version it replaced.  What a key held before a batch is
read from earlier batches only.  So a replayed batch gives the same figures again, and
totals that add new values and take back old ones count every figure once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.plans.history import ORDER_COLS
from shelfcast.session import path_exists
from shelfcast.spec import SALES_KEY
from shelfcast.streaming.sinks import BATCH_COL, write_batch


def written(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """A table written by batches, with the batch column.  Batches without rows leave
    no files, so the schema can't come from them."""
    schema = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    return spark.read.schema(schema).parquet(table_dir) if path_exists(spark, table_dir) else spark.createDataFrame([], schema)


def replace_figures(new: DataFrame, values: Sequence[str], table_dir: str, batch_id: int) -> DataFrame:
    """Store those versions of ``new`` (one per key) that are later than what earlier
    batches brought, and return them.  ``old_*`` columns hold the ``values`` that they
    replace, null for a key's first version."""
    spark = new.sparkSession
    before = written(spark, table_dir, new.schema).where(F.col(BATCH_COL) < batch_id)
    weeks = [r[0] for r in new.select("period_start").distinct().collect()]
    old = before.where(F.col("period_start").isin(weeks)).groupBy(*SALES_KEY).agg(F.max(F.struct(*ORDER_COLS, *values)).alias("old"))
    later = F.col("old").isNull() | (F.struct(*ORDER_COLS) > F.struct(*(F.col(f"old.{c}") for c in ORDER_COLS)))
    joined = new.join(old, list(SALES_KEY), "left").where(later)
    figures = joined.select(*new.columns, *(F.col(f"old.{v}").alias(f"old_{v}") for v in values))
    write_batch(figures, table_dir, batch_id)
    return written(spark, table_dir, figures.schema).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
