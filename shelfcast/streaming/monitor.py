"""Comparing a fixed model's forecasts with sales as these arrive.

Totals per outlet and week are kept as changes: each micro-batch adds what new
figures contribute and takes back what they replace.  Two tables are written,
both partitioned by batch and overwritten when a batch is replayed:

* ``figures``: for every key that the batch changed, its new version with what it
  adds to the totals and what the version before had added;
* ``changes``: what the batch adds to or takes from each total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.operators.features import Vocabulary
from shelfcast.plans.history import ORDER_COLS, current_versions, first_null_column, needed_columns
from shelfcast.plans.scoring import scorable_split
from shelfcast.spec import RETAIL_SPEC, SALES_KEY
from shelfcast.streaming.figures import replace_figures, written
from shelfcast.streaming.sinks import run_to_end, write_batch

SPEC = RETAIL_SPEC
TOTALS = ("rows", "unscored_rows", "actual_sales", "predicted_sales", "absolute_error")
CHANGES_SCHEMA = ("outlet_identifier string, period_start date, rows bigint, unscored_rows bigint, "
                  "actual_sales double, predicted_sales double, absolute_error double")


def _contributions(versions: DataFrame, unit: PipelineModel, vocab: Vocabulary) -> DataFrame:
    """Keys, load order and what each version adds to the totals of its outlet and
    week.  An incomplete version adds nothing."""
    kept = [*SALES_KEY, *ORDER_COLS]
    missing = first_null_column((SPEC.label, *SPEC.predictors)).isNotNull()
    scored, unseen = scorable_split(versions.where(~missing), vocab, SPEC, keys=[c for c in kept if c not in SPEC.predictors], keep=(SPEC.label,))
    label, guess = F.col(SPEC.label), F.col("prediction")
    nothing, none, one = F.lit(0.0), F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    parts = (
        (unit.transform(scored), (one, none, label, guess, F.abs(label - guess))),
        (unseen, (one, one, nothing, nothing, nothing)),
        (versions.where(missing), (none, none, nothing, nothing, nothing)),
    )
    rows = [df.select(*kept, *(v.alias(t) for v, t in zip(values, TOTALS))) for df, values in parts]
    return rows[0].unionAll(rows[1]).unionAll(rows[2])


def monitor_batch(batch: DataFrame, batch_id: int, unit: PipelineModel, vocab: Vocabulary, start: dt.date, out_dir: str) -> None:
    rows = needed_columns(batch, SPEC).where(F.col("period_start") >= F.lit(start))
    new = _contributions(current_versions(rows), unit, vocab).persist()
    try:
        figures = replace_figures(new, TOTALS, f"{out_dir}/figures", batch_id)
        changes = [F.sum(F.col(t) - F.coalesce(F.col(f"old_{t}"), F.lit(0))).alias(t) for t in TOTALS]
        write_batch(figures.groupBy("outlet_identifier", "period_start").agg(*changes), f"{out_dir}/changes", batch_id)
    finally:
        new.unpersist()


def monitor_stream(spark: SparkSession, landing_dir: str, schema, unit: PipelineModel, vocab: Vocabulary, start: dt.date,
                   out_dir: str, checkpoint_dir: str, files_per_batch: int = 1):
    """Take in all sales history landed so far and stop; rerun to continue.  Weeks
    that begin before ``start`` are not monitored."""
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = src.writeStream.foreachBatch(lambda df, bid: monitor_batch(df, bid, unit, vocab, start, out_dir))
    return run_to_end(writer, checkpoint_dir)


def monitored_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per outlet and week with labelled sales: their number, how many of them
    the model can't score, and over the others the actual and forecast sales and the
    sum of absolute errors, null if there are none."""
    changes = written(spark, f"{out_dir}/changes", StructType.fromDDL(CHANGES_SCHEMA))
    totals = changes.groupBy("outlet_identifier", "period_start").agg(*(F.sum(t).alias(t) for t in TOTALS)).where("rows > 0")
    scored = F.col("rows") > F.col("unscored_rows")
    return totals.select("outlet_identifier", "period_start", *TOTALS[:2], *(F.when(scored, F.col(t)).alias(t) for t in TOTALS[2:]))
