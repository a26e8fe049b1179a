"""Scoring requests as they arrive with a fitted, fixed unit.

The unit (vocabularies, encoders, forest) is fitted or loaded once before the
stream starts and never refitted.  Each micro-batch is split into scorable
and quarantined requests and scored exactly as batch scoring does.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.features import Vocabulary
from shelfcast.plans.scoring import scorable_split, score
from shelfcast.spec import RETAIL_SPEC
from shelfcast.streaming.sinks import read_batches, run_to_end, write_batch


def score_batch(batch: DataFrame, batch_id: int, unit: PipelineModel, vocab: Vocabulary, out_dir: str) -> None:
    batch = batch.persist()
    try:
        good, bad = scorable_split(batch, vocab, RETAIL_SPEC)
        write_batch(score(unit, good), f"{out_dir}/predictions", batch_id)
        write_batch(bad, f"{out_dir}/quarantine", batch_id)
    finally:
        batch.unpersist()


def request_stream(spark: SparkSession, landing_dir: str, schema, unit: PipelineModel, vocab: Vocabulary,
                   out_dir: str, checkpoint_dir: str, files_per_batch: int = 1):
    """Score everything landed so far and stop; rerun to continue."""
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    writer = src.writeStream.foreachBatch(lambda df, bid: score_batch(df, bid, unit, vocab, out_dir))
    return run_to_end(writer, checkpoint_dir)


def scored_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/predictions")
