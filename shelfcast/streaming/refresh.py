"""A linear sales model that is kept up to date while figures arrive.

Least squares needs only counts, sums and sums of products, and these are additive.  Each
micro-batch adds what its new figures contribute and takes back what they replace, so no
refresh goes through earlier sales again.  Three folders grow with the batches:

* ``figures``: the versions that a batch brought in and what they replaced;
* ``sums``: after each batch, the sums per combination of categories.  They hold the
  vocabularies as well: a category is known as long as it has labelled rows;
* ``models``: the model fitted after each batch, whole or not at all.

A batch starts from the sums of the one before, so replaying it changes nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import HANDLE_KEEP, fit_vocabulary, indexer_models, slot_layout
from shelfcast.operators.linear import category_sums, fit_family, layout_of, moments_of_sums
from shelfcast.plans.history import ORDER_COLS, current_versions, first_null_column, needed_columns
from shelfcast.session import build_once
from shelfcast.spec import RETAIL_SPEC, SALES_KEY
from shelfcast.streaming.figures import replace_figures
from shelfcast.streaming.sinks import batch_folder, last_batch, run_to_end, write_batch

SPEC = RETAIL_SPEC
#: What a figure contributes besides its key.
VALUES = ("label", *(c for c in SPEC.predictors if c not in SALES_KEY))


def _contributions(figures: DataFrame) -> DataFrame:
    """New figures with the weight 1, those that they replace with -1.  A figure
    without a label contributes nothing."""
    keys = [c for c in SPEC.predictors if c in SALES_KEY]
    new = figures.select(*keys, *VALUES, F.lit(1).alias("weight"))
    old = figures.select(*keys, *(F.col(f"old_{v}").alias(v) for v in VALUES), F.lit(-1).alias("weight"))
    return new.unionAll(old).where(F.col("label").isNotNull())


def fit_sums(sums: DataFrame) -> PipelineModel | None:
    """Least squares over all rows that ``sums`` stand for, as a unit that holds the
    vocabularies too; nothing if there are no rows."""
    vocab = fit_vocabulary(sums, SPEC.categorical, counted="_n")
    if not vocab.labels[0]:
        return None
    layout = layout_of(slot_layout(vocab, SPEC))
    fit = fit_family(sums, {"line": (0.0, 0.0)}, layout=layout, given=moments_of_sums(sums, layout))["line"]
    return PipelineModel(stages=[*indexer_models(vocab, SPEC, HANDLE_KEEP), fit.as_stage()])


def refresh_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark, label = batch.sparkSession, F.col(SPEC.label)
    complete = first_null_column((SPEC.label, *SPEC.predictors)).isNull()
    versions = current_versions(needed_columns(batch, SPEC)).withColumn("label", F.when(complete, label))
    new = versions.select(*SALES_KEY, *ORDER_COLS, *VALUES).persist()
    try:
        figures = replace_figures(new, VALUES, f"{out_dir}/figures", batch_id)
    finally:
        new.unpersist()
    sums = category_sums(_contributions(figures), SPEC.categorical, (*SPEC.numeric, "label"), "weight")
    before = last_batch(spark, f"{out_dir}/sums", batch_id)
    if before is not None:
        both = spark.read.parquet(batch_folder(f"{out_dir}/sums", before)).unionByName(sums)
        added = [F.when(F.sum("_n") > 0, F.sum(c)).otherwise(0).alias(c) for c in sums.columns if c not in SPEC.categorical]
        sums = both.groupBy(*SPEC.categorical).agg(*added)
    write_batch(sums, f"{out_dir}/sums", batch_id)
    if last_batch(spark, f"{out_dir}/sums") == batch_id:
        unit = fit_sums(spark.read.parquet(batch_folder(f"{out_dir}/sums", batch_id)))
        if unit:
            build_once(spark, batch_folder(f"{out_dir}/models", batch_id), unit.save)


def refresh_stream(spark: SparkSession, landing_dir: str, schema, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1):
    """Take in all sales history landed so far, refreshing the model after every
    batch, and stop; rerun to continue."""
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return run_to_end(src.writeStream.foreachBatch(lambda df, bid: refresh_batch(df, bid, out_dir)), checkpoint_dir)


def latest_model(spark: SparkSession, out_dir: str) -> PipelineModel | None:
    """The model after the last finished batch that left any labelled figure."""
    last = last_batch(spark, f"{out_dir}/models")
    return None if last is None else PipelineModel.load(batch_folder(f"{out_dir}/models", last))
