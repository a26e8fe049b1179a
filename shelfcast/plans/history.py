"""From raw sales history to the current version of each sales figure.

Sales history arrives with exact repeats, corrections and late rows.  The
current version of a key (item, outlet, week) is the row loaded last, ties
going to the highest ``record_id``.  Everything here is a single
aggregation on the key: the winner is ``max(struct(loaded_at, record_id,
...))``, which Spark combines map-side before the shuffle, so a hot key
costs one partial row per task instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.spec import RETAIL_SPEC, SALES_KEY, FeatureSpec

#: Raise this with every change to how versions are cleaned, chosen or quarantined:
#: stored rows and models are found again by it.
CLEANING_VERSION = 1

ORDER_COLS = ("loaded_at", "record_id")


def _winner_struct(df: DataFrame, key: Sequence[str]) -> Column:
    rest = [c for c in df.columns if c not in key and c not in ORDER_COLS]
    return F.max(F.struct(*ORDER_COLS, *rest))


def current_versions(
    history: DataFrame,
    key: Sequence[str] = SALES_KEY,
    with_version_count: bool = False,
) -> DataFrame:
    """One row per key holding its latest version, with the history's columns.

    ``version_count`` (distinct ``record_id`` values of the key) is added on
    request; Spark plans it as a two-level distinct aggregation, so copies are
    removed map-side as well."""
    aggs = [_winner_struct(history, key).alias("_w")]
    if with_version_count:
        aggs.append(F.countDistinct("record_id").alias("version_count"))
    out = history.groupBy(*key).agg(*aggs)
    cols = [F.col(f"_w.{c}").alias(c) if c not in key else F.col(c) for c in history.columns]
    if with_version_count:
        cols.append(F.col("version_count"))
    return out.select(*cols)


def first_null_column(columns: Sequence[str]) -> Column:
    """Name of the first null column among ``columns``, or null if none is."""
    expr = F.lit(None).cast("string")
    for c in reversed(columns):
        expr = F.when(F.col(c).isNull(), F.lit(c)).otherwise(expr)
    return expr


def split_labelled(current: DataFrame, spec: FeatureSpec = RETAIL_SPEC,
                   extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split current versions into labelled rows and quarantined ones.

    A current version with a null label or predictor is quarantined with the
    first such column named; no older version replaces it.  Labelled rows are
    projected to the key, ``label`` and the predictors, values as stored."""
    needed = (spec.label, *spec.predictors)
    tagged = current.withColumn("null_column", first_null_column(needed))
    labelled = tagged.where(F.col("null_column").isNull()).select(
        *spec.keys, F.col(spec.label).alias("label"), *spec.predictors, *extra
    )
    quarantine = tagged.where(F.col("null_column").isNotNull())
    return labelled, quarantine


def needed_columns(history: DataFrame, spec: FeatureSpec, extra: Sequence[str] = (),
                   key: Sequence[str] = SALES_KEY) -> DataFrame:
    """Only the columns the labelled rows use, so the scan reads no others and
    the winner struct carries nothing extra through the shuffle."""
    cols = [*key, *ORDER_COLS, *spec.keys, spec.label, *spec.predictors, *extra]
    return history.select(*dict.fromkeys(cols))


def write_versions(history: DataFrame, path: str, spec: FeatureSpec = RETAIL_SPEC,
                   extra: Sequence[str] = ()) -> None:
    """Store the current version of every key, partitioned by its first missing
    column (none for labelled rows), so that one pass over the history serves
    labelled rows and quarantine alike."""
    current = current_versions(needed_columns(history, spec, extra))
    tagged = current.withColumn("null_column", first_null_column((spec.label, *spec.predictors)))
    tagged.write.partitionBy("null_column").parquet(path)


def read_versions(history: DataFrame, path: str, spec: FeatureSpec = RETAIL_SPEC,
                  extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Labelled rows and quarantined versions from the table at ``path`` that
    ``write_versions`` made of ``history``."""
    columns = needed_columns(history, spec, extra)
    schema = StructType([*columns.schema.fields, StructField("null_column", StringType())])
    stored = history.sparkSession.read.schema(schema).parquet(path)
    labelled = stored.where(F.col("null_column").isNull()).select(
        *spec.keys, F.col(spec.label).alias("label"), *spec.predictors, *extra)
    return labelled, stored.where(F.col("null_column").isNotNull())


def training_table(history: DataFrame, spec: FeatureSpec = RETAIL_SPEC,
                   extra: Sequence[str] = ()) -> DataFrame:
    """Labelled rows: the current version of every key with no missing value.
    ``extra`` history columns (e.g. the sales key) ride along."""
    return split_labelled(current_versions(needed_columns(history, spec, extra)), spec, extra)[0]


def snapshot_as_of(history: DataFrame, as_of, spec: FeatureSpec = RETAIL_SPEC) -> DataFrame:
    """The training table as it stood at load time ``as_of``.

    Only rows loaded at or before ``as_of`` count; the filter reaches the
    parquet scan, so later row groups are skipped."""
    ts = F.lit(as_of.strip().replace(" ", "T") + "Z").cast("timestamp") if isinstance(as_of, str) else as_of
    return training_table(history.where(F.col("loaded_at") <= ts), spec)
