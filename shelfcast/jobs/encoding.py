"""Encoding jobs: vocabularies, indices, indicator blocks, vectors and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.common import labelled, requests
from shelfcast.jobs.tables import LABELLED_ROWS_SQL
from shelfcast.operators.features import (
    HANDLE_KEEP,
    dense_features,
    featurizer,
    fit_vocabulary,
    index_frame,
    set_slots,
    slot_layout_frame,
    vocabulary_table,
)
from shelfcast.operators.split import random_membership, stable_layout, with_bucket
from shelfcast.plans.experiments import feature_moments as slot_moments
from shelfcast.plans.experiments import prepared
from shelfcast.plans.prepare import layout_partitions
from shelfcast.plans.scoring import scorable_split
from shelfcast.session import shared_path
from shelfcast.sources.sinks import write_table
from shelfcast.spec import RETAIL_SPEC

SPEC = RETAIL_SPEC


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of each category predictor among labelled rows, ranked by frequency."""
    return vocabulary_table(labelled(spark, base_dir), SPEC.categorical).select(
        "column_name", "value", "row_count", "category_index")


def category_indexing(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = labelled(spark, base_dir)
    vocab = fit_vocabulary(rows, SPEC.categorical)
    return index_frame(rows, vocab, SPEC, keys=("record_id",))


def category_indexing_keep_unseen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests indexed with the training vocabulary; unknown or null values get ``k``."""
    vocab = fit_vocabulary(labelled(spark, base_dir), SPEC.categorical)
    return index_frame(requests(spark, base_dir), vocab, SPEC, keys=("request_id",), handle_invalid=HANDLE_KEEP)


def one_hot_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = labelled(spark, base_dir)
    vocab = fit_vocabulary(rows, SPEC.categorical)
    indexed = index_frame(rows, vocab, SPEC, keys=("record_id",))
    return set_slots(indexed, vocab, SPEC, keys=("record_id",))


def feature_assembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows as ``(record_id, label, features)``, features a dense array."""
    rows = labelled(spark, base_dir)
    vocab = fit_vocabulary(rows, SPEC.categorical)
    model = featurizer(rows, SPEC, vocab)
    return dense_features(model.transform(rows).select("record_id", "label", "features"))


def feature_slot_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    vocab = fit_vocabulary(labelled(spark, base_dir), SPEC.categorical)
    return slot_layout_frame(spark, vocab, SPEC)


def table_featurization(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scorable requests encoded with the labelled rows' vocabulary; the
    unscorable ones are written to a quarantine table with the reason."""
    out_dir = out_dir or shared_path(spark, "featurized_requests", unique=True)
    rows = labelled(spark, base_dir)
    vocab = fit_vocabulary(rows, SPEC.categorical)
    good, bad = scorable_split(requests(spark, base_dir), vocab, SPEC)
    write_table(bad, f"{out_dir}/quarantine")
    model = featurizer(rows, SPEC, vocab)
    return dense_features(model.transform(good).select("request_id", "features"))


def keyed_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_bucket(labelled(spark, base_dir), ["record_id"]).select("record_id", "bucket", "in_training")


def random_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded Bernoulli draw per labelled row, as ``randomSplit`` does; rows are
    first put in a fixed layout so the same stored input repeats."""
    rows = labelled(spark, base_dir).select("record_id")
    rows = stable_layout(rows, ["record_id"], layout_partitions(rows))
    return random_membership(rows).select("record_id", "in_training")


def model_input_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training-side ``(record_id, label, features)`` rows, features dense."""
    rows = with_bucket(labelled(spark, base_dir), ["record_id"])
    vocab = fit_vocabulary(rows, SPEC.categorical)
    model = featurizer(rows, SPEC, vocab)
    train = model.transform(rows.where(F.col("in_training")))
    return dense_features(train.select("record_id", "label", "features"))


def feature_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-slot mean and population stddev over training rows, with the label's."""
    with prepared(labelled(spark, base_dir), seeded=False) as p:
        return slot_moments(p)


# What the encoding jobs return, in SQL over the raw tables (DuckDB dialect).

_CATEGORIES = ("item_type", "outlet_identifier", "outlet_location_type", "outlet_type")

VOCABULARY_SQL = f"""
WITH labelled AS ({LABELLED_ROWS_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM labelled" for c in _CATEGORIES)}),
counts AS (SELECT column_name, value, count(*) AS row_count FROM long GROUP BY ALL)
SELECT column_name, value, row_count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) - 1 AS INTEGER)
         AS category_index
FROM counts
"""

CATEGORY_INDEX_SQL = f"""
WITH labelled AS ({LABELLED_ROWS_SQL}), vocab AS ({VOCABULARY_SQL})
SELECT l.record_id,
{",".join(f"  (SELECT category_index FROM vocab v WHERE v.column_name = '{c}' AND v.value = l.{c}) AS {c}_index" for c in _CATEGORIES)}
FROM labelled l
"""

CATEGORY_INDEX_KEEP_SQL = f"""
WITH vocab AS ({VOCABULARY_SQL}),
sizes AS (SELECT column_name, CAST(count(*) AS INTEGER) AS k FROM vocab GROUP BY ALL)
SELECT r.request_id,
{",".join(f"  coalesce((SELECT category_index FROM vocab v WHERE v.column_name = '{c}' AND v.value = r.{c}), (SELECT k FROM sizes WHERE column_name = '{c}')) AS {c}_index" for c in _CATEGORIES)}
FROM scoring_requests r
"""

ONE_HOT_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL}),
sizes AS (SELECT column_name, count(*) AS k FROM ({VOCABULARY_SQL}) GROUP BY ALL),
long AS ({" UNION ALL ".join(f"SELECT record_id, '{c}' AS column_name, {c}_index AS slot FROM idx" for c in _CATEGORIES)})
SELECT record_id, column_name, CAST(slot AS INTEGER) AS slot
FROM long JOIN sizes USING (column_name)
WHERE slot < k - 1
"""

KEYED_SPLIT_SQL = f"""
SELECT record_id,
       CAST(('0x' || substr(md5('12345|' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket,
       ('0x' || substr(md5('12345|' || CAST(record_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 8000 AS in_training
FROM ({LABELLED_ROWS_SQL})
"""

SLOT_LAYOUT_SQL = f"""
WITH vocab AS ({VOCABULARY_SQL}),
sizes AS (SELECT column_name, count(*) AS k FROM vocab GROUP BY ALL),
blocks AS (
  SELECT 'item_visibility' AS source_column, 0 AS pos, 1 AS width UNION ALL
  SELECT 'item_type', 1, (SELECT k - 1 FROM sizes WHERE column_name = 'item_type') UNION ALL
  SELECT 'item_mrp', 2, 1 UNION ALL
  SELECT 'outlet_identifier', 3, (SELECT k - 1 FROM sizes WHERE column_name = 'outlet_identifier') UNION ALL
  SELECT 'outlet_location_type', 4, (SELECT k - 1 FROM sizes WHERE column_name = 'outlet_location_type') UNION ALL
  SELECT 'outlet_type', 5, (SELECT k - 1 FROM sizes WHERE column_name = 'outlet_type')),
offsets AS (SELECT *, sum(width) OVER (ORDER BY pos) - width AS start FROM blocks)
SELECT CAST(o.start AS INTEGER) AS slot, o.source_column, NULL::VARCHAR AS category, false AS is_binary
FROM offsets o WHERE o.source_column IN ('item_visibility', 'item_mrp')
UNION ALL
SELECT CAST(o.start + v.category_index AS INTEGER), o.source_column, v.value, true
FROM offsets o JOIN vocab v ON v.column_name = o.source_column
WHERE v.category_index < o.width
"""
