"""Table builds: training table, scoring table, current-version merge, projections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.common import history, labelled, requests
from shelfcast.operators.features import fit_vocabulary
from shelfcast.operators.projection import preview, select_scoring, select_training
from shelfcast.plans.history import read_versions, snapshot_as_of, write_versions
from shelfcast.plans.merge import latest_version, merge_into_current, version_summary
from shelfcast.plans.scoring import scorable_split
from shelfcast.session import new_folder, shared_path
from shelfcast.sources.sinks import write_table
from shelfcast.spec import RETAIL_SPEC


def training_table_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table (current, complete versions) and the quarantine
    of current versions with a missing value, naming the first such column.

    Both are partitions of one table, ``null_column`` telling them apart.  By
    default it is the table that every model job reads, left as it is while the
    sales history does not change; ``out_dir`` asks for one in a new folder."""
    if out_dir is None:
        return labelled(spark, base_dir)
    rows = history(spark, base_dir)
    write_versions(rows, new_folder(spark, out_dir))
    return read_versions(rows, out_dir)[0]


def scoring_table_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write scorable requests (six predictors, all known to the training
    vocabulary) and the quarantine with ``null_predictor`` or ``unseen_category``."""
    out_dir = out_dir or shared_path(spark, "scoring_table", unique=True)
    vocab = fit_vocabulary(labelled(spark, base_dir), RETAIL_SPEC.categorical)
    good, bad = scorable_split(requests(spark, base_dir), vocab, RETAIL_SPEC)
    write_table(bad, f"{out_dir}/quarantine")
    return write_table(good, f"{out_dir}/scorable")


def sales_history_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all of sales history into a persistent current table; merging the
    same rows again leaves it unchanged."""
    table_dir = table_dir or shared_path(spark, "current_sales", unique=True)
    return merge_into_current(spark, history(spark, base_dir), table_dir)


def published_history_versions(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the sales history quarter by quarter, in the order of its arrival (UTC), each
    time publishing the current table as a new version, and compare the versions."""
    table_dir = table_dir or shared_path(spark, "published_sales", unique=True)
    rows = history(spark, base_dir)
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(loaded_at) / 86400000000D) as int))")
    quarter = F.trunc(day, "quarter")
    loads = []
    for (start,) in rows.select(quarter.alias("start")).distinct().orderBy("start").collect():
        begin, end = (F.lit(f"{d}T00:00:00Z").cast("timestamp") for d in (start, (start + dt.timedelta(days=92)).replace(day=1)))
        merge_into_current(spark, rows.where((F.col("loaded_at") >= begin) & (F.col("loaded_at") < end)), table_dir)
        loads.append((latest_version(spark, table_dir), start))
    loads = spark.createDataFrame(loads, "version int, quarter_start date")
    found = loads.join(version_summary(spark, table_dir), "version")
    return found.select("version", "quarter_start", "keys", "changed_keys", F.col("total").alias("total_sales"))


def training_snapshot_as_of(spark: SparkSession, base_dir: str,
                            as_of: str = "2024-07-01 00:00:00") -> DataFrame:
    """The training table as it stood at load time ``as_of`` (UTC)."""
    return snapshot_as_of(history(spark, base_dir), as_of, RETAIL_SPEC)


def training_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every history row, label renamed, six predictors; nothing validated."""
    return select_training(history(spark, base_dir), RETAIL_SPEC)


def scoring_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_scoring(requests(spark, base_dir), RETAIL_SPEC, keys=("request_id",))


def row_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` labelled rows with the smallest record id."""
    return preview(labelled(spark, base_dir), n, order_by=("record_id",))


# What the table builds return, stated in SQL over the raw tables (DuckDB
# dialect); tests compare the jobs with these statements.

CURRENT_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY item_identifier, outlet_identifier, period_start
    ORDER BY loaded_at DESC, record_id DESC) AS rn
  FROM sales_history) WHERE rn = 1
"""

LABELLED_ROWS_SQL = f"""
SELECT record_id, item_outlet_sales AS label, item_visibility, item_type, item_mrp,
       outlet_identifier, outlet_location_type, outlet_type
FROM ({CURRENT_VERSIONS_SQL})
WHERE item_outlet_sales IS NOT NULL AND item_visibility IS NOT NULL AND item_type IS NOT NULL
  AND item_mrp IS NOT NULL AND outlet_identifier IS NOT NULL
  AND outlet_location_type IS NOT NULL AND outlet_type IS NOT NULL
"""

SNAPSHOT_AS_OF_SQL = LABELLED_ROWS_SQL.replace(
    "FROM sales_history)", "FROM sales_history WHERE loaded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')")

CURRENT_TABLE_SQL = f"""
SELECT c.*, v.version_count
FROM ({CURRENT_VERSIONS_SQL}) c
JOIN (SELECT item_identifier, outlet_identifier, period_start,
             count(DISTINCT record_id) AS version_count
      FROM sales_history GROUP BY ALL) v
USING (item_identifier, outlet_identifier, period_start)
"""

PUBLISHED_VERSIONS_SQL = """
WITH loads AS (
  SELECT quarter_start, row_number() OVER (ORDER BY quarter_start) AS version
  FROM (SELECT DISTINCT date_trunc('quarter', loaded_at AT TIME ZONE 'UTC')::DATE AS quarter_start FROM sales_history)),
states AS (
  SELECT version, quarter_start, item_identifier, outlet_identifier, period_start, record_id, item_outlet_sales
  FROM loads JOIN sales_history ON loaded_at AT TIME ZONE 'UTC' < quarter_start + INTERVAL 3 MONTH
  QUALIFY row_number() OVER (PARTITION BY version, item_identifier, outlet_identifier, period_start
                             ORDER BY loaded_at DESC, record_id DESC) = 1)
SELECT s.version::INT AS version, s.quarter_start, count(*) AS keys,
       count(*) FILTER (b.record_id IS DISTINCT FROM s.record_id) AS changed_keys,
       sum(s.item_outlet_sales) AS total_sales
FROM states s LEFT JOIN states b
  ON b.version = s.version - 1 AND b.item_identifier = s.item_identifier
 AND b.outlet_identifier = s.outlet_identifier AND b.period_start = s.period_start
GROUP BY ALL
"""

TRAINING_PROJECTION_SQL = """
SELECT item_outlet_sales AS label, item_visibility, item_type, item_mrp, outlet_identifier,
       outlet_location_type, outlet_type
FROM sales_history
"""

SCORING_PROJECTION_SQL = """
SELECT request_id, item_visibility, item_type, item_mrp, outlet_identifier,
       outlet_location_type, outlet_type
FROM scoring_requests
"""

ROW_PREVIEW_SQL = f"SELECT * FROM ({LABELLED_ROWS_SQL}) ORDER BY record_id LIMIT 20"

SCORABLE_REQUESTS_SQL = f"""
WITH labelled AS ({LABELLED_ROWS_SQL})
SELECT request_id, item_visibility, item_type, item_mrp, outlet_identifier,
       outlet_location_type, outlet_type
FROM scoring_requests
WHERE item_visibility IS NOT NULL AND item_mrp IS NOT NULL
  AND item_type IN (SELECT item_type FROM labelled)
  AND outlet_identifier IN (SELECT outlet_identifier FROM labelled)
  AND outlet_location_type IN (SELECT outlet_location_type FROM labelled)
  AND outlet_type IN (SELECT outlet_type FROM labelled)
"""
