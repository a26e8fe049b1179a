"""Audit jobs over sales history, scoring requests and the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sketches import approx_distinct, approx_quantiles, top_counts
from shelfcast.jobs.common import history, labelled, requests, table
from shelfcast.jobs.tables import LABELLED_ROWS_SQL
from shelfcast.plans import quality as Q
from shelfcast.spec import RETAIL_SPEC

PROFILED = ("item_weight", "item_visibility", "item_mrp", "outlet_establishment_year", "item_outlet_sales")


def input_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.null_audit({"sales_history": history(spark, base_dir),
                         "scoring_requests": requests(spark, base_dir)})


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.numeric_profile(history(spark, base_dir), PROFILED)


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.exact_duplicates(history(spark, base_dir))


def conflicting_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.conflicting_versions(history(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str, late_days: float = 28.0) -> DataFrame:
    return Q.late_arrivals(history(spark, base_dir), late_days)


def outlet_attribute_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.outlet_consistency(history(spark, base_dir), table(spark, base_dir, "outlets"))


def category_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.spelling_variants({"history_rows": history(spark, base_dir),
                                "request_rows": requests(spark, base_dir)})


def unseen_scoring_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.unseen_values(labelled(spark, base_dir), requests(spark, base_dir), RETAIL_SPEC.categorical)


def vocabulary_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.share_drift(labelled(spark, base_dir), requests(spark, base_dir), RETAIL_SPEC.categorical)


def reference_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    products = table(spark, base_dir, "products")
    outlets = table(spark, base_dir, "outlets")
    return Q.missing_references(
        {"sales_history": history(spark, base_dir), "scoring_requests": requests(spark, base_dir)},
        [("item_identifier", products, "item_identifier"), ("outlet_identifier", outlets, "outlet_identifier")],
    )


def label_summary_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.label_summary(labelled(spark, base_dir), ("outlet_type", "outlet_location_type"))


def approx_distinct_items_per_outlet(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct(history(spark, base_dir), ("outlet_identifier",), "item_identifier")


def approx_sales_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_quantiles(labelled(spark, base_dir), ("outlet_type",), "label")


def approx_top_items(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return top_counts(history(spark, base_dir), "item_identifier", k)


# What the exact audits return, in SQL over the raw tables (DuckDB dialect).

_HISTORY_COLUMNS = (
    ("record_id", "n"), ("item_identifier", "s"), ("outlet_identifier", "s"), ("period_start", "s"),
    ("item_weight", "d"), ("item_fat_content", "s"), ("item_visibility", "d"), ("item_type", "s"),
    ("item_mrp", "d"), ("outlet_establishment_year", "n"), ("outlet_size", "s"),
    ("outlet_location_type", "s"), ("outlet_type", "s"), ("item_outlet_sales", "d"), ("loaded_at", "s"),
)
_REQUEST_COLUMNS = (
    ("request_id", "n"), ("item_identifier", "s"), ("outlet_identifier", "s"), ("period_start", "s"),
    ("item_weight", "d"), ("item_fat_content", "s"), ("item_visibility", "d"), ("item_type", "s"),
    ("item_mrp", "d"), ("outlet_establishment_year", "n"), ("outlet_size", "s"),
    ("outlet_location_type", "s"), ("outlet_type", "s"), ("requested_at", "s"),
)


def _null_audit_part(table: str, columns) -> str:
    parts = []
    for c, kind in columns:
        missing = f"{c} IS NULL" + (f" OR isnan({c})" if kind == "d" else "")
        zero = f"count(*) FILTER (WHERE {c} = 0)" if kind in "nd" else "NULL::BIGINT"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                     f"count(*) FILTER (WHERE {missing}) AS null_rows, {zero} AS zero_rows FROM {table}")
    return " UNION ALL ".join(parts)


NULL_AUDIT_SQL = (_null_audit_part("sales_history", _HISTORY_COLUMNS) + " UNION ALL "
                  + _null_audit_part("scoring_requests", _REQUEST_COLUMNS))

EXACT_DUPLICATES_SQL = """
SELECT record_id, count(*) AS copies FROM sales_history GROUP BY ALL HAVING count(*) >= 2
""".replace("GROUP BY ALL", "GROUP BY " + ", ".join(c for c, _ in _HISTORY_COLUMNS))

CONFLICTING_VERSIONS_SQL = """
SELECT item_identifier, outlet_identifier, period_start,
       count(DISTINCT record_id) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       min(item_outlet_sales) AS min_sales, max(item_outlet_sales) AS max_sales,
       arg_max(record_id, (epoch_us(loaded_at), record_id)) AS current_record_id
FROM sales_history
GROUP BY item_identifier, outlet_identifier, period_start
HAVING count(DISTINCT record_id) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH v AS (
  SELECT DISTINCT period_start, record_id,
         (epoch_us(loaded_at) - epoch_us(CAST(period_start AS TIMESTAMP) + INTERVAL 7 DAY)) / 86400000000.0 AS delay
  FROM sales_history)
SELECT period_start, count(*) AS rows, count(*) FILTER (WHERE delay > 28.0) AS late_rows,
       max(delay) AS max_delay_days
FROM v GROUP BY period_start
"""

OUTLET_CONSISTENCY_SQL = """
SELECT s.outlet_identifier, count(*) AS rows,
       count(*) FILTER (WHERE o.outlet_identifier IS NULL
                        OR s.outlet_location_type IS DISTINCT FROM o.outlet_location_type) AS location_mismatches,
       count(*) FILTER (WHERE o.outlet_identifier IS NULL
                        OR s.outlet_type IS DISTINCT FROM o.outlet_type) AS type_mismatches,
       count(DISTINCT s.outlet_location_type) AS distinct_location_types,
       count(DISTINCT s.outlet_type) AS distinct_outlet_types,
       bool_or(o.outlet_identifier IS NOT NULL) AS in_master
FROM sales_history s LEFT JOIN outlets o ON s.outlet_identifier = o.outlet_identifier
GROUP BY s.outlet_identifier
"""

_CATEGORIES = RETAIL_SPEC.categorical

UNSEEN_VALUES_SQL = f"""
WITH labelled AS ({LABELLED_ROWS_SQL}),
known AS ({" UNION ".join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM labelled" for c in _CATEGORIES)}),
asked AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM scoring_requests" for c in _CATEGORIES)})
SELECT column_name, value, count(*) AS requests
FROM asked a
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.column_name = a.column_name AND k.value = a.value)
GROUP BY column_name, value
"""

SHARE_DRIFT_SQL = f"""
WITH labelled AS ({LABELLED_ROWS_SQL}),
a AS (SELECT column_name, value, count(*) AS n FROM ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM labelled" for c in _CATEGORIES)}) GROUP BY ALL),
b AS (SELECT column_name, value, count(*) AS n FROM ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM scoring_requests" for c in _CATEGORIES)}) GROUP BY ALL),
j AS (SELECT coalesce(a.column_name, b.column_name) AS column_name,
             CASE WHEN a.column_name IS NOT NULL THEN a.value ELSE b.value END AS value,
             coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
      FROM a FULL JOIN b ON a.column_name = b.column_name AND a.value IS NOT DISTINCT FROM b.value),
s AS (SELECT *, na / sum(na) OVER (PARTITION BY column_name) AS training_share,
                nb / sum(nb) OVER (PARTITION BY column_name) AS scoring_share FROM j)
SELECT column_name, value, training_share, scoring_share, scoring_share - training_share AS share_change FROM s
"""

MISSING_REFERENCES_SQL = """
SELECT 'sales_history' AS table_name, 'item_identifier' AS column_name, item_identifier AS value, count(*) AS rows
FROM sales_history WHERE item_identifier NOT IN (SELECT item_identifier FROM products) GROUP BY ALL
UNION ALL
SELECT 'sales_history', 'outlet_identifier', outlet_identifier, count(*)
FROM sales_history WHERE outlet_identifier NOT IN (SELECT outlet_identifier FROM outlets) GROUP BY ALL
UNION ALL
SELECT 'scoring_requests', 'item_identifier', item_identifier, count(*)
FROM scoring_requests WHERE item_identifier NOT IN (SELECT item_identifier FROM products) GROUP BY ALL
UNION ALL
SELECT 'scoring_requests', 'outlet_identifier', outlet_identifier, count(*)
FROM scoring_requests WHERE outlet_identifier NOT IN (SELECT outlet_identifier FROM outlets) GROUP BY ALL
"""

TOP_ITEMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY approx_rows DESC, item_identifier) AS INTEGER) AS rank,
       item_identifier, approx_rows
FROM (SELECT item_identifier, count(*) AS approx_rows FROM sales_history GROUP BY ALL
      ORDER BY approx_rows DESC, item_identifier LIMIT 20)
"""

LABEL_SUMMARY_SQL = f"""
SELECT outlet_type, outlet_location_type, count(*) AS rows, avg(label) AS mean_sales,
       stddev_pop(label) AS stddev_pop, min(label) AS min_sales, max(label) AS max_sales
FROM ({LABELLED_ROWS_SQL}) GROUP BY ALL
"""

NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) FILTER (WHERE {c} < 0) AS negative_rows, "
    f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
    f"avg({c}) AS mean_value, stddev_pop({c}) AS stddev_pop FROM sales_history"
    for c in PROFILED)
