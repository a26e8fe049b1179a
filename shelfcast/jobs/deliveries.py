"""Jobs over delivered CSV files: ingest, quarantine, type inference, and the
original experiment and final job run straight from the deliveries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.common import small, table
from shelfcast.operators.features import fit_vocabulary
from shelfcast.plans import experiments as X
from shelfcast.plans.history import read_versions, write_versions
from shelfcast.plans.scoring import fit_unit, scorable_split, score
from shelfcast.session import new_folder, shared_path
from shelfcast.sources.deliveries import classify_lines, infer_file_types, parse_deliveries, type_drift
from shelfcast.sources.sinks import read_predictions, write_predictions, write_table
from shelfcast.sources.tables import read_csv_columns
from shelfcast.spec import FeatureSpec, RETAIL_SPEC

# Delivered lines are keyed by file and line; the split hashes both.
LINE_SPEC = FeatureSpec(
    label=RETAIL_SPEC.label,
    predictors=RETAIL_SPEC.predictors,
    categorical=RETAIL_SPEC.categorical,
    keys=("file_name", "line_number"),
)

# Rows of plain CSV files have no key but their values.
FILE_SPEC = RETAIL_SPEC.with_keys("label", *RETAIL_SPEC.predictors)


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "csv_deliveries")


def csv_delivery_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered lines; write parsed rows and the quarantine as tables."""
    out_dir = out_dir or shared_path(spark, "delivery_ingest", unique=True)
    lines = deliveries(spark, base_dir)
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = parse_deliveries(lines, classified)
        write_table(bad, f"{out_dir}/quarantine")
        return write_table(good, f"{out_dir}/rows")
    finally:
        classified.unpersist()


def malformed_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_deliveries(deliveries(spark, base_dir))[1]


def csv_schema_inference(spark: SparkSession, base_dir: str) -> DataFrame:
    return infer_file_types(deliveries(spark, base_dir))


def csv_type_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return type_drift(infer_file_types(deliveries(spark, base_dir)))


def _complete(rows: DataFrame, with_label: bool) -> DataFrame:
    need = [*RETAIL_SPEC.predictors, *(["item_outlet_sales"] if with_label else [])]
    cond = F.lit(True)
    for c in need:
        cond = cond & F.col(c).isNotNull()
    return rows.where(cond)


def training_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = parse_deliveries(deliveries(spark, base_dir))
    rows = _complete(good.where(F.col("kind") == "train"), with_label=True)
    return rows.select("file_name", "line_number", F.col("item_outlet_sales").alias("label"),
                       *RETAIL_SPEC.predictors)


def csv_linear_models_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least squares, ridge and lasso from delivered training lines, split by a
    hash of file name and line number; holdout R² per model."""
    return _linear_models(training_lines(spark, base_dir), LINE_SPEC)


def _linear_models(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    parsed = write_table(rows, shared_path(rows.sparkSession, "csv_training_rows", unique=True))
    with X.prepared(parsed, spec, seeded=False) as p:
        fitted = X.fit_candidates(p.train, X.LINEAR_MODELS, layout=p.layout)
        return small(X.holdout_scores(p, fitted)).withColumn("model", X.learner_name("model"))


def csv_file_rows(spark: SparkSession, path: str, with_label: bool) -> DataFrame:
    """Predictors, and ``label`` if asked for, of CSV files with a header line.
    A number that cannot be read is null."""
    types = {c: "double" if c in RETAIL_SPEC.numeric else "string" for c in RETAIL_SPEC.predictors}
    if not with_label:
        return read_csv_columns(spark, path, types)
    return read_csv_columns(spark, path, {RETAIL_SPEC.label: "double"} | types).withColumnRenamed(RETAIL_SPEC.label, "label")


def linear_models_from_files(spark: SparkSession, train_path: str) -> DataFrame:
    """Holdout R² of least squares, ridge and lasso on the complete rows of CSV
    files with a header.  Equal rows fall on the same side of the split."""
    return _linear_models(csv_file_rows(spark, train_path, True).dropna(), FILE_SPEC)


def forest_from_files(spark: SparkSession, train_path: str, score_path: str, out_dir: str) -> DataFrame:
    """Fit the 5-tree forest on the complete rows of CSV files and score others,
    all with a header.  Predictions are written as headerless CSV and rows that
    cannot be scored to a quarantine, both in the new folder ``out_dir``."""
    new_folder(spark, out_dir)
    train = write_table(csv_file_rows(spark, train_path, True).dropna(), f"{out_dir}/training_rows")
    vocab = fit_vocabulary(train, RETAIL_SPEC.categorical)
    unit = fit_unit(train, FILE_SPEC, vocab=vocab)
    scorable, unscorable = scorable_split(csv_file_rows(spark, score_path, False), vocab, RETAIL_SPEC, keys=())
    write_table(unscorable, f"{out_dir}/unscorable")
    write_predictions(score(unit, scorable, keep=RETAIL_SPEC.predictors), f"{out_dir}/predictions",
                      keys=RETAIL_SPEC.predictors)
    types = ", ".join(f"{c} {'double' if c in RETAIL_SPEC.numeric else 'string'}" for c in RETAIL_SPEC.predictors)
    return read_predictions(spark, f"{out_dir}/predictions", f"{types}, prediction double")


def forecast_from_files(spark: SparkSession, history_path: str, requests_path: str, out_dir: str) -> DataFrame:
    """From two paths to forecasts: sales history and scoring requests as CSV files with
    a header, read by column name.

    The history is cleaned as the tables are: the latest version of every sale
    counts, and incomplete ones don't.  The 5-tree forest is fitted on the rest.
    The new folder ``out_dir`` takes the ``versions``, the ``quarantine`` of requests that
    can't be scored, and ``predictions``: headerless CSV of request, predictors
    and prediction, which are returned as read back."""
    new_folder(spark, out_dir)
    types = {c: "double" if c in RETAIL_SPEC.numeric else "string" for c in RETAIL_SPEC.predictors}
    keys = {"record_id": "bigint", "item_identifier": "string", "period_start": "date", "loaded_at": "timestamp"}
    history = read_csv_columns(spark, history_path, keys | types | {RETAIL_SPEC.label: "double"})
    write_versions(history, f"{out_dir}/versions")
    train = read_versions(history, f"{out_dir}/versions")[0]
    vocab = fit_vocabulary(train, RETAIL_SPEC.categorical)
    unit = fit_unit(train, RETAIL_SPEC, vocab=vocab)
    scorable, unscorable = scorable_split(read_csv_columns(spark, requests_path, {"request_id": "bigint"} | types), vocab, RETAIL_SPEC)
    write_table(unscorable, f"{out_dir}/quarantine")
    columns = ("request_id", *RETAIL_SPEC.predictors)
    write_predictions(score(unit, scorable, keep=columns), f"{out_dir}/predictions", keys=columns)
    schema = ", ".join(f"{c} {t}" for c, t in ({"request_id": "bigint"} | types | {"prediction": "double"}).items())
    return read_predictions(spark, f"{out_dir}/predictions", schema)


def csv_forest_train_and_score(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The final job from CSV to CSV: a 5-tree forest on delivered training
    lines scores delivered scoring lines.  Parsed rows, malformed lines
    (``quarantine``), unscorable lines and headerless predictions go into a new
    folder."""
    out_dir = new_folder(spark, out_dir or shared_path(spark, "csv_forest", unique=True))
    good = csv_delivery_ingest(spark, base_dir, out_dir)
    train = _complete(good.where(F.col("kind") == "train"), with_label=True).select(
        "file_name", "line_number", F.col("item_outlet_sales").alias("label"), *RETAIL_SPEC.predictors)
    vocab = fit_vocabulary(train, RETAIL_SPEC.categorical)
    unit = fit_unit(train, LINE_SPEC, vocab=vocab)
    keys = ("file_name", "line_number")
    scorable, unscorable = scorable_split(good.where(F.col("kind") == "score"), vocab, RETAIL_SPEC, keys=keys)
    write_table(unscorable, f"{out_dir}/unscorable")
    scored = score(unit, scorable, keep=keys)
    write_predictions(scored, f"{out_dir}/predictions", keys=keys)
    return read_predictions(spark, f"{out_dir}/predictions",
                            "file_name string, line_number bigint, prediction double")


# What the delivery parse returns, in SQL over the raw lines (DuckDB dialect):
# good lines typed, and quarantined lines with the first failing reason.

_DELIVERY_CLASSIFIED_SQL = r"""
WITH lines AS (
  SELECT file_name, line_number, line,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM csv_deliveries),
headers AS (
  SELECT file_name, text AS header_text, string_split(text, ',') AS header
  FROM lines WHERE line_number = 1),
data AS (
  SELECT l.file_name, l.line_number, l.line, l.text, h.header_text, h.header,
         (length(l.text) - length(replace(l.text, '"', ''))) % 2 = 1 AS open_quote
  FROM lines l JOIN headers h USING (file_name)
  WHERE l.line_number > 1 AND trim(l.text) <> '' AND l.text <> h.header_text),
tok AS (
  SELECT *, CASE WHEN NOT open_quote THEN list_transform(
           regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"')
                            THEN replace(regexp_extract(f, '^"(.*)"$', 1), '""', '"') ELSE f END, ''))
         END AS fields
  FROM data),
named AS (
  SELECT *,
    CASE WHEN list_position(header, 'Item_Identifier') > 0 THEN fields[list_position(header, 'Item_Identifier')] END AS f_item,
    CASE WHEN list_position(header, 'Item_Visibility') > 0 THEN fields[list_position(header, 'Item_Visibility')] END AS f_vis,
    CASE WHEN list_position(header, 'Item_Type') > 0 THEN fields[list_position(header, 'Item_Type')] END AS f_type,
    CASE WHEN list_position(header, 'Item_MRP') > 0 THEN fields[list_position(header, 'Item_MRP')] END AS f_mrp,
    CASE WHEN list_position(header, 'Outlet_Identifier') > 0 THEN fields[list_position(header, 'Outlet_Identifier')] END AS f_outlet,
    CASE WHEN list_position(header, 'Outlet_Location_Type') > 0 THEN fields[list_position(header, 'Outlet_Location_Type')] END AS f_loc,
    CASE WHEN list_position(header, 'Outlet_Type') > 0 THEN fields[list_position(header, 'Outlet_Type')] END AS f_otype,
    CASE WHEN list_position(header, 'Item_Outlet_Sales') > 0 THEN fields[list_position(header, 'Item_Outlet_Sales')] END AS f_sales
  FROM tok),
classified AS (
  SELECT *,
    CASE WHEN open_quote THEN 'open_quote'
         WHEN len(fields) <> len(header) THEN 'field_count'
         WHEN (f_vis IS NOT NULL AND NOT regexp_full_match(trim(f_vis), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))
           OR (f_mrp IS NOT NULL AND NOT regexp_full_match(trim(f_mrp), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))
           OR (f_sales IS NOT NULL AND NOT regexp_full_match(trim(f_sales), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?'))
           THEN 'bad_number' END AS reason
  FROM named)
"""

DELIVERED_ROWS_SQL = _DELIVERY_CLASSIFIED_SQL + r"""
SELECT file_name, line_number,
       CASE WHEN ends_with(header_text, 'Item_Outlet_Sales') THEN 'train' ELSE 'score' END AS kind,
       f_item AS item_identifier, CAST(trim(f_vis) AS DOUBLE) AS item_visibility, f_type AS item_type,
       CAST(trim(f_mrp) AS DOUBLE) AS item_mrp, f_outlet AS outlet_identifier,
       f_loc AS outlet_location_type, f_otype AS outlet_type, CAST(trim(f_sales) AS DOUBLE) AS item_outlet_sales
FROM classified WHERE reason IS NULL
"""

MALFORMED_LINES_SQL = _DELIVERY_CLASSIFIED_SQL + r"""
SELECT file_name, line_number, reason, line FROM classified WHERE reason IS NOT NULL
"""

FILE_TYPES_SQL = _DELIVERY_CLASSIFIED_SQL + r"""
, cols AS (
  SELECT file_name, generate_subscripts(header, 1) AS column_position, unnest(header) AS column_name
  FROM headers),
vals AS (
  SELECT file_name, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS v
  FROM classified WHERE reason IS NULL),
stats AS (
  SELECT file_name, column_position,
         count(*) FILTER (WHERE v IS NOT NULL AND trim(v) <> '') AS non_null_count,
         count(*) FILTER (WHERE v IS NOT NULL AND trim(v) <> ''
                          AND NOT (regexp_full_match(trim(v), '[+-]?[0-9]+')
                                   AND TRY_CAST(trim(v) AS INTEGER) IS NOT NULL)) AS not_int,
         count(*) FILTER (WHERE v IS NOT NULL AND trim(v) <> ''
                          AND NOT regexp_full_match(trim(v), '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')) AS not_num
  FROM vals GROUP BY ALL)
SELECT c.file_name, CAST(c.column_position AS INTEGER) AS column_position, c.column_name,
       CASE WHEN coalesce(s.non_null_count, 0) = 0 THEN 'string'
            WHEN s.not_int = 0 THEN 'int'
            WHEN s.not_num = 0 THEN 'double' ELSE 'string' END AS inferred_type,
       coalesce(s.non_null_count, 0) AS non_null_count
FROM cols c LEFT JOIN stats s USING (file_name, column_position)
"""

TYPE_DRIFT_SQL = f"""
SELECT column_name, count(DISTINCT file_name) AS files,
       list_sort(list_distinct(list(inferred_type))) AS inferred_types,
       count(DISTINCT inferred_type) > 1 AS drifted
FROM ({FILE_TYPES_SQL}) GROUP BY column_name
"""
