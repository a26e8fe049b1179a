"""Loading the retail tables and the labelled rows every model job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.history import CLEANING_VERSION, read_versions, write_versions
from shelfcast.plans.scoring import unit_fingerprint
from shelfcast.session import build_once, lasting_path
from shelfcast.sources.tables import read_table, table_files
from shelfcast.spec import RETAIL_SPEC

#: Columns that the stored labelled rows carry besides label and predictors.
SALE_COLUMNS = ("item_identifier", "period_start")


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sales_history")


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scoring_requests")


def history_version(spark: SparkSession, base_dir: str) -> str:
    """Names the present state of the sales history and of what is made of it: any
    file that comes, goes or changes its length or modification time gives another
    name, and so does a change to the feature specification or the cleaning rules."""
    files = table_files(spark, base_dir, "sales_history")
    return unit_fingerprint(base_dir, sorted(map(tuple, files.collect())), RETAIL_SPEC, SALE_COLUMNS, CLEANING_VERSION)


def stored_versions(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Labelled rows and quarantined versions.  They are computed once for each
    state of the sales history and kept in the shared folder for later jobs."""
    rows = history(spark, base_dir)
    path = build_once(spark, lasting_path(spark, "versions", history_version(spark, base_dir)),
                      lambda folder: write_versions(rows, folder, RETAIL_SPEC, SALE_COLUMNS))
    return read_versions(rows, path, RETAIL_SPEC, SALE_COLUMNS)


def labelled(spark: SparkSession, base_dir: str, extra=()) -> DataFrame:
    """Labelled rows: current versions with label and six predictors present."""
    rows = stored_versions(spark, base_dir)[0]
    return rows.select(*RETAIL_SPEC.keys, "label", *RETAIL_SPEC.predictors, *extra)


def small(df: DataFrame) -> DataFrame:
    """Materialise a small result (metrics, one row per model) on the driver,
    so it survives the release of the cached data it was computed from."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)
