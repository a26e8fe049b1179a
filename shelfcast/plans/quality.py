"""Data-quality audits of sales history and scoring requests.

Every audit is a single pass of hash aggregations whose partial results are
combined map-side; where a master table is consulted, the big side is
aggregated first and only its distinct values meet the master in a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_missing, is_numeric, rows_to_long
from shelfcast.functions.text import normal_form_udf
from shelfcast.operators.features import value_counts
from shelfcast.spec import SALES_KEY


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, null (or NaN) rows, and zero rows of numeric columns."""
    parts = []
    for tname, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        entries = []
        for i, c in enumerate(df.columns):
            aggs.append(F.sum(F.when(is_missing(df, c), 1).otherwise(0)).cast("bigint").alias(f"_n{i}"))
            if is_numeric(df, c):
                aggs.append(F.sum(F.when(F.col(c) == 0, 1).otherwise(0)).cast("bigint").alias(f"_z{i}"))
                zero = F.col(f"_z{i}")
            else:
                zero = F.lit(None).cast("bigint")
            entries.append((c, [("table_name", F.lit(tname)), ("rows", F.col("_rows")),
                                ("null_rows", F.col(f"_n{i}")), ("zero_rows", zero)]))
        one = df.agg(*aggs)
        parts.append(rows_to_long(one, entries).select(
            "table_name", F.col("_name").alias("column_name"), "rows", "null_rows", "zero_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: non-null count, negatives, min, max, mean and population stddev."""
    aggs, entries = [], []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_c{i}"), F.sum(F.when(x < 0, 1).otherwise(0)).cast("bigint").alias(f"_g{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}"), F.avg(x).alias(f"_m{i}"),
                 F.stddev_pop(x).alias(f"_s{i}")]
        entries.append((c, [("non_null", F.col(f"_c{i}")), ("negative_rows", F.col(f"_g{i}")),
                            ("min_value", F.col(f"_lo{i}")), ("max_value", F.col(f"_hi{i}")),
                            ("mean_value", F.col(f"_m{i}")), ("stddev_pop", F.col(f"_s{i}"))]))
    return rows_to_long(df.agg(*aggs), entries).select(
        F.col("_name").alias("column_name"), "non_null", "negative_rows", "min_value", "max_value",
        "mean_value", "stddev_pop")


def exact_duplicates(df: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Groups of two or more rows equal in every column (nulls equal): id and copies."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2).select(id_col, "copies"))


def conflicting_versions(history: DataFrame, key: Sequence[str] = SALES_KEY) -> DataFrame:
    """Keys with two or more distinct record ids, their load span, sales spread and current id."""
    return (
        history.groupBy(*key)
        .agg(
            F.countDistinct("record_id").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min("item_outlet_sales").alias("min_sales"),
            F.max("item_outlet_sales").alias("max_sales"),
            F.max(F.struct("loaded_at", "record_id")).alias("_cur"),
        )
        .where(F.col("versions") >= 2)
        .select(*key, "versions", "first_loaded_at", "last_loaded_at", "min_sales", "max_sales",
                F.col("_cur.record_id").alias("current_record_id"))
    )


MICROS_PER_DAY = 86_400_000_000


def late_arrivals(history: DataFrame, late_days: float = 28.0) -> DataFrame:
    """Per week: distinct rows, rows loaded more than ``late_days`` after the
    week ended (Monday + 7 days, 00:00 UTC), and the largest delay in days."""
    week_end = (F.unix_date("period_start") + F.lit(7)).cast("bigint") * F.lit(MICROS_PER_DAY)
    delay = (F.unix_micros("loaded_at") - week_end) / F.lit(float(MICROS_PER_DAY))
    versions = history.groupBy("period_start", "record_id").agg(F.max(delay).alias("delay"))
    return versions.groupBy("period_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("delay") > F.lit(float(late_days)), 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max("delay").alias("max_delay_days"),
    )


def outlet_consistency(history: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per outlet in the sales rows: mismatches of location tier and type with
    the outlet master, distinct values seen, and whether the master has it.

    Sales rows are first reduced to counts per (outlet, tier, type); only
    those few rows are joined with the master."""
    combos = history.groupBy("outlet_identifier", "outlet_location_type", "outlet_type").agg(
        F.count(F.lit(1)).alias("n"))
    master = outlets.select(
        "outlet_identifier",
        F.col("outlet_location_type").alias("m_loc"),
        F.col("outlet_type").alias("m_type"),
        F.lit(True).alias("m_present"),
    )
    j = combos.join(master, "outlet_identifier", "left")
    present = F.coalesce(F.col("m_present"), F.lit(False))
    loc_bad = ~present | ~F.col("outlet_location_type").eqNullSafe(F.col("m_loc"))
    type_bad = ~present | ~F.col("outlet_type").eqNullSafe(F.col("m_type"))
    return j.groupBy("outlet_identifier").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(loc_bad, F.col("n")).otherwise(0)).cast("bigint").alias("location_mismatches"),
        F.sum(F.when(type_bad, F.col("n")).otherwise(0)).cast("bigint").alias("type_mismatches"),
        F.countDistinct("outlet_location_type").alias("distinct_location_types"),
        F.countDistinct("outlet_type").alias("distinct_outlet_types"),
        F.max(present).alias("in_master"),
    )


def spelling_variants(columns: dict[str, DataFrame], column: str = "item_type") -> DataFrame:
    """Raw values whose normal form has two or more raw spellings across tables.

    ``columns`` maps a count-column name (e.g. ``history_rows``) to a table.
    Values are counted per table first; the normal form is computed on the
    distinct raw values only."""
    counts = None
    for count_name, df in columns.items():
        c = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(
            F.count(F.lit(1)).alias(count_name))
        counts = c if counts is None else counts.join(c, "raw_value", "full")
    names = list(columns)
    counts = counts.select("raw_value", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])
    normal = counts.withColumn("normal_value", normal_form_udf("raw_value"))
    w = Window.partitionBy("normal_value")
    return (normal.withColumn("_spellings", F.count(F.lit(1)).over(w))
            .where(F.col("_spellings") >= 2)
            .select("normal_value", "raw_value", *names))


def unseen_values(labelled: DataFrame, requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Request values (null included) per column that labelled rows never hold, with counts."""
    known = value_counts(labelled, columns).select("column_name", "value", F.lit(True).alias("_known"))
    asked = _counts_with_nulls(requests, columns, "requests")
    # An outer join and a null test, as in ``missing_references``: distinct values meet, not rows.
    same = (asked.column_name == known.column_name) & asked.value.eqNullSafe(known.value)
    return asked.join(known, same, "left").where(F.col("_known").isNull()).select(*[asked[c] for c in asked.columns])


def _counts_with_nulls(df: DataFrame, columns: Sequence[str], count_name: str) -> DataFrame:
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_name))


def share_drift(labelled: DataFrame, requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Share of each value (null included) among labelled rows and among requests."""
    a = _counts_with_nulls(labelled, columns, "_a")
    b = _counts_with_nulls(requests, columns, "_b")
    j = a.alias("a").join(
        b.alias("b"),
        (F.col("a.column_name") == F.col("b.column_name")) & F.col("a.value").eqNullSafe(F.col("b.value")),
        "full",
    ).select(
        F.coalesce("a.column_name", "b.column_name").alias("column_name"),
        F.when(F.col("a.column_name").isNotNull(), F.col("a.value")).otherwise(F.col("b.value")).alias("value"),
        F.coalesce("_a", F.lit(0)).alias("_a"),
        F.coalesce("_b", F.lit(0)).alias("_b"),
    )
    w = Window.partitionBy("column_name")
    ta = F.sum("_a").over(w)
    tb = F.sum("_b").over(w)
    out = j.select(
        "column_name", "value",
        F.when(ta > 0, F.col("_a") / ta).otherwise(F.lit(0.0)).alias("training_share"),
        F.when(tb > 0, F.col("_b") / tb).otherwise(F.lit(0.0)).alias("scoring_share"),
    )
    return out.withColumn("share_change", F.col("scoring_share") - F.col("training_share"))


def missing_references(tables: dict[str, DataFrame], checks: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Identifier values that a master table lacks: ``(table_name, column_name, value, rows)``.

    ``checks`` holds ``(column, master, master_column)``; master identifiers
    are unique.  Each table's values are counted first, so only distinct
    identifiers meet the master."""
    parts = []
    for tname, df in tables.items():
        for column, master, mcol in checks:
            if column not in df.columns:
                continue
            counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            ids = master.select(F.col(mcol).alias("value"), F.lit(True).alias("_known"))
            # An outer join and a null test, not an anti-join: the optimizer
            # would push an anti-join below the aggregation, making every
            # row, not every distinct value, meet the master table.
            missing = counts.join(ids, "value", "left").where(F.col("_known").isNull())
            parts.append(missing.select(F.lit(tname).alias("table_name"), F.lit(column).alias("column_name"),
                                        "value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_summary(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    return labelled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("label").alias("mean_sales"),
        F.stddev_pop("label").alias("stddev_pop"),
        F.min("label").alias("min_sales"),
        F.max("label").alias("max_sales"),
    )
