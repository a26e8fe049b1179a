"""R² and error summaries as DataFrame aggregations.

R² is ``1 - SSE / SST`` with SST taken about the mean of the evaluated rows,
computed in one pass as ``SSE / (n * var_pop(y))``.  It is null for empty
input or a constant label, and a null label or prediction fails the job.
Several prediction columns are scored in the same single aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _checked(label: str, prediction: str) -> Column:
    bad = F.col(label).isNull() | F.col(prediction).isNull()
    return F.when(
        bad, F.raise_error(F.lit(f"null {label} or {prediction} in R² input")).cast("double")
    ).otherwise(F.pow(F.col(label) - F.col(prediction), 2))


def _r2(sse: Column, n: Column, var: Column) -> Column:
    return F.when((n > 0) & (var > 0), F.lit(1.0) - sse / (n * var))


def r2(df: DataFrame, label: str = "label", prediction: str = "prediction",
       by: Sequence[str] = (), rows_name: str = "holdout_rows") -> DataFrame:
    """One row (or one per ``by`` group): row count and R²."""
    agg = (df.groupBy(*by) if by else df).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.sum(_checked(label, prediction)).alias("_sse"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    return agg.select(
        *by, rows_name, _r2(F.col("_sse"), F.col(rows_name), F.col("_var")).alias("r2")
    )


def r2_many(df: DataFrame, predictions: Mapping[str, str], label: str = "label",
            name_col: str = "model", by: Sequence[str] = (), rows_name: str | None = None) -> DataFrame:
    """R² of several prediction columns in one aggregation: ``(by.., name, r2)``
    rows, with the row count as ``rows_name`` when given."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.var_pop(F.col(label)).alias("_var")]
    for i, col in enumerate(predictions.values()):
        aggs.append(F.sum(_checked(label, col)).alias(f"_sse{i}"))
    one = (df.groupBy(*by) if by else df).agg(*aggs)
    pairs = [
        F.struct(F.lit(name).alias(name_col), _r2(F.col(f"_sse{i}"), F.col("_n"), F.col("_var")).alias("r2"))
        for i, name in enumerate(predictions)
    ]
    rows = [F.col("_n").alias(rows_name)] if rows_name else []
    return one.select(*by, *rows, F.explode(F.array(*pairs)).alias("_m")).select(
        *by, f"_m.{name_col}", *([rows_name] if rows_name else []), "_m.r2")


def residual_summary(df: DataFrame, by: Sequence[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per group: row count, mean residual and root mean squared residual."""
    res = F.col(label) - F.col(prediction)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(res).alias("mean_residual"),
        F.sqrt(F.avg(_checked(label, prediction))).alias("rmse"),
    )


def rank_by(df: DataFrame, score: str, tie: str, rank_col: str = "rank") -> DataFrame:
    """Dense 1..n rank, highest ``score`` first, ties by ``tie`` ascending.

    Only for small result tables (one row per model or grid point): the
    window has no partition key and runs in one task."""
    from pyspark.sql import Window

    w = Window.orderBy(F.desc_nulls_last(score), F.asc(tie))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))
