"""How far forecasts may be off: margins from errors on rows that a model has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Accuracy of the approximate ranks that narrow the search for an exact one.
ACCURACY = 10_000


def error_margins(errors: DataFrame, by: str, error: str = "error", tenths: int = 9) -> DataFrame:
    """For each value of ``by`` the smallest ``margin`` that a new error meets
    ``tenths`` times in ten: of n errors, the one of rank ⌈tenths · (n + 1) / 10⌉.
    It is null where there are too few errors to tell.

    Approximate quantiles first bracket that rank.  Only errors inside the bracket
    are sorted, some thousandth of them all, so no group has to fit into one task."""
    n, slack = F.col("n"), 3 / ACCURACY
    rank = F.ceil(F.lit(tenths) * (n + 1) / 10).cast("long")
    found = errors.groupBy(by).agg(
        F.count(error).alias("n"), F.min(error).alias("least"), F.max(error).alias("most"),
        *(F.percentile_approx(error, F.lit(p), ACCURACY).alias(name)
          for name, p in (("low", tenths / 10 - slack), ("high", min(1.0, tenths / 10 + slack)))))
    few = n < ACCURACY
    found = found.select(
        F.col(by).alias("_by"), "n", rank.alias("rank"), F.when(few, F.col("least")).otherwise(F.col("low")).alias("low"),
        F.when(few, F.col("most")).otherwise(F.col("high")).alias("high"))
    rows = errors.join(found, F.col(by).eqNullSafe(F.col("_by")))
    below = rows.groupBy("_by").agg(F.count_if(F.col(error) < F.col("low")).alias("below"))
    inside = rows.where(F.col(error).between(F.col("low"), F.col("high")))
    place = F.row_number().over(Window.partitionBy("_by").orderBy(error))
    placed = inside.select("_by", "rank", F.col(error).alias("margin"), place.alias("place"))
    placed = placed.join(below.withColumnRenamed("_by", "_of"), F.col("_by").eqNullSafe(F.col("_of")))
    exact = placed.where(F.col("place") + F.col("below") == F.col("rank")).select(F.col("_by").alias("_of"), "margin")
    return found.join(exact, F.col("_by").eqNullSafe(F.col("_of")), "left").select(F.col("_by").alias(by), "n", "margin")
