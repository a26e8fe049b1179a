"""Bounded-error summaries: distinct counts, quantiles and heavy hitters.

HyperLogLog++ and the Greenwald-Khanna quantile sketch are Spark built-ins
that merge partial sketches map-side; their accuracy is set from the error
the caller can accept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, by: Sequence[str], column: str, rsd: float = 0.01,
                    name: str = "approx_items") -> DataFrame:
    """Row count and HyperLogLog++ estimate of distinct non-null ``column`` per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, rsd).alias(name),
    )


def approx_quantiles(df: DataFrame, by: Sequence[str], column: str,
                     probs: Sequence[float] = (0.1, 0.5, 0.9), rank_error: float = 0.001) -> DataFrame:
    """Row count and quantiles per group, each within ``rank_error * n`` ranks
    and each an actual value of the group."""
    accuracy = int(round(1.0 / rank_error))
    q = F.percentile_approx(column, list(probs), accuracy)
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select(*by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_counts(df: DataFrame, column: str, k: int = 20, count_name: str = "approx_rows") -> DataFrame:
    """The ``k`` most frequent values with their counts, rank 1..k, ties by value.

    Counts are exact (a hash aggregation combined map-side), which is within
    any stated error; the top-k step keeps ``k`` rows per task."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(column)).limit(k)
    w = Window.orderBy(F.desc(count_name), F.asc(column))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), column, count_name)
