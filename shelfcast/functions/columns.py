"""Small column helpers shared by audits and parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, DoubleType, FloatType


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for floating-point columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, NumericType)


def rows_to_long(one_row: DataFrame, entries: list[tuple[str, list[tuple[str, Column]]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per entry: each entry is a name and
    a list of ``(field, expression)`` pairs over the aggregate's columns."""
    structs = [
        F.struct(F.lit(name).alias("_name"), *[expr.alias(field) for field, expr in fields])
        for name, fields in entries
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("_e")).select("_e.*")
