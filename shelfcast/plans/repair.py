"""Repairing attributes of sales rows and requests from the master tables.

Sales rows and requests carry copies of their item's and outlet's attributes,
some misspelled, outdated or missing.  The masters hold the right ones.  Both
sides of training and scoring go through the same step before nulls and
vocabularies are checked, so fewer rows are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _master(table: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """The master's columns under their new names, one row per key."""
    values = F.struct(*(F.col(old).alias(new) for old, new in columns.items()))
    return table.groupBy(key).agg(F.min(values).alias("_m")).select(key, "_m.*", F.lit(True).alias(f"_{key}"))


def repair_attributes(rows: DataFrame, products: DataFrame, outlets: DataFrame) -> DataFrame:
    """``rows`` with the product's item type, its price where there is none, and the
    outlet's location and type.  An identifier that its master lacks changes
    nothing."""
    products = _master(products, "item_identifier", {"item_type": "_type", "item_mrp": "_price"})
    outlets = _master(outlets, "outlet_identifier", {"outlet_location_type": "_place", "outlet_type": "_kind"})
    joined = rows.join(products, "item_identifier", "left").join(outlets, "outlet_identifier", "left")
    repaired = {
        "item_type": F.when(F.col("_item_identifier"), F.col("_type")).otherwise(F.col("item_type")),
        "item_mrp": F.coalesce("item_mrp", "_price"),
        "outlet_location_type": F.when(F.col("_outlet_identifier"), F.col("_place")).otherwise(F.col("outlet_location_type")),
        "outlet_type": F.when(F.col("_outlet_identifier"), F.col("_kind")).otherwise(F.col("outlet_type")),
    }
    return joined.select(*(repaired[c].alias(c) if c in repaired else F.col(c) for c in rows.columns))
