"""Projections that shape a table for training, scoring and model input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.spec import FeatureSpec


def select_training(df: DataFrame, spec: FeatureSpec, keys: Sequence[str] = ()) -> DataFrame:
    """Keep ``keys``, the target renamed to ``label``, and the predictors."""
    return df.select(*keys, F.col(spec.label).alias("label"), *spec.predictors)


def select_scoring(df: DataFrame, spec: FeatureSpec, keys: Sequence[str] = ()) -> DataFrame:
    """Keep ``keys`` and the predictors; no label."""
    return df.select(*keys, *spec.predictors)


def model_input(df: DataFrame, keys: Sequence[str] = (), features: str = "features") -> DataFrame:
    """Drop raw and intermediate columns: keys, ``label`` and the feature vector."""
    return df.select(*keys, "label", features)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    With an order Spark plans a top-k (``TakeOrderedAndProject``): each task
    keeps its best ``n`` rows and only those reach the final merge."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
