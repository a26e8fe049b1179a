"""Models with a weight for every item, and ranges around forecasts."""

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from shelfcast.jobs.models import least_squares_fit
from shelfcast.operators.linear import  SlotLayout
from shelfcast.operators.wide_linear import fit_wide, value_sums
from shelfcast.plans.ranges import error_margins
from shelfcast.spec import RETAIL_SPEC
from tests.conftest import data_dir

BASE = data_dir("sf0.001")


def test_fifty_thousand_values(spark, scratch):
    """Without noise, least squares finds the weights that made the labels."""
    own = (F.col("id") % 50_000).cast("int")
    rows = spark.range(200_000).select(
        own.cast("string").alias("item"), F.rand(3).alias("price")).withColumn(
        "label", 5 + 2 * F.col("price") + F.col("item").cast("int") % 7)
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    value_sums(VectorAssembler(inputCols=["price"], outputCol="features").transform(rows), "item").write.parquet(f"{scratch}/sums")
    fits, weights = fit_wide(rows, spark.read.parquet(f"{scratch}/sums"), "item", SlotLayout(((0, "price", None),)),
                             {"line": (0.0, 0.0), "lasso": (0.001, 1.0)})
    scored = rows.join(weights, "item").withColumn("found", fits["line"].column_expr() + F.col("line"))
    assert weights.count() == 50_000
    assert scored.agg(F.max(F.abs(F.col("found") - F.col("label")))).first()[0] < 1e-6


def test_margins_are_exact_ranks(spark):
    rng = np.random.default_rng(4)
    groups = {"few": rng.random(8), "ten": rng.random(10), "many": rng.random(30_000), "ties": np.ones(25_000), None: rng.random(40)}
    rows = spark.createDataFrame([(k, float(e)) for k, v in groups.items() for e in v], "kind string, error double")
    got = {r.kind: r.margin for r in error_margins(rows, "kind").collect()}
    ranks = {k: math.ceil(9 * (len(v) + 1) / 10) for k, v in groups.items()}
    assert got == {k: sorted(v)[ranks[k] - 1] if ranks[k] <= len(v) else None for k, v in groups.items()}
