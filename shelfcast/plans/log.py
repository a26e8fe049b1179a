"""A lasting log of model experiments.

Every run adds a folder of its own, written under a hidden name and renamed when
it is complete.  So a repeated run or one that dies leaves earlier ones as they
are, and readers see whole runs only.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.linear import ExactLinearRegression
from shelfcast.session import build_once

#: The logged settings of each learner, by the names of its own parameters.
TREE_SETTINGS = {"max_depth": "maxDepth", "max_bins": "maxBins", "min_rows_per_leaf": "minInstancesPerNode"}
FOREST_SETTINGS = {"num_trees": "numTrees"}
BOOSTING_SETTINGS = {"rounds": "maxIter", "learning_rate": "stepSize"}


def settings(estimator) -> tuple[dict[str, float], int | None]:
    """What an estimator is set to, defaults included, and its seed if it has one."""
    if isinstance(estimator, ExactLinearRegression):
        return {"reg_param": estimator.reg, "elastic_net_param": estimator.alpha}, None
    names = TREE_SETTINGS | FOREST_SETTINGS | BOOSTING_SETTINGS
    return {k: float(estimator.getOrDefault(v)) for k, v in names.items() if estimator.hasParam(v)}, estimator.getSeed()


def append_run(spark: SparkSession, log_dir: str, rows: DataFrame) -> str:
    """Add ``rows`` to the log as a new run, and return the run's name."""
    run = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    build_once(spark, f"{log_dir}/{run}", rows.withColumn("run", F.lit(run)).write.parquet)
    return run


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All complete runs, told apart by ``run``, whose names sort by time."""
    return spark.read.option("recursiveFileLookup", True).parquet(log_dir)
