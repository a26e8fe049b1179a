"""The six regressors.

Linear models (least squares, ridge, lasso) are solved exactly from
distributed second moments (``shelfcast.operators.linear``): one pass of
MLlib statistics on the executors, a solve as wide as the feature vector on
the driver.  ``mllib_linear_estimator`` keeps MLlib's own ``LinearRegression``
with the same objective; on a singular design (the outlet determines its
location tier and type) its quasi-Newton fallback stops near, not at, the
minimiser.

Tree learners have MLlib's settings and give MLlib's models, but grow them from
histograms (``shelfcast.operators.trees``).  Their seed is fixed: PySpark's
default seed changes with every Python process.
"""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from shelfcast.operators.linear import ExactLinearRegression
from shelfcast.operators.trees import BoostedRegressor, ForestRegressor, TreeRegressor
from shelfcast.spec import DEFAULT_SEED

LINEAR_MAX_ITER = 5000
LINEAR_TOL = 1e-12


def linear_estimator(reg: float = 0.0, elastic_net: float = 0.0, features: str = "features",
                     label: str = "label", prediction: str = "prediction") -> ExactLinearRegression:
    """Least squares with penalty ``reg * (elastic_net * L1 + (1 - elastic_net) / 2 * L2)``
    on standardised weights, intercept unpenalised."""
    return ExactLinearRegression(reg, elastic_net, features, label, prediction)


def mllib_linear_estimator(reg: float = 0.0, elastic_net: float = 0.0, features: str = "features",
                           label: str = "label", prediction: str = "prediction") -> LinearRegression:
    """MLlib's ``LinearRegression`` on the same objective (normal-equation solver)."""
    return LinearRegression(
        featuresCol=features, labelCol=label, predictionCol=prediction,
        regParam=reg, elasticNetParam=elastic_net, solver="normal",
        maxIter=LINEAR_MAX_ITER, tol=LINEAR_TOL, standardization=True, fitIntercept=True,
    )


def fit_linear(train: DataFrame, **kw):
    """Unpenalised least squares with intercept."""
    return linear_estimator(0.0, 0.0, **kw).fit(train)


def fit_ridge(train: DataFrame, reg: float = 10.0, **kw):
    """L2-penalised least squares."""
    return linear_estimator(reg, 0.0, **kw).fit(train)


def fit_lasso(train: DataFrame, reg: float = 13.0, **kw):
    """L1-penalised least squares; weak weights become exactly zero."""
    return linear_estimator(reg, 1.0, **kw).fit(train)


def tree_estimator(max_depth: int = 5, max_bins: int = 32, seed: int = DEFAULT_SEED,
                   features: str = "features", label: str = "label",
                   prediction: str = "prediction") -> TreeRegressor:
    return TreeRegressor(
        featuresCol=features, labelCol=label, predictionCol=prediction,
        maxDepth=max_depth, maxBins=max_bins, minInstancesPerNode=1, impurity="variance",
        seed=seed,
    )


def forest_estimator(num_trees: int = 20, max_depth: int = 5, max_bins: int = 32,
                     seed: int = DEFAULT_SEED, features: str = "features", label: str = "label",
                     prediction: str = "prediction") -> ForestRegressor:
    """Bootstrapped trees trying a third of the slots per node; prediction is the plain mean."""
    return ForestRegressor(
        featuresCol=features, labelCol=label, predictionCol=prediction,
        numTrees=num_trees, maxDepth=max_depth, maxBins=max_bins, bootstrap=True,
        featureSubsetStrategy="onethird", impurity="variance", seed=seed,
    )


def boosted_estimator(max_iter: int = 10, max_depth: int = 5, max_bins: int = 32,
                      step: float = 0.1, seed: int = DEFAULT_SEED, features: str = "features",
                      label: str = "label", prediction: str = "prediction") -> BoostedRegressor:
    """Squared-loss boosting: the first tree fits the label with weight 1, later
    trees fit twice the residual with weight ``step``."""
    return BoostedRegressor(
        featuresCol=features, labelCol=label, predictionCol=prediction,
        maxIter=max_iter, maxDepth=max_depth, maxBins=max_bins, stepSize=step,
        lossType="squared", subsamplingRate=1.0, seed=seed,
    )


def fit_tree(train: DataFrame, max_depth: int = 5, seed: int = DEFAULT_SEED, **kw):
    return tree_estimator(max_depth=max_depth, seed=seed, **kw).fit(train)


def fit_forest(train: DataFrame, num_trees: int = 20, max_depth: int = 5, seed: int = DEFAULT_SEED, **kw):
    return forest_estimator(num_trees=num_trees, max_depth=max_depth, seed=seed, **kw).fit(train)


def fit_boosted(train: DataFrame, max_iter: int = 10, max_depth: int = 5, seed: int = DEFAULT_SEED, **kw):
    return boosted_estimator(max_iter=max_iter, max_depth=max_depth, seed=seed, **kw).fit(train)


def predict(model, df: DataFrame) -> DataFrame:
    """Append the model's prediction column."""
    return model.transform(df)
