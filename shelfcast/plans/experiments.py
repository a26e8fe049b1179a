"""Model experiments: fits, holdout predictions, leaderboards and sweeps.

Each experiment encodes and splits the labelled rows once (``prepare``),
keeps the encoded rows persisted while its models fit, scores every model's
holdout predictions in a single aggregation, and releases the cache when it
is done.  Fitted models are small driver-side objects; predictions are
lazy projections evaluated on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators import models as M
from shelfcast.operators.evaluate import r2_many, rank_by
from shelfcast.operators.features import slot_layout
from shelfcast.operators.linear import fit_family
from shelfcast.operators.trees import MOST_LEVELS, HistogramLearner
from shelfcast.plans.prepare import Prepared, prepare
from shelfcast.spec import RETAIL_SPEC, FeatureSpec

# Penalties (regParam, elasticNetParam) of the three linear candidates.
LINEAR_PENALTIES = {"least_squares": (0.0, 0.0), "ridge_10": (10.0, 0.0), "lasso_13": (13.0, 1.0)}

# The six candidates of the model comparison: name -> estimator factory.
CANDIDATES: dict[str, Callable] = {
    "least_squares": lambda: M.linear_estimator(0.0, 0.0),
    "ridge_10": lambda: M.linear_estimator(10.0, 0.0),
    "lasso_13": lambda: M.linear_estimator(13.0, 1.0),
    "decision_tree": lambda: M.tree_estimator(),
    "forest_20": lambda: M.forest_estimator(num_trees=20),
    "boosted_10": lambda: M.boosted_estimator(max_iter=10),
}

LINEAR_MODELS = ("least_squares", "ridge_10", "lasso_13")

# Forest sizes of the original tree experiment, all at depth 5.
FOREST_SIZES = (5, 10, 15, 20, 25, 30, 35, 200)

# Penalty grid of the regularisation sweep.
REG_GRID = (0.1, 1.0, 3.0, 10.0, 13.0, 30.0, 100.0)

# Independent model fits submitted at once, as MLlib's tuning estimators do
# with their ``parallelism`` parameter: each fit is a chain of small jobs, and
# running a few chains together keeps the cluster busy.  Results do not
# depend on it (every fit has its own fixed seed and reads the same rows).
FIT_PARALLELISM = 4


def learner_name(column: str) -> Column:
    """A candidate's name without its penalty strength."""
    return F.regexp_replace(column, r"_\d+$", "")



def fit_all(jobs: Mapping[str, tuple[object, DataFrame]], parallelism: int = FIT_PARALLELISM, layout=None) -> dict:
    """Fit ``name -> (estimator, rows)`` concurrently; returns ``name -> model``.
    Tree learners that get the same rows share one encoding of them, made from the
    columns that ``layout`` names or else from the feature vectors."""
    with ExitStack() as encodings, ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        shared, futures = {}, {}
        for name, (est, df) in jobs.items():
            fit, rows = est.fit, df
            if isinstance(est, HistogramLearner) and est.getMaxDepth() <= MOST_LEVELS:
                if id(df) not in shared:
                    shared[id(df)] = encodings.enter_context(est.with_layout(layout).binned(df))
                fit, rows = est.fit_binned, shared[id(df)]
            futures[name] = pool.submit(fit, rows)
        return {name: futures[name].result() for name in jobs}


@contextmanager
def prepared(labelled: DataFrame, spec: FeatureSpec = RETAIL_SPEC, **kw):
    """``prepare`` as a context: the encoded rows are released on exit."""
    p = prepare(labelled, spec, **kw)
    try:
        yield p
    finally:
        p.release()


def fit_candidates(train: DataFrame, names: Sequence[str], layout=None, given=None) -> dict:
    """Fit the named candidates; the linear ones share one pass of moments
    (or use ``given`` moments) and predict from raw columns via ``layout``."""
    linear = {n: LINEAR_PENALTIES[n] for n in names if n in LINEAR_PENALTIES}
    fitted = fit_family(train, linear, layout=layout, given=given) if linear else {}
    fitted.update(fit_all({n: (CANDIDATES[n](), train) for n in names if n not in fitted}, layout=layout))
    return {name: fitted[name] for name in names}


def predict_all(df: DataFrame, fitted: Mapping[str, object]) -> DataFrame:
    """Apply several fitted models in turn, one prediction column each."""
    out = df
    for name, model in fitted.items():
        out = model.copy().setPredictionCol(name).transform(out)
    return out


def holdout_predictions(p: Prepared, fitted: Mapping[str, object], keys: Sequence[str] = ("record_id",)) -> DataFrame:
    """Keys, label and one prediction column per model, over holdout rows."""
    return predict_all(p.holdout, fitted).select(*keys, "label", *fitted.keys())


def holdout_scores(p: Prepared, fitted: Mapping[str, object]) -> DataFrame:
    """``(model, r2)`` for every fitted model, from one pass over the holdout."""
    index_cols = [p.spec.index_col(c) for c in p.spec.categorical]
    preds = predict_all(p.holdout.select("label", "features", *p.spec.predictors, *index_cols), fitted)
    return r2_many(preds, {name: name for name in fitted})


def leaderboard(p: Prepared, names: Sequence[str] = tuple(CANDIDATES)) -> DataFrame:
    """Fit each candidate on the training side and rank by holdout R²."""
    fitted = fit_candidates(p.train, names, layout=p.layout)
    scores = holdout_scores(p, fitted)
    return rank_by(scores, "r2", "model").select("model", "r2", "rank")


def forest_sweep(p: Prepared, sizes: Sequence[int] = FOREST_SIZES, max_depth: int = 5) -> DataFrame:
    """Fit every forest size on its own and rank by holdout R² (ties to the smaller)."""
    fitted = fit_all({f"forest_{n}": (M.forest_estimator(num_trees=n, max_depth=max_depth), p.train)
                      for n in sizes}, layout=p.layout)
    scores = holdout_scores(p, fitted).withColumn(
        "num_trees", F.regexp_extract("model", r"(\d+)$", 1).cast("int")
    )
    return rank_by(scores, "r2", "num_trees").select("num_trees", "r2", "rank")


def tree_experiment(p: Prepared, sizes: Sequence[int] = FOREST_SIZES) -> DataFrame:
    """Decision tree, each forest size and 10-round boosting: ``(model, num_trees, r2)``."""
    jobs = {"decision_tree": (M.tree_estimator(), p.train)}
    trees = {"decision_tree": 1}
    for n in sizes:
        jobs[f"forest_{n}"] = (M.forest_estimator(num_trees=n), p.train)
        trees[f"forest_{n}"] = n
    jobs["boosted_10"] = (M.boosted_estimator(max_iter=10), p.train)
    trees["boosted_10"] = 10
    fitted = fit_all(jobs, layout=p.layout)
    counts = F.create_map(*[x for k, v in trees.items() for x in (F.lit(k), F.lit(v))])
    return holdout_scores(p, fitted).select(
        "model", counts[F.col("model")].cast("int").alias("num_trees"), "r2"
    )


def regularization_sweep(p: Prepared, grid: Sequence[float] = REG_GRID) -> DataFrame:
    """Ridge and lasso over the penalty grid: holdout R² and non-zero weights."""
    penalties, meta = {}, {}
    for penalty, alpha in (("ridge", 0.0), ("lasso", 1.0)):
        for i, lam in enumerate(grid):
            penalties[f"{penalty}_{i}"] = (float(lam), alpha)
            meta[f"{penalty}_{i}"] = (penalty, float(lam))
    fitted = fit_family(p.train, penalties, layout=p.layout)
    nonzero = {n: int(np.sum(np.abs(m.coefficients_array) > 1e-6)) for n, m in fitted.items()}
    scores = holdout_scores(p, fitted)
    lookup = p.data.sparkSession.createDataFrame(
        [(n, meta[n][0], meta[n][1], nonzero[n]) for n in fitted],
        "model string, penalty string, reg_param double, nonzero_weights int",
    )
    return scores.join(lookup, "model").select("penalty", "reg_param", "r2", "nonzero_weights")


def seed_stability(p: Prepared, seeds: Sequence[int] = tuple(range(1, 11)), num_trees: int = 5) -> DataFrame:
    """Holdout R² of the same forest refitted under each seed."""
    fitted = fit_all({str(s): (M.forest_estimator(num_trees=num_trees, seed=s), p.train) for s in seeds},
                     layout=p.layout)
    return holdout_scores(p, fitted).select(F.col("model").cast("int").alias("seed"), "r2")


def boosted_curve(p: Prepared, rounds: int = 10) -> DataFrame:
    """Holdout R² after each boosting round, from the model's per-round squared error."""
    model = M.boosted_estimator(max_iter=rounds).with_layout(p.layout).fit(p.train)
    holdout = p.holdout.select("label", "features")
    mse = model.evaluateEachIteration(holdout, "squared")
    var = holdout.agg(F.var_pop("label").alias("v"), F.count(F.lit(1)).alias("n")).first()
    v = var["v"]
    rows = [(i + 1, (1.0 - m / v) if v and v > 0 else None) for i, m in enumerate(mse)]
    return p.data.sparkSession.createDataFrame(rows, "round int, r2 double")


def lasso_weights(p: Prepared, reg: float = 13.0) -> DataFrame:
    """Feature slots with a non-zero lasso weight, with their source column and category."""
    model = M.fit_lasso(p.train, reg=reg)
    layout = slot_layout(p.vocab, p.spec)
    w = model.coefficients.toArray()
    rows = [(s, col, cat, float(w[s])) for (s, col, cat, _) in layout if w[s] != 0.0]
    return p.data.sparkSession.createDataFrame(
        rows, "slot int, source_column string, category string, weight double"
    )


def forest_importance(p: Prepared, num_trees: int = 20) -> DataFrame:
    """Each predictor's share of the forest's variance reduction, ranked."""
    model = M.forest_estimator(num_trees=num_trees).with_layout(p.layout).fit(p.train)
    imp = model.featureImportances.toArray()
    totals: dict[str, float] = {c: 0.0 for c in p.spec.predictors}
    for slot, col, _, _ in slot_layout(p.vocab, p.spec):
        totals[col] += float(imp[slot])
    df = p.data.sparkSession.createDataFrame(list(totals.items()), "source_column string, importance double")
    return rank_by(df, "importance", "source_column").select("source_column", "importance", "rank")


def feature_moments(p: Prepared) -> DataFrame:
    """Mean and population standard deviation of every slot over training rows.

    One pass with MLlib's ``Summarizer``, which folds sparse vectors on the
    executors; only the per-slot moments (one vector each) reach the driver."""
    stats = p.train.select(
        Summarizer.metrics("mean", "variance", "count").summary(F.col("features")).alias("s"),
        F.avg("label").alias("label_mean"),
        F.stddev_pop("label").alias("label_stddev_pop"),
    ).first()
    n = stats["s"]["count"]
    mean = stats["s"]["mean"].toArray()
    var = stats["s"]["variance"].toArray()
    scale = (n - 1) / n if n else 0.0
    rows = [
        (i, float(mean[i]), float(math.sqrt(max(var[i] * scale, 0.0))),
         stats["label_mean"], stats["label_stddev_pop"])
        for i in range(len(mean))
    ]
    return p.data.sparkSession.createDataFrame(
        rows, "slot int, mean_value double, stddev_pop double, label_mean double, label_stddev_pop double"
    )
