"""Model jobs: single fits, experiments, leaderboards and sweeps on the keyed split."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.common import history, labelled, small
from shelfcast.operators import models as M
from shelfcast.operators.evaluate import r2, residual_summary
from shelfcast.operators.linear import LinearFit, column_moments
from shelfcast.operators.split import with_bucket
from shelfcast.operators.trees import HistogramLearner
from shelfcast.plans import experiments as X
from shelfcast.plans.backtest import backtest, known_versions
from shelfcast.plans.log import append_run, settings
from shelfcast.plans.prepare import prepare
from shelfcast.session import lasting_path, shared_path
from shelfcast.sources.sinks import write_table
from shelfcast.spec import RETAIL_SPEC

SPEC = RETAIL_SPEC

#: Dates on which the backtest pretends to forecast.
BACKTEST_DATES = (dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1), dt.date(2024, 9, 30))


def _fit(p, estimator):
    if isinstance(estimator, HistogramLearner):
        return estimator.with_layout(p.layout).fit(p.train)
    model = estimator.fit(p.train)
    return model.with_layout(p.layout) if isinstance(model, LinearFit) else model


def _holdout_fit(spark, base_dir, estimator) -> DataFrame:
    with X.prepared(labelled(spark, base_dir), seeded=False) as p:
        model = _fit(p, estimator)
        return model.transform(p.holdout).select("record_id", "label", "prediction")


def least_squares_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _holdout_fit(spark, base_dir, M.linear_estimator(0.0, 0.0))


def ridge_fit(spark: SparkSession, base_dir: str, reg: float = 10.0) -> DataFrame:
    return _holdout_fit(spark, base_dir, M.linear_estimator(reg, 0.0))


def lasso_fit(spark: SparkSession, base_dir: str, reg: float = 13.0) -> DataFrame:
    return _holdout_fit(spark, base_dir, M.linear_estimator(reg, 1.0))


def _all_rows_fit(spark, base_dir, estimator) -> DataFrame:
    with X.prepared(labelled(spark, base_dir)) as p:
        model = _fit(p, estimator)
        return model.transform(p.data).select("record_id", "in_training", "label", "prediction")


def decision_tree_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_rows_fit(spark, base_dir, M.tree_estimator())


def random_forest_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_rows_fit(spark, base_dir, M.forest_estimator(num_trees=20))


def boosted_trees_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_rows_fit(spark, base_dir, M.boosted_estimator(max_iter=10))


def batch_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares prediction appended to every labelled row, both sides."""
    with X.prepared(labelled(spark, base_dir), seeded=False) as p:
        model = _fit(p, M.linear_estimator())
        return model.transform(p.data).select("record_id", "in_training", "prediction")


def holdout_r2(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir), seeded=False) as p:
        model = _fit(p, M.linear_estimator())
        return small(r2(model.transform(p.holdout)))


def r2_by_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir), keep=("outlet_type",), seeded=False) as p:
        model = _fit(p, M.linear_estimator())
        return small(r2(model.transform(p.holdout), by=("outlet_type",)))


def residual_summary_by_outlet(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir), keep=("outlet_identifier",), seeded=False) as p:
        model = _fit(p, M.linear_estimator())
        return residual_summary(model.transform(p.holdout), by=("outlet_identifier",))


def group_mean_baseline_r2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout R² of predicting each outlet's mean training sales."""
    rows = with_bucket(labelled(spark, base_dir), ["record_id"])
    train = rows.where(F.col("in_training"))
    overall = train.agg(F.avg("label")).first()[0]
    means = train.groupBy("outlet_identifier").agg(F.avg("label").alias("_mean"))
    hold = rows.where(~F.col("in_training")).join(means, "outlet_identifier", "left")
    pred = hold.withColumn("prediction", F.coalesce(F.col("_mean"), F.lit(overall).cast("double")))
    return r2(pred)


def linear_models_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir), seeded=False) as p:
        fitted = X.fit_candidates(p.train, X.LINEAR_MODELS, layout=p.layout)
        return small(X.holdout_scores(p, fitted)).withColumn("model", X.learner_name("model"))


def model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir)) as p:
        return small(X.leaderboard(p))


def experiment_log(spark: SparkSession, base_dir: str, log_dir: str | None = None) -> DataFrame:
    """Fit the six candidates and add their settings and holdout R² to a lasting
    log, in the shared folder unless given.  Returns this run's rows."""
    board = {r["model"]: r["r2"] for r in model_leaderboard(spark, base_dir).collect()}
    rows = []
    for name, estimator in X.CANDIDATES.items():
        values, seed = settings(estimator())
        rows += [(name, parameter, value, seed, board[name]) for parameter, value in values.items()]
    rows = spark.createDataFrame(rows, "model string, parameter string, value double, seed bigint, r2 double")
    append_run(spark, log_dir or lasting_path(spark, "experiment_log"), rows)
    return rows


def rolling_origin_backtest(spark: SparkSession, base_dir: str, dates: Sequence[dt.date] = BACKTEST_DATES) -> DataFrame:
    """At each past date, fit least squares and the 5-tree forest on what was known
    then, forecast the 13 weeks that followed, and report R² on today's figures."""
    known = write_table(known_versions(history(spark, base_dir), dates), shared_path(spark, "backtest", unique=True))
    sales = labelled(spark, base_dir, extra=("period_start",))
    rows = [tuple(backtest(known, sales, day).values()) for day in dates]
    return spark.createDataFrame(
        rows, "as_of date, training_rows bigint, test_rows bigint, unseen_rows bigint, least_squares_r2 double, forest_r2 double")


def tree_models_experiment(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir)) as p:
        return small(X.tree_experiment(p))


def forest_size_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir)) as p:
        return small(X.forest_sweep(p))


def regularization_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir), seeded=False) as p:
        return small(X.regularization_sweep(p))


def forest_seed_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir)) as p:
        return small(X.seed_stability(p))


def boosted_rounds_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir)) as p:
        return X.boosted_curve(p)


def lasso_selected_features(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir), seeded=False) as p:
        return X.lasso_weights(p)


def forest_feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    with X.prepared(labelled(spark, base_dir)) as p:
        return small(X.forest_importance(p))


def holdout_predictions_by_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate's holdout prediction side by side."""
    with X.prepared(labelled(spark, base_dir)) as p:
        fitted = X.fit_candidates(p.train, tuple(X.CANDIDATES), layout=p.layout)
        return X.holdout_predictions(p, fitted)


def model_r2_by_outlet_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Holdout R² of each of the six candidates within each outlet type, from
    one fit per candidate and one pass over the holdout, to show where the
    tree models beat the linear ones."""
    with X.prepared(labelled(spark, base_dir), keep=("outlet_type",)) as p:
        fitted = X.fit_candidates(p.train, tuple(X.CANDIDATES), layout=p.layout)
        preds = X.predict_all(p.holdout, fitted)
        return small(X.r2_many(preds, {n: n for n in fitted}, by=("outlet_type",), rows_name="holdout_rows"))


def kfold_cross_validation(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """Five keyed folds; each linear model fitted on four and scored on the fifth.

    The moments of every fold come from one aggregation grouped by fold; the
    training side of fold ``f`` is the total minus fold ``f``."""
    p = prepare(labelled(spark, base_dir), SPEC, seeded=False)
    try:
        data = p.data.withColumn("fold", (F.col("bucket") % F.lit(folds)).cast("int"))
        by_fold = column_moments(data, p.layout, by="fold")
        per_fold = [by_fold[f] for f in range(folds)]
        total = per_fold[0]
        for m in per_fold[1:]:
            total = total + m
        fits = {f: X.fit_candidates(None, X.LINEAR_MODELS, layout=p.layout, given=total - per_fold[f])
                for f in range(folds)}
        preds = {}
        for name in X.LINEAR_MODELS:
            expr = None
            for f in range(folds):
                e = fits[f][name].index_expr()
                expr = F.when(F.col("fold") == f, e) if expr is None else expr.when(F.col("fold") == f, e)
            preds[name] = expr
        scored = data.select("fold", "label", *[e.alias(n) for n, e in preds.items()])
        scores = X.r2_many(scored, {n: n for n in preds}, by=("fold",))
        results = [(r["model"], r["fold"], r["r2"]) for r in scores.collect()]
    finally:
        p.release()
    per_fold_r2 = spark.createDataFrame(results, "model string, fold int, r2 double")
    return per_fold_r2.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("r2").alias("mean_r2"), F.min("r2").alias("min_r2"), F.max("r2").alias("max_r2"))


def holdout_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final 5-tree forest fitted on the training side, forecasting holdout rows."""
    extra = ("item_identifier", "period_start")
    with X.prepared(labelled(spark, base_dir, extra=extra),
                    keep=("item_identifier", "outlet_identifier", "period_start")) as p:
        model = _fit(p, M.forest_estimator(num_trees=5, max_depth=5))
        return model.transform(p.holdout).select(
            "record_id", "item_identifier", "outlet_identifier", "period_start", "prediction")
