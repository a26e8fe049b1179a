"""Linear fits against closed forms, tree fits against stump rules, and R² edge cases."""

import numpy as np
from pyspark.sql import functions as F
import pytest
from pyspark.ml.feature import VectorAssembler

from shelfcast.operators import models as M
from shelfcast.operators.evaluate import r2, r2_many
from shelfcast.operators.linear import ExactLinearRegression, fit_family, solve_standardised
from tests.minimisers import numpy_minimisers


def line(spark, pts):
    df = spark.createDataFrame(pts, "x double, label double")
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(df)


@pytest.mark.parametrize("reg,alpha,slope,intercept", [
    (0.0, 0.0, 2.0, 1.0),
    (10.0, 0.0, 0.440962, 5.677113),
    (1.0, 1.0, 1.292893, 3.121320),
    (13.0, 1.0, 0.0, 7.0),
    (1.0, 0.5, 1.399116, 2.802653),
])
def test_penalised_line(spark, reg, alpha, slope, intercept):
    df = line(spark, [(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (4.0, 9.0), (5.0, 11.0)])
    fit = ExactLinearRegression(reg, alpha).fit(df)
    assert fit.coefficients_array[0] == pytest.approx(slope, abs=1e-6)
    assert fit.intercept == pytest.approx(intercept, abs=1e-6)


def test_matches_mllib_on_full_rank_ridge(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3))
    y = x @ [1.5, -2.0, 0.5] + 3 + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, label double")
    df = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df)
    ours = ExactLinearRegression(10.0, 0.0).fit(df)
    theirs = M.mllib_linear_estimator(10.0, 0.0).fit(df)
    assert np.allclose(ours.coefficients_array, theirs.coefficients.toArray(), rtol=1e-7)
    assert ours.intercept == pytest.approx(theirs.intercept, rel=1e-7)


def test_singular_design_takes_least_standardised_norm(spark):
    # x2 duplicates x1 exactly: the minimiser splits the weight evenly in standardised units.
    pts = [(float(i), float(i), 2.0 * i + 1) for i in range(1, 8)]
    df = spark.createDataFrame(pts, "x1 double, x2 double, label double")
    df = VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df)
    fit = ExactLinearRegression().fit(df)
    assert fit.coefficients_array == pytest.approx([1.0, 1.0], abs=1e-9)
    assert fit.intercept == pytest.approx(1.0, abs=1e-9)


def test_lasso_shares_weight_between_equal_slots():
    slots = np.ones((2, 2))
    assert solve_standardised(slots, np.array([50.0, 50.0]), 13.0, 0.0) == pytest.approx([18.5, 18.5])
    assert solve_standardised(-slots + 2 * np.eye(2), np.array([50.0, -50.0]), 13.0, 0.0) == pytest.approx([18.5, -18.5])


def test_lasso_tie_stays_within_its_signs():
    # The third slot is the mean of the others, so (4 - t/2, 0.2 - t/2, t) fit alike; t = 1.4 has the
    # least norm but turns the second weight negative, which costs more.
    slots = np.array([[1.0, 0.0, 0.5], [0.0, 1.0, 0.5]])
    gram = slots.T @ slots
    pull = gram @ [4.0, 0.2, 0.0] + 1.0
    assert solve_standardised(gram, pull, 1.0, 0.0) == pytest.approx([3.8, 0.0, 0.4], abs=1e-9)


def test_lasso_without_convergence_is_an_error(monkeypatch):
    monkeypatch.setattr("shelfcast.operators.linear.CD_MAX_SWEEPS", 0)
    with pytest.raises(ArithmeticError):
        solve_standardised(np.eye(2), np.array([5.0, 4.0]), 1.0, 0.0)


def test_family_shares_moments(spark):
    df = line(spark, [(1.0, 3.0), (2.0, 5.0), (3.0, 7.0), (4.0, 9.0), (5.0, 11.0)])
    fam = fit_family(df, {"ls": (0.0, 0.0), "ridge": (10.0, 0.0)})
    assert fam["ridge"].coefficients_array[0] == pytest.approx(0.440962, abs=1e-6)
    preds = fam["ls"].transform(df).select("prediction").collect()
    assert [p[0] for p in preds] == pytest.approx([3.0, 5.0, 7.0, 9.0, 11.0])


def step(spark):
    return line(spark, [(1.0, 0.0), (2.0, 3.0), (3.0, 10.0), (4.0, 12.0)])


def preds(model, df):
    return [r["prediction"] for r in model.transform(df).orderBy("x").collect()]


def test_depth_one_tree_splits_at_midpoint(spark):
    df = step(spark)
    tree = M.tree_estimator(max_depth=1).fit(df)
    assert preds(tree, df) == pytest.approx([1.5, 1.5, 11.0, 11.0])


def test_unbagged_single_tree_forest_equals_tree(spark):
    df = step(spark)
    est = M.forest_estimator(num_trees=1, max_depth=1).setBootstrap(False)
    assert preds(est.fit(df), df) == pytest.approx([1.5, 1.5, 11.0, 11.0])


def test_boosting_adds_tenth_of_tree_on_twice_residual(spark):
    df = step(spark)
    gbt = M.boosted_estimator(max_iter=2, max_depth=1).fit(df)
    assert preds(gbt, df) == pytest.approx([1.2, 1.6, 11.1, 11.1])
    assert list(gbt.treeWeights) == pytest.approx([1.0, 0.1])


def test_forest_is_mean_of_its_trees(spark):
    df = step(spark)
    forest = M.forest_estimator(num_trees=4, max_depth=2).fit(df)
    trees = [preds(t, df) for t in forest.trees]
    assert preds(forest, df) == pytest.approx(list(np.mean(trees, axis=0)))


def r2_of(spark, pts):
    df = spark.createDataFrame(pts, "label double, prediction double")
    return r2(df).first()


def test_r2_edge_cases(spark):
    assert r2_of(spark, [(1.0, 1.0), (2.0, 2.0), (3.0, 4.0)])["r2"] == pytest.approx(0.5)
    assert r2_of(spark, [(1.0, 1.0)] * 3)["r2"] is None
    assert r2_of(spark, [(1.0, 2.0)] * 3)["r2"] is None
    empty = r2_of(spark, [])
    assert empty["holdout_rows"] == 0 and empty["r2"] is None
    with pytest.raises(Exception):
        r2_of(spark, [(1.0, 1.0), (2.0, 2.0), (None, 4.0)])


def test_r2_many_equals_single(spark):
    df = spark.createDataFrame([(1.0, 1.0, 0.0), (2.0, 2.0, 1.0), (3.0, 4.0, 5.0)], "label double, a double, b double")
    many = {r["model"]: r["r2"] for r in r2_many(df, {"a": "a", "b": "b"}).collect()}
    assert many["a"] == pytest.approx(r2(df, prediction="a").first()["r2"])
    assert many["b"] == pytest.approx(r2(df, prediction="b").first()["r2"])


def test_column_moments_equal_vector_moments(spark):
    from shelfcast.jobs.common import labelled
    from shelfcast.operators.linear import column_moments, moments
    from shelfcast.plans.prepare import prepare
    from tests.conftest import data_dir

    p = prepare(labelled(spark, data_dir("sf0.001")))
    try:
        a, b = moments(p.train), column_moments(p.train, p.layout)
        assert a.n == b.n
        assert np.allclose(a.mean, b.mean, rtol=1e-12, atol=1e-12)
        assert np.allclose(a.sd, b.sd, rtol=1e-10, atol=1e-12)
        assert np.array_equal(a.nonzeros, b.nonzeros)
        keep = (a.sd > 0)
        assert np.allclose(a.corr[np.ix_(keep, keep)], b.corr[np.ix_(keep, keep)], atol=1e-10)
        folds = column_moments(p.data.withColumn("fold", (F.col("bucket") % 3).cast("int")), p.layout, by="fold")
        total = folds[0] + folds[1] + folds[2]
        whole = column_moments(p.data, p.layout)
        assert total.n == whole.n and np.allclose(total.mean, whole.mean, rtol=1e-10, atol=1e-12)
    finally:
        p.release()


def test_linear_jobs_matchnumpy_minimisers(spark):
    from pyspark.ml.functions import vector_to_array

    from shelfcast.jobs import models as jobs
    from shelfcast.jobs.common import labelled
    from shelfcast.plans.experiments import prepared
    from tests.conftest import data_dir

    base = data_dir("sf0.001")
    with prepared(labelled(spark, base)) as p:
        train = p.train.select("label", vector_to_array("features").alias("x")).collect()
        hold = {r["record_id"]: np.array(r["x"]) for r in
                p.holdout.select("record_id", vector_to_array("features").alias("x")).collect()}
    x = np.array([r["x"] for r in train])
    y = np.array([r["label"] for r in train])
    exact = numpy_minimisers(x, y)
    for name, job in (("least_squares", jobs.least_squares_fit), ("ridge_10", jobs.ridge_fit),
                      ("lasso_13", jobs.lasso_fit)):
        w, b = exact[name]
        rows = job(spark, base).collect()
        assert len(rows) == len(hold)
        for r in rows:
            expected = b + hold[r["record_id"]] @ w
            assert r["prediction"] == pytest.approx(expected, rel=1e-6, abs=1e-2)
