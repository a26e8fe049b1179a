"""Laws the model, scoring and sketch jobs must keep, on the regular tables."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.jobs import audits, common, deliveries, encoding, models
from shelfcast.jobs.common import history, labelled
from shelfcast.jobs.tables import SCORABLE_REQUESTS_SQL, training_table_build
from tests.conftest import data_dir
from tests.minimisers import numpy_minimisers

SF = data_dir("sf0.01")
SMALL = data_dir("sf0.001")


@pytest.fixture(scope="module")
def label_range(spark):
    from shelfcast.operators.split import with_bucket

    rows = with_bucket(labelled(spark, SF), ["record_id"])
    lo, hi = rows.where("in_training").agg(F.min("label"), F.max("label")).first()
    all_lo, all_hi = rows.agg(F.min("label"), F.max("label")).first()
    return (lo, hi), (all_lo, all_hi)


def holdout_r2(rows):
    y = np.array([r["label"] for r in rows])
    p = np.array([r["prediction"] for r in rows])
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_decision_tree_laws(spark):
    rows = models.decision_tree_fit(spark, SF).collect()
    train = [r for r in rows if r["in_training"]]
    preds = {r["prediction"] for r in train}
    assert len(preds) <= 32
    groups = defaultdict(list)
    for r in train:
        groups[r["prediction"]].append(r["label"])
    for p, labels in groups.items():
        assert np.mean(labels) == pytest.approx(p, rel=1e-9)
    assert all(r["prediction"] in preds for r in rows if not r["in_training"])
    assert holdout_r2([r for r in rows if not r["in_training"]]) > 0.3


@pytest.mark.parametrize("job", [models.random_forest_fit, models.boosted_trees_fit])
def test_ensembles_beat_floor(spark, job, label_range):
    rows = job(spark, SF).collect()
    assert holdout_r2([r for r in rows if not r["in_training"]]) > 0.3
    if job is models.random_forest_fit:
        (lo, hi), _ = label_range
        assert all(lo <= r["prediction"] <= hi for r in rows)


def test_leaderboard_ranks_and_linear_agreement(spark):
    board = {r["model"]: r for r in models.model_leaderboard(spark, SF).collect()}
    assert sorted(r["rank"] for r in board.values()) == [1, 2, 3, 4, 5, 6]
    order = sorted(board.values(), key=lambda r: (-r["r2"], r["model"]))
    assert [r["model"] for r in order] == [r["model"] for r in sorted(board.values(), key=lambda r: r["rank"])]
    linear = {r["model"]: r["r2"] for r in models.linear_models_experiment(spark, SF).collect()}
    assert set(linear) == {"least_squares", "ridge", "lasso"}
    ranked = {"ridge": "ridge_10", "lasso": "lasso_13"}
    for name, value in linear.items():
        assert board[ranked.get(name, name)]["r2"] == pytest.approx(value, abs=1e-3)


def test_boosted_curve_ends_at_fit(spark):
    curve = {r["round"]: r["r2"] for r in models.boosted_rounds_curve(spark, SF).collect()}
    assert sorted(curve) == list(range(1, 11))
    rows = models.boosted_trees_fit(spark, SF).collect()
    assert curve[10] == pytest.approx(holdout_r2([r for r in rows if not r["in_training"]]), abs=1e-9)


def test_forest_sweep_shape(spark):
    sweep = models.forest_size_sweep(spark, SMALL).collect()
    assert sorted(r["num_trees"] for r in sweep) == [5, 10, 15, 20, 25, 30, 35, 200]
    assert sorted(r["rank"] for r in sweep) == list(range(1, 9))


def test_seed_stability_repeats(spark):
    a = {r["seed"]: r["r2"] for r in models.forest_seed_stability(spark, SMALL).collect()}
    b = {r["seed"]: r["r2"] for r in models.forest_seed_stability(spark, SMALL).collect()}
    assert sorted(a) == list(range(1, 11)) and a == b


def test_importance_sums_to_one(spark):
    imp = models.forest_feature_importance(spark, SMALL).collect()
    assert len(imp) == 6
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert all(r["importance"] >= 0 for r in imp)


def test_regularization_sweep_matches_single_fits(spark):
    sweep = {(r["penalty"], r["reg_param"]): r for r in models.regularization_sweep(spark, SMALL).collect()}
    assert len(sweep) == 14
    linear = {r["model"]: r["r2"] for r in models.linear_models_experiment(spark, SMALL).collect()}
    assert sweep[("ridge", 10.0)]["r2"] == pytest.approx(linear["ridge"], abs=1e-12)
    assert sweep[("lasso", 13.0)]["r2"] == pytest.approx(linear["lasso"], abs=1e-12)


def test_kfold_covers_five_folds(spark):
    rows = models.kfold_cross_validation(spark, SMALL).collect()
    assert {r["model"] for r in rows} == {"least_squares", "ridge_10", "lasso_13"}
    assert all(r["folds"] == 5 and r["min_r2"] <= r["mean_r2"] <= r["max_r2"] for r in rows)


def test_kfold_scores_match_numpy(spark):
    encoded = {r["record_id"]: r for r in encoding.feature_assembly(spark, SMALL).collect()}
    fold = {r["record_id"]: r["bucket"] % 5 for r in encoding.keyed_holdout_split(spark, SMALL).collect()}
    ids = sorted(encoded)
    x = np.array([encoded[i]["features"] for i in ids])
    y = np.array([encoded[i]["label"] for i in ids])
    f = np.array([fold[i] for i in ids])
    scores = defaultdict(list)
    for k in range(5):
        for name, (w, b) in numpy_minimisers(x[f != k], y[f != k]).items():
            left = y[f == k] - x[f == k] @ w - b
            scores[name].append(1 - (left ** 2).sum() / ((y[f == k] - y[f == k].mean()) ** 2).sum())
    for r in models.kfold_cross_validation(spark, SMALL).collect():
        expected = scores[r["model"]]
        assert (r["mean_r2"], r["min_r2"], r["max_r2"]) == pytest.approx(
            (np.mean(expected), min(expected), max(expected)), abs=1e-6)


def test_feature_vectors_follow_the_vocabulary(spark):
    vocab = defaultdict(dict)
    for r in encoding.category_vocabulary(spark, SMALL).collect():
        vocab[r["column_name"]][r["value"]] = r["category_index"]
    raw = {r["record_id"]: r for r in labelled(spark, SMALL).collect()}
    rows = {r["record_id"]: r for r in encoding.feature_assembly(spark, SMALL).collect()}
    assert set(rows) == set(raw)
    for key, r in rows.items():
        expected = []
        for c in ("item_visibility", "item_type", "item_mrp", "outlet_identifier", "outlet_location_type", "outlet_type"):
            values = vocab.get(c)
            expected += [raw[key][c]] if values is None else [
                float(values[raw[key][c]] == i) for i in range(len(values) - 1)]
        assert r["features"] == expected and r["label"] == raw[key]["label"]
    training = {r["record_id"] for r in encoding.keyed_holdout_split(spark, SMALL).collect() if r["in_training"]}
    inputs = {r["record_id"]: r for r in encoding.model_input_projection(spark, SMALL).collect()}
    assert inputs == {k: r for k, r in rows.items() if k in training}


def test_random_split_share_and_repetition(spark):
    rows = encoding.random_holdout_split(spark, SF).collect()
    n = len(rows)
    assert n == len({r["record_id"] for r in rows}) == labelled(spark, SF).count()
    assert abs(sum(r["in_training"] for r in rows) / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    assert sorted(rows) == sorted(encoding.random_holdout_split(spark, SF).collect())


def test_predictions_by_model_give_the_leaderboard(spark):
    rows = models.holdout_predictions_by_model(spark, SMALL).collect()
    y = np.array([r["label"] for r in rows])
    for r in models.model_leaderboard(spark, SMALL).collect():
        p = np.array([row[r["model"]] for row in rows])
        assert r["r2"] == pytest.approx(1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-9)


def test_tree_experiment(spark):
    rows = {r["model"]: r for r in models.tree_models_experiment(spark, SF).collect()}
    sizes = {f"forest_{n}": n for n in (5, 10, 15, 20, 25, 30, 35, 200)}
    assert {m: r["num_trees"] for m, r in rows.items()} == {"decision_tree": 1, "boosted_10": 10, **sizes}
    assert all(r["r2"] > 0.3 for r in rows.values())


def test_training_table_in_a_folder_of_ones_own(spark, scratch):
    rows = training_table_build(spark, SMALL, f"{scratch}/table").collect()
    assert sorted(rows) == sorted(training_table_build(spark, SMALL).collect())
    stored = spark.read.parquet(f"{scratch}/table")
    missing = stored.where("null_column is not null").collect()
    assert missing and all(r[r["null_column"]] is None for r in missing)
    with pytest.raises(FileExistsError):
        training_table_build(spark, SMALL, f"{scratch}/table")


def test_new_rules_or_features_give_stored_rows_another_name(spark, monkeypatch):
    names = [common.history_version(spark, SMALL) for _ in range(2)]
    monkeypatch.setattr(common, "CLEANING_VERSION", common.CLEANING_VERSION + 1)
    names.append(common.history_version(spark, SMALL))
    monkeypatch.setattr(common, "RETAIL_SPEC", common.RETAIL_SPEC.with_keys("other"))
    names.append(common.history_version(spark, SMALL))
    assert names[0] == names[1] and len(set(names)) == 3


def test_stored_rows_are_read_without_a_shuffle(spark):
    plan = models.least_squares_fit(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "loaded_at" not in plan


def test_group_mean_baseline_equals_outlet_block_least_squares(spark):
    from shelfcast.operators.features import featurizer, fit_vocabulary
    from shelfcast.operators.linear import ExactLinearRegression
    from shelfcast.operators.split import with_bucket
    from shelfcast.spec import FeatureSpec

    base = models.group_mean_baseline_r2(spark, SF).first()
    spec = FeatureSpec("label", ("outlet_identifier",), ("outlet_identifier",), ("record_id",))
    rows = with_bucket(labelled(spark, SF), ["record_id"])
    feats = featurizer(rows, spec, fit_vocabulary(rows, spec.categorical))
    data = feats.transform(rows)
    fit = ExactLinearRegression().fit(data.where("in_training"))
    pred = fit.transform(data.where("not in_training")).select("label", "prediction").collect()
    train_outlets = {r[0] for r in rows.where("in_training").select("outlet_identifier").distinct().collect()}
    hold_outlets = {r[0] for r in rows.where("not in_training").select("outlet_identifier").distinct().collect()}
    assert hold_outlets <= train_outlets
    assert base["r2"] == pytest.approx(holdout_r2(pred), abs=1e-9)


def test_feature_moments_match_numpy(spark):
    from pyspark.ml.functions import vector_to_array

    from shelfcast.plans.experiments import prepared

    got = {r["slot"]: r for r in encoding.feature_moments(spark, SMALL).collect()}
    with prepared(labelled(spark, SMALL)) as p:
        x = np.array([r[0] for r in p.train.select(vector_to_array("features")).collect()])
        y = np.array([r[0] for r in p.train.select("label").collect()])
    assert len(got) == x.shape[1]
    for j in range(x.shape[1]):
        assert got[j]["mean_value"] == pytest.approx(x[:, j].mean(), rel=1e-9, abs=1e-12)
        assert got[j]["stddev_pop"] == pytest.approx(x[:, j].std(), rel=1e-7, abs=1e-12)
    assert got[0]["label_stddev_pop"] == pytest.approx(y.std(), rel=1e-9)


def test_sketch_error_bounds(spark):
    h = history(spark, SF)
    exact = {r[0]: r[1] for r in h.groupBy("outlet_identifier").agg(F.countDistinct("item_identifier")).collect()}
    for r in audits.approx_distinct_items_per_outlet(spark, SF).collect():
        assert abs(r["approx_items"] - exact[r["outlet_identifier"]]) <= 0.05 * exact[r["outlet_identifier"]] + 1
    lab = labelled(spark, SF)
    groups = defaultdict(list)
    for r in lab.select("outlet_type", "label").collect():
        groups[r[0]].append(r[1])
    for r in audits.approx_sales_quantiles(spark, SF).collect():
        vals = np.array(groups[r["outlet_type"]])
        n = len(vals)
        assert r["rows"] == n
        for q, v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in set(vals)
            assert (vals < v).sum() <= q * n + 0.01 * n
            assert (vals <= v).sum() >= q * n - 0.01 * n


def test_csv_models_from_deliveries(spark):
    r2 = {r["model"]: r["r2"] for r in deliveries.csv_linear_models_experiment(spark, SF).collect()}
    assert set(r2) == {"least_squares", "ridge", "lasso"}
    rows = deliveries.csv_forest_train_and_score(spark, SF).collect()
    labels = [r["label"] for r in deliveries.training_lines(spark, SF).collect()]
    assert rows and all(min(labels) <= r["prediction"] <= max(labels) for r in rows)
    assert len({(r["file_name"], r["line_number"]) for r in rows}) == len(rows)


def test_csv_files_give_the_same_models(spark, scratch):
    rows = labelled(spark, SMALL)
    named = rows.select(F.col("label").alias("Item_Outlet_Sales"), *[F.col(c).alias(c.title()) for c in rows.columns[2:]])
    named.write.option("header", True).option("escape", '"').csv(f"{scratch}/train")
    named.drop("Item_Outlet_Sales").write.option("header", True).option("escape", '"').csv(f"{scratch}/score")
    r2 = {r["model"]: r["r2"] for r in deliveries.linear_models_from_files(spark, f"{scratch}/train").collect()}
    assert set(r2) == {"least_squares", "ridge", "lasso"} and all(math.isfinite(v) for v in r2.values())
    scored = deliveries.forest_from_files(spark, f"{scratch}/train", f"{scratch}/score", f"{scratch}/out").collect()
    assert len(scored) == rows.count()
    lo, hi = rows.agg(F.min("label"), F.max("label")).first()
    assert all(lo <= r["prediction"] <= hi for r in scored)
    with pytest.raises(FileExistsError):
        deliveries.forest_from_files(spark, f"{scratch}/train", f"{scratch}/score", f"{scratch}/out")


def test_holdout_forecast_rows(spark, label_range):
    rows = models.holdout_forecast(spark, SF).collect()
    split = {r["record_id"]: r["in_training"] for r in encoding.keyed_holdout_split(spark, SF).collect()}
    assert len(rows) == sum(1 for v in split.values() if not v)
    (lo, hi), _ = label_range
    assert all(lo <= r["prediction"] <= hi for r in rows)
    assert not math.isnan(sum(r["prediction"] for r in rows))


def test_model_r2_by_outlet_type_agrees_with_single_model_breakdown(spark):
    rows = models.model_r2_by_outlet_type(spark, SMALL).collect()
    assert {r["model"] for r in rows} == {"least_squares", "ridge_10", "lasso_13", "decision_tree",
                                         "forest_20", "boosted_10"}
    single = {r["outlet_type"]: r for r in models.r2_by_segment(spark, SMALL).collect()}
    for r in rows:
        if r["model"] == "least_squares":
            assert r["holdout_rows"] == single[r["outlet_type"]]["holdout_rows"]
            assert r["r2"] == pytest.approx(single[r["outlet_type"]]["r2"], abs=1e-9)
