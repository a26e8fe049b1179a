"""Backtests, the choice of a model, the experiment log and repaired requests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shelfcast.jobs import models, tables
from shelfcast.jobs.common import history, labelled, requests, table
from shelfcast.operators.features import featurizer, fit_vocabulary
from shelfcast.plans import log
from shelfcast.plans.backtest import known_versions
from shelfcast.plans.history import snapshot_as_of, split_labelled
from shelfcast.plans.scoring import refit_candidate
from shelfcast.spec import RETAIL_SPEC
from tests.conftest import data_dir
from tests.minimisers import numpy_minimisers

BASE = data_dir("sf0.001")


def dense(rows, vocab):
    """Keys to (label, features) for labelled rows or requests."""
    key = "record_id" if "record_id" in rows.columns else "request_id"
    label = F.col("label") if "label" in rows.columns else F.lit(None)
    found = featurizer(rows, RETAIL_SPEC, vocab).transform(rows).select(key, label, vector_to_array("features")).collect()
    return {k: (y, np.array(x)) for k, y, x in found}


def test_versions_known_on_several_dates(spark):
    rows = history(spark, data_dir("odd"))
    known = known_versions(rows, models.BACKTEST_DATES).cache()
    assert known.count() == known.select("record_id").distinct().count()
    for day in models.BACKTEST_DATES:
        got = split_labelled(known.where(F.array_contains("known_on", F.lit(day))))[0]
        want = snapshot_as_of(rows, f"{day} 00:00:00")
        assert want.count() and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_backtest_equals_exact_fits_by_date(spark):
    rows = {r.as_of: r for r in models.rolling_origin_backtest(spark, BASE).collect()}
    assert list(rows) == list(models.BACKTEST_DATES)
    sales = labelled(spark, BASE, extra=("period_start",))
    for day, row in rows.items():
        train = snapshot_as_of(history(spark, BASE), f"{day} 00:00:00").cache()
        vocab = fit_vocabulary(train, RETAIL_SPEC.categorical)
        test = sales.where(F.col("period_start").between(F.lit(day), F.lit(day + dt.timedelta(days=90))))
        seen = test
        for c in RETAIL_SPEC.categorical:
            seen = seen.where(F.col(c).isin(list(vocab.values(c))))
        assert (row.training_rows, row.test_rows, row.unseen_rows) == (train.count(), test.count(), test.count() - seen.count())
        y, x = map(np.array, zip(*dense(train, vocab).values()))
        w, b = numpy_minimisers(x, y)["least_squares"]
        y, x = map(np.array, zip(*dense(seen, vocab).values()))
        assert row.least_squares_r2 == pytest.approx(1 - ((y - b - x @ w) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-6)
        assert row.forest_r2 < 1


def test_saved_linear_stage_equals_exact_minimiser(spark, scratch):
    rows = labelled(spark, BASE)
    vocab = fit_vocabulary(rows, RETAIL_SPEC.categorical)
    asked = tables.scoring_table_build(spark, BASE)
    data, wanted = dense(rows, vocab), dense(asked, vocab)
    y, x = map(np.array, zip(*data.values()))
    for name, (w, b) in numpy_minimisers(x, y).items():
        refit_candidate(rows, name, vocab).save(f"{scratch}/{name}")
        for r in PipelineModel.load(f"{scratch}/{name}").transform(asked).collect():
            assert r.prediction == pytest.approx(b + wanted[r.request_id][1] @ w, rel=1e-6, abs=1e-2)


def test_linear_stage_quotes_any_category(spark):
    from shelfcast.operators.linear import LinearFit, SlotLayout

    names = ["it's", 'a "b"', "back\\slash", "new\nline", "é😀", "${x} `y`", "__THIS__"]
    layout = SlotLayout(tuple((i, "kind", n) for i, n in enumerate(names)))
    fit = LinearFit(np.arange(1.0, 8.0), 0.5, layout=layout)
    rows = spark.createDataFrame([(n,) for n in [*names, "other"]], "kind string")
    assert [r.prediction for r in fit.as_stage().transform(rows).collect()] == [1.5, 2.5, 3.5, 4.5, 5.5, 6.5, 7.5, 0.5]


def test_log_keeps_earlier_and_whole_runs(spark, scratch, monkeypatch):
    first = models.experiment_log(spark, BASE, scratch).collect()
    assert len(first) == 18 and {(r.model, r.seed is None) for r in first} >= {("ridge_10", True), ("forest_20", False)}
    assert {r.parameter: r.value for r in first if r.model == "boosted_10"} == {
        "max_depth": 5, "max_bins": 32, "min_rows_per_leaf": 1, "rounds": 10, "learning_rate": pytest.approx(0.1)}
    rows = spark.createDataFrame(first)

    def die(*args):
        raise RuntimeError("lost the job")

    with monkeypatch.context() as m:
        m.setattr("shelfcast.session.move_folder", die)
        with pytest.raises(RuntimeError):
            log.append_run(spark, scratch, rows)
    assert log.read_log(spark, scratch).count() == 18
    log.append_run(spark, scratch, rows)
    runs = log.read_log(spark, scratch)
    assert runs.count() == 36 and runs.select("run").distinct().count() == 2
    assert runs.drop("run").distinct().count() == 18
