"""Vocabulary ranking, indexing, one-hot blocks and assembly on hand-checkable rows."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from shelfcast.operators.features import (
    HANDLE_KEEP,
    featurizer,
    fit_vocabulary,
    index_frame,
    set_slots,
    slot_layout,
    vocabulary_table,
)
from shelfcast.spec import FeatureSpec

SPEC = FeatureSpec(label="y", predictors=("c",), categorical=("c",), keys=("id",))


def rows(spark, values):
    return spark.createDataFrame([(i, v, 1.0) for i, v in enumerate(values)], "id int, c string, y double")


def vectors(df, model):
    out = model.transform(df).select("id", vector_to_array("features").alias("v")).collect()
    return {r["id"]: list(r["v"]) for r in out}


def test_vocabulary_ranks_by_frequency_then_code_point(spark):
    df = rows(spark, ["b", "b", "a", "a", "c", "d", "d", "d"])
    ranked = {r["value"]: (r["category_index"], r["row_count"]) for r in vocabulary_table(df, ["c"]).collect()}
    assert ranked == {"d": (0, 3), "a": (1, 2), "b": (2, 2), "c": (3, 1)}
    assert fit_vocabulary(df, ["c"]).values("c") == ("d", "a", "b", "c")


def test_vocabulary_keeps_variants_distinct_and_ignores_null(spark):
    # Made-up spellings: trailing space, upper case, zero-width space.
    df = rows(spark, ["Dairy", "Dairy ", "DAIRY", "Dairy​", None, "Dairy"])
    vocab = fit_vocabulary(df, ["c"])
    assert vocab.values("c")[0] == "Dairy"
    assert set(vocab.values("c")) == {"Dairy", "Dairy ", "DAIRY", "Dairy​"}


def test_one_hot_drops_rarest_and_keep_adds_unknown_block(spark):
    train = rows(spark, ["b", "b", "a", "a", "c", "d", "d", "d"])
    vocab = fit_vocabulary(train, ["c"])
    strict = featurizer(train, SPEC, vocab)
    v = vectors(rows(spark, ["d", "c"]), strict)
    assert v == {0: [1.0, 0.0, 0.0], 1: [0.0, 0.0, 0.0]}
    keep = featurizer(train, SPEC, vocab, handle_invalid=HANDLE_KEEP)
    v = vectors(rows(spark, ["d", "c", "z", None]), keep)
    assert v == {0: [1.0, 0, 0, 0], 1: [0, 0, 0, 1.0], 2: [0.0] * 4, 3: [0.0] * 4}


def test_unseen_value_fails_in_strict_mode(spark):
    train = rows(spark, ["a", "b", "b"])
    model = featurizer(train, SPEC, fit_vocabulary(train, ["c"]))
    with pytest.raises(Exception):
        model.transform(rows(spark, ["z"])).collect()
    with pytest.raises(Exception):
        model.transform(rows(spark, [None])).collect()


def test_single_category_has_no_block(spark):
    train = rows(spark, ["a", "a"])
    vocab = fit_vocabulary(train, ["c"])
    with pytest.raises(ValueError):
        set_slots(index_frame(train, vocab, SPEC, ["id"]), vocab, SPEC, ["id"])


def test_assembly_order_and_layout(spark):
    spec = FeatureSpec("y", ("x1", "c1", "x2", "c2"), ("c1", "c2"), ("id",))
    df = spark.createDataFrame(
        [(1, 0.5, "p", 10.0, "u", 1.0), (2, 0.25, "q", 20.0, "v", 2.0), (3, 0.0, "p", 30.0, "v", 3.0)],
        "id int, x1 double, c1 string, x2 double, c2 string, y double")
    vocab = fit_vocabulary(df, spec.categorical)
    model = featurizer(df, spec, vocab)
    got = {r["id"]: list(r["v"]) for r in
           model.transform(df).select("id", vector_to_array("features").alias("v")).collect()}
    # c1: p (2) -> slot, q rarest -> none; c2: v (2) -> slot, u rarest -> none
    assert got == {1: [0.5, 1.0, 10.0, 0.0], 2: [0.25, 0.0, 20.0, 1.0], 3: [0.0, 1.0, 30.0, 1.0]}
    assert slot_layout(vocab, spec) == [
        (0, "x1", None, False), (1, "c1", "p", True), (2, "x2", None, False), (3, "c2", "v", True)]


def test_null_number_fails_assembly(spark):
    spec = FeatureSpec("y", ("x", "c"), ("c",), ("id",))
    df = spark.createDataFrame([(1, None, "a", 1.0), (2, 1.0, "b", 2.0)], "id int, x double, c string, y double")
    model = featurizer(df, spec, fit_vocabulary(df, ["c"]))
    with pytest.raises(Exception):
        model.transform(df).select(F.col("features")).collect()
