"""Trees grown from histograms against MLlib's own, on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F

from shelfcast.operators import models as M
from shelfcast.operators.features import featurizer, fit_vocabulary, slot_layout
from shelfcast.operators.linear import layout_of
from shelfcast.spec import FeatureSpec

SPEC = FeatureSpec("label", ("size", "kind", "price", "shop"), ("kind", "shop"), ("id",))


@pytest.fixture(scope="module")
def rows(spark):
    n = F.col("id")
    df = spark.range(3000).select(
        "id", (n * 37 % 11 - 3).cast("double").alias("size"), F.concat(F.lit("k"), n * n % 23).alias("kind"),
        (n * 7919 % 1009 / 10).alias("price"), F.concat(F.lit("s"), n * 31 % 60).alias("shop"))
    label = F.col("price") * (n * 31 % 60 % 4) + F.col("size") ** 2 + n * n % 23 + F.sin(n * 1.7)
    df = df.withColumn("label", label)
    return featurizer(df, SPEC).transform(df).persist()


def predictions(model, df):
    return [r["prediction"] for r in model.transform(df).orderBy("id").collect()]


def test_tree_and_boosting_predict_as_mllib(rows):
    ours, theirs = M.tree_estimator(), DecisionTreeRegressor(maxDepth=5)
    assert predictions(ours.fit(rows), rows) == pytest.approx(predictions(theirs.fit(rows), rows))
    ours, theirs = M.boosted_estimator(max_iter=3), GBTRegressor(maxIter=3, maxDepth=5, stepSize=0.1)
    assert predictions(ours.fit(rows), rows) == pytest.approx(predictions(theirs.fit(rows), rows))


def test_an_indicator_block_is_one_number_a_row(rows):
    with M.tree_estimator().binned(rows) as ready:
        stored = ready.blocks.agg(F.sum(F.length("codes"))).first()[0]
    assert len(rows.first()["features"]) > 50
    assert stored == 4 * 3000


def test_forests_repeat_and_differ_by_seed(rows):
    first, again, other = (predictions(M.forest_estimator(3, seed=s).fit(rows), rows) for s in (1, 1, 2))
    assert first == pytest.approx(again)
    assert first != pytest.approx(other)


def test_sums_of_columns_counted_together(rows):
    with M.tree_estimator().binned(rows) as ready:
        slots = ready.slots
        assert len(slots.groups) < len(slots.sizes)
        stored = np.min_scalar_type(int(slots.sizes.max()))
        blocks = [np.frombuffer(r["codes"], stored).reshape(len(slots.sizes), -1) for r in ready.blocks.collect()]
        codes = np.concatenate(blocks, axis=1)
    for group, numbers in zip(slots.groups, slots.combine(codes)):
        together = np.bincount(numbers, minlength=slots.combinations(group)).astype(float)
        for column, sums in slots.separate(group, together):
            assert sums.tolist() == np.bincount(codes[column], minlength=slots.sizes[column]).tolist()


def test_vectors_are_read_twice(rows, spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    plain = rows.select("label", "price", "size").mapInArrow(counted, "label double, price double, size double")
    vectors = VectorAssembler(inputCols=["price", "size"], outputCol="features").transform(plain)
    with M.tree_estimator().binned(vectors.where("label is not null")) as ready:
        first = reads.value
        assert ready.blocks.count()
    # Counting the rows, a look at one of them and the survey come before the encoding.
    assert first < 3 * 3000 and reads.value - first == 3000


def source_of(rows):
    vocab = fit_vocabulary(rows, SPEC.categorical)
    return layout_of(slot_layout(vocab, SPEC), [(c, SPEC.index_col(c), vocab.size(c)) for c in SPEC.categorical])


def test_columns_give_the_same_trees_as_their_vectors(rows):
    source = source_of(rows)
    for make in (M.tree_estimator, lambda: M.boosted_estimator(max_iter=3), lambda: M.forest_estimator(3)):
        assert predictions(make().with_layout(source).fit(rows), rows) == pytest.approx(predictions(make().fit(rows), rows))


def test_equal_rows_are_added_up_once(rows):
    thrice = rows.unionAll(rows).unionAll(rows)
    sizes = []
    for df in (rows, thrice):
        with M.tree_estimator().with_layout(source_of(rows)).binned(df) as ready:
            sums = np.concatenate([np.frombuffer(r["sums"]).reshape(3, -1) for r in ready.equal.collect()], axis=1)
        assert sums[0].sum() == df.count()
        assert sums[1].sum() == pytest.approx(df.agg(F.sum("label")).first()[0])
        sizes.append(sums.shape[1])
    assert sizes[0] == sizes[1] <= 3000
