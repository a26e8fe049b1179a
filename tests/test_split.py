"""Keyed splits do not depend on layout; random splits keep their share."""

import math

from pyspark.sql import functions as F

from shelfcast.operators.split import keyed_split, random_membership, stable_layout, with_bucket


def test_keyed_split_is_layout_free_disjoint_and_complete(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "record_id")
    a = {r[0] for r in with_bucket(df, ["record_id"]).where("in_training").select("record_id").collect()}
    shuffled = df.repartition(7).orderBy(F.rand(3))
    b = {r[0] for r in keyed_split(shuffled, ["record_id"])[0].select("record_id").collect()}
    hold = {r[0] for r in keyed_split(shuffled, ["record_id"])[1].select("record_id").collect()}
    assert a == b
    assert not (b & hold) and len(b | hold) == 5000
    assert abs(len(b) / 5000 - 0.8) < 4 * math.sqrt(0.16 / 5000)


def test_bucket_matches_known_value(spark):
    df = spark.createDataFrame([(10001750,), (10002615,)], "record_id bigint")
    got = {r["record_id"]: r["bucket"] for r in with_bucket(df, ["record_id"]).collect()}
    assert got == {10001750: 9725, 10002615: 7726}


def test_random_membership_repeats_on_fixed_layout(spark):
    df = stable_layout(spark.range(0, 4000).withColumnRenamed("id", "record_id"), ["record_id"], 8)
    a = random_membership(df).collect()
    b = random_membership(df).collect()
    assert sorted(a) == sorted(b)
    share = sum(r["in_training"] for r in a) / len(a)
    assert abs(share - 0.8) <= 4 * math.sqrt(0.16 / len(a))
