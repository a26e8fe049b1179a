"""Merging history batches into the current table: order-free and idempotent."""

import datetime as dt
from pathlib import Path

import pytest

from shelfcast.plans import merge
from shelfcast.plans.history import current_versions
from shelfcast.plans.merge import merge_into_current

SCHEMA = ("record_id bigint, item_identifier string, outlet_identifier string, period_start date, "
          "item_outlet_sales double, loaded_at timestamp")


def t(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def history(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    rows = [
        (1, "I1", "O1", d1, 10.0, t(9)), (1, "I1", "O1", d1, 10.0, t(9)),      # exact copy
        (2, "I1", "O1", d1, 12.0, t(20)),                                      # correction
        (3, "I1", "O1", d1, None, t(20)),                                      # same load time, higher id
        (4, "I2", "O1", d2, 5.0, t(15)), (5, "I2", "O2", d2, 6.0, t(16)),
        (6, "I2", "O2", d2, 7.0, t(16, 1)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_batches_in_any_order_equal_one_merge(spark, scratch):
    h = history(spark)
    expected = as_set(current_versions(h, with_version_count=True).select(*h.columns, "version_count"))
    one = as_set(merge_into_current(spark, h, f"{scratch}/one"))
    assert one == expected
    parts = h.randomSplit([0.3, 0.3, 0.4], seed=5)
    for order in (parts, parts[::-1]):
        path = f"{scratch}/batches-{id(order)}"
        for b in order:
            out = merge_into_current(spark, b, path)
        assert as_set(out) == expected
    again = as_set(merge_into_current(spark, h, f"{scratch}/one"))
    assert again == expected


def test_winner_rules(spark, scratch):
    cur = {r["item_identifier"] + r["outlet_identifier"]: r
           for r in merge_into_current(spark, history(spark), f"{scratch}/t").collect()}
    assert cur["I1O1"]["record_id"] == 3 and cur["I1O1"]["item_outlet_sales"] is None
    assert cur["I1O1"]["version_count"] == 3
    assert cur["I2O2"]["record_id"] == 6 and cur["I2O2"]["version_count"] == 2


def test_bucket_count_is_fixed_by_the_table(spark, scratch):
    h = history(spark)
    expected = as_set(current_versions(h, with_version_count=True).select(*h.columns, "version_count"))
    first, second = h.randomSplit([0.5, 0.5], seed=11)
    path = f"{scratch}/fixed"
    merge_into_current(spark, first, path, buckets=3)
    out = merge_into_current(spark, second, path, buckets=5)
    assert as_set(out) == expected
    buckets = [int(p.name.split("=")[1]) for p in Path(path, "current").glob("load=*/*/key_bucket=*")]
    assert buckets and all(b < 3 for b in buckets)


@pytest.mark.parametrize("dies_at", ["/versions", "/current/", "/published/"])
@pytest.mark.parametrize("half_written", [False, True])
def test_dying_merge_leaves_readers_the_version_before(spark, scratch, monkeypatch, dies_at, half_written):
    h = history(spark)
    expected = as_set(current_versions(h, with_version_count=True).select(*h.columns, "version_count"))
    first, second = h.where("record_id % 2 = 0"), h.where("record_id % 2 = 1")
    open_reader = merge_into_current(spark, first, f"{scratch}/t")
    before = as_set(open_reader)
    write, publish = merge._write_partitions, merge.build_once

    def dying(df, target):
        if dies_at in target:
            if half_written:
                write(df.where("item_identifier = 'I1'"), target)
            raise RuntimeError("lost the job")
        write(df, target)

    def dying_publish(spark, path, make):
        if half_written:
            make(path.replace("/0", "/_0"))
        raise RuntimeError("lost the job")

    with monkeypatch.context() as m:
        m.setattr(merge, "_write_partitions", dying)
        if dies_at == "/published/":
            m.setattr(merge, "build_once", dying_publish)
        with pytest.raises(RuntimeError):
            merge_into_current(spark, second, f"{scratch}/t")
    assert as_set(merge.read_current(spark, f"{scratch}/t", h.columns)) == before
    assert as_set(merge_into_current(spark, second, f"{scratch}/t")) == expected
    assert as_set(open_reader) == as_set(merge.read_current(spark, f"{scratch}/t", h.columns, version=1)) == before
    assert spark.read.parquet(f"{scratch}/t/versions").count() == 6


def test_versions_are_compared(spark, scratch):
    h = history(spark)
    for batch in (h.where("record_id in (1, 4)"), h.where("record_id in (2, 3)"), h.where("record_id > 4"), h):
        merge_into_current(spark, batch, scratch)
    got = [tuple(r) for r in merge.version_summary(spark, scratch).orderBy("version").collect()]
    assert got == [(1, 2, 2, 15.0), (2, 2, 1, 5.0), (3, 3, 1, 12.0), (4, 3, 0, 12.0)]


def test_other_rows_of_a_touched_week_are_copied_without_a_shuffle(spark, scratch, monkeypatch):
    h, plans, write = history(spark), [], merge._write_partitions
    merge_into_current(spark, h.where("record_id in (4, 5)"), scratch)

    def noted(df, target):
        if "/current/" in target:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, target)

    monkeypatch.setattr(merge, "_write_partitions", noted)
    out = merge_into_current(spark, h.where("record_id = 6"), scratch)
    wide = [x for x in plans[0].splitlines() if "Exchange hashpartitioning(period_start" in x]
    assert len(wide) == 1 and "rebalance" not in plans[0].lower()
    assert {(r["record_id"], r["version_count"]) for r in out.collect()} == {(4, 1), (6, 2)}


def test_many_merges_keep_every_row_and_count(spark, scratch):
    h = history(spark)
    for i in range(merge.WHOLE_EVERY + 1):
        out = merge_into_current(spark, h.where(f"record_id = {i % 6 + 1}"), scratch)
    assert as_set(out) == as_set(current_versions(h, with_version_count=True).select(*h.columns, "version_count"))


def test_batch_without_rows_publishes_nothing(spark, scratch):
    h = history(spark)
    assert merge_into_current(spark, h.limit(0), scratch).count() == 0 == merge.latest_version(spark, scratch)
    with pytest.raises(FileNotFoundError):
        merge.read_current(spark, scratch, h.columns)
