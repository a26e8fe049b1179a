"""Merging batches of sales history into a persistent current-version table.

State lives in tables partitioned by week (``period_start``, part of the key)
and a hash bucket of item and outlet, so every version of a key sits in one
partition:

* ``versions``: every distinct ``record_id`` ever merged; rows are only added;
* ``current``: one row per key, the winning version plus ``version_count``, in
  parts that are written once, one for each merge that touched a partition;
* ``published``: one small table for each state of the current table, naming
  the parts that make it up.

A merge adds the batch's new versions, writes the winners of the touched
partitions beside the existing parts, and then publishes the new list of parts by
one rename.  Winners are chosen anew for the batch's keys only; the other rows of a touched
partition are copied where they lie, without a shuffle.  Readers see the state before or the state after, never a mixture,
and can go back to earlier ones.  Untouched partitions are shared by both, not copied.

Winner and distinct count are order-free, so any split of the history into
batches, in any order, gives the same table, and merging a batch twice changes
no contents.  A merge that dies at any point leaves the published state as it was;
merging its batch again completes it.  One merge at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.history import current_versions
from shelfcast.session import build_once, folder_names, move_folder, path_exists
from shelfcast.spec import SALES_KEY

PARTITION_COL = "period_start"
BUCKET_COL = "key_bucket"
#: Hash buckets per week of a new table.  A late row replaces one bucket of its
#: week, so large tables should ask for more: about one per four million rows a week.
BUCKETS = 1
#: Keys that a batch shares with the table are told apart by so many hash values: a
#: bounded number to broadcast, and few enough other keys that have one in common.
KEY_SLOTS = 2**23
#: Copied rows leave a partition in one file more than before, so every so many versions it is written from scratch.
WHOLE_EVERY = 8
PART_SCHEMA = f"version int, load string, added_in int, {PARTITION_COL} date, {BUCKET_COL} int"


def _write_partitions(df: DataFrame, target: str) -> None:
    """Add ``df``, of which few tasks hold rows of the same partition, to ``target``."""
    df.write.mode("append").partitionBy(PARTITION_COL, BUCKET_COL).option("compression", "zstd").parquet(target)


def _by_place(df: DataFrame) -> DataFrame:
    """Each partition of the tables in one task.  All versions of a key and all copies of a record are
    there then, so that finding them and writing the partition shuffle nothing again."""
    return df.repartition(PARTITION_COL, BUCKET_COL)


def table_buckets(spark: SparkSession, table_dir: str, requested: int) -> int:
    """The bucket count recorded with the table; a new table records ``requested``."""
    layout = f"{table_dir}/_layout"
    if not path_exists(spark, layout):
        part = f"{layout}-{uuid.uuid4().hex[:12]}"
        spark.createDataFrame([(requested,)], "buckets int").coalesce(1).write.json(part)
        move_folder(spark, part, layout)
    return int(spark.read.json(layout).first()["buckets"])


def key_bucket(key=SALES_KEY, buckets: int = 1):
    """Bucket of a key from its item and outlet (the week is the other
    partition level), so every version of a key lands in one partition."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in key if c != PARTITION_COL]), F.lit(buckets)).cast("int")


def latest_version(spark: SparkSession, table_dir: str) -> int:
    """The number of the newest published state, 0 if there is none."""
    return max((int(name) for name in folder_names(spark, f"{table_dir}/published") if name.isdigit()), default=0)


def _parts(spark: SparkSession, table_dir: str, version: int) -> list:
    return spark.read.schema(PART_SCHEMA).parquet(f"{table_dir}/published/{version:08d}").collect() if version else []


def _publish(spark: SparkSession, table_dir: str, load: str, touched: list) -> None:
    """Make the parts of ``load`` take the place of earlier ones of the same partitions."""
    version = latest_version(spark, table_dir)
    parts = {(p[PARTITION_COL], p[BUCKET_COL]): (p["load"], p["added_in"]) for p in _parts(spark, table_dir, version)}
    parts |= {tuple(place): (load, version + 1) for place in touched}
    rows = [(version + 1, *part, *place) for place, part in parts.items()]
    table = spark.createDataFrame(rows, PART_SCHEMA).coalesce(1)
    build_once(spark, f"{table_dir}/published/{version + 1:08d}", table.write.parquet)


def merge_into_current(
    spark: SparkSession,
    batch: DataFrame,
    table_dir: str,
    key=SALES_KEY,
    columns: list[str] | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Merge ``batch`` (sales-history rows) into the tables under ``table_dir``
    and return the current table: the history columns of each key's winner
    and ``version_count``.  ``buckets`` lays out a new table; an existing one
    keeps its own count.  A batch without rows publishes nothing."""
    columns = columns or batch.columns
    versions_dir = f"{table_dir}/versions"
    buckets = table_buckets(spark, table_dir, buckets)
    batch = batch.select(*columns).withColumn(BUCKET_COL, key_bucket(key, buckets))
    places = batch.select(PARTITION_COL, BUCKET_COL).distinct()
    touched = places.collect()
    if touched:
        def within(rows: DataFrame, chosen: list) -> DataFrame:
            rows = rows.where(F.col(PARTITION_COL).isin([r[0] for r in chosen]) & F.col(BUCKET_COL).isin([*{r[1] for r in chosen}]))
            return rows.join(F.broadcast(spark.createDataFrame(chosen, places.schema)), [PARTITION_COL, BUCKET_COL], "left_semi")

        def stored(chosen: list = touched) -> DataFrame:
            return within(spark.read.schema(batch.schema).parquet(versions_dir), chosen).select(*columns, BUCKET_COL)

        # Rows of an outlet share its attributes, so tables and shuffles are smaller with these side by side.
        order = [PARTITION_COL, BUCKET_COL, *(c for c in reversed(key) if c != PARTITION_COL)]
        record = [PARTITION_COL, BUCKET_COL, "record_id"]
        new = _by_place(batch).dropDuplicates(record)
        if path_exists(spark, versions_dir):
            new = new.join(_by_place(stored().select(record)), record, "left_anti")
        _write_partitions(new.select(*columns, BUCKET_COL).sortWithinPartitions(order), versions_dir)
        version, load = latest_version(spark, table_dir), uuid.uuid4().hex
        held = {(p[PARTITION_COL], p[BUCKET_COL]): p for p in _parts(spark, table_dir, version)} if (version + 1) % WHOLE_EVERY else {}
        old, fresh = [r for r in touched if tuple(r) in held], [r for r in touched if tuple(r) not in held]
        changed = stored(fresh) if fresh else None
        if old:
            slot = F.pmod(F.xxhash64(*key), F.lit(KEY_SLOTS)).alias("slot")
            met = F.broadcast(within(batch, old).select(slot).distinct())
            again = stored(old).select("*", slot).join(met, "slot", "left_semi").drop("slot")
            changed = changed.unionAll(again) if fresh else again
        current = current_versions(_by_place(changed), order, with_version_count=True)
        if old:
            rows = _read_parts(spark, table_dir, [held[tuple(r)] for r in old]).select(*current.columns, slot)
            current = current.unionAll(rows.join(met, "slot", "left_anti").drop("slot"))
        _write_partitions(current, f"{table_dir}/current/load={load}")
        _publish(spark, table_dir, load, touched)
    elif not latest_version(spark, table_dir):
        return batch.select(*columns, F.lit(0).cast("long").alias("version_count"))
    return read_current(spark, table_dir, columns)


def _read_parts(spark: SparkSession, table_dir: str, parts: list) -> DataFrame:
    root = f"{table_dir}/current"
    weeks = [p[PARTITION_COL] or "__HIVE_DEFAULT_PARTITION__" for p in parts]
    paths = [f"{root}/load={p['load']}/{PARTITION_COL}={week}/{BUCKET_COL}={p[BUCKET_COL]}" for p, week in zip(parts, weeks)]
    return spark.read.option("basePath", root).parquet(*paths)


def read_current(spark: SparkSession, table_dir: str, columns: list[str], version: int | None = None) -> DataFrame:
    """The current table as last published, or as published under ``version``.
    Later merges don't change what the result reads."""
    parts = _parts(spark, table_dir, version or latest_version(spark, table_dir))
    if not parts:
        raise FileNotFoundError(f"nothing has been published below {table_dir}")
    return _read_parts(spark, table_dir, parts).select(*columns, "version_count")


def version_summary(spark: SparkSession, table_dir: str, key=SALES_KEY, value: str = "item_outlet_sales") -> DataFrame:
    """For every published version its ``keys``, its ``changed_keys`` (new, or held
    by another record than in the version before) and the ``total`` of ``value``.

    However many versions share a part, it is read only for its totals and its records.  As a
    later version is never replaced by an earlier one, a key changes in the first part that
    holds its record."""
    published = spark.read.schema(PART_SCHEMA).parquet(f"{table_dir}/published/*")
    place = ["load", PARTITION_COL, BUCKET_COL]
    added = published.where(F.col("version") == F.col("added_in")).select(*place, "added_in")
    rows = spark.read.parquet(f"{table_dir}/current")
    parts = rows.groupBy(*place).agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"))
    totals = published.join(parts, place).groupBy("version").agg(F.sum("rows").alias("keys"), F.sum("total").alias("total"))
    # A hash of the key keeps apart what the record's number may not.
    record = rows.select(*place, "record_id", F.xxhash64(*key).alias("key")).join(F.broadcast(added), place)
    first = record.groupBy("record_id", "key").agg(F.min("added_in").alias("version"))
    changed = first.groupBy("version").agg(F.count(F.lit(1)).alias("changed_keys"))
    return totals.join(changed, "version", "left").select("version", "keys", F.coalesce("changed_keys", F.lit(0)).alias("changed_keys"), "total")
