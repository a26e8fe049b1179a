"""Holdout splits.

``keyed_split`` puts a row in training when a seeded md5 bucket of its key is
below the training share.  Membership depends only on the key, so it survives
repartitioning, reordering and the arrival of other rows, and it needs no
shuffle.  ``random_split`` is Spark's ``randomSplit``, as the original
experiments used; its membership moves with the data layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.spec import DEFAULT_SEED

BUCKETS = 10000


def key_bucket(keys: Sequence[str], seed: int = DEFAULT_SEED, buckets: int = BUCKETS) -> Column:
    """First 8 hex digits of md5('<seed>|k1|k2...') as an integer, modulo ``buckets``."""
    parts = [F.col(k).cast("string") for k in keys]
    text = F.concat_ws("|", F.lit(str(seed)), *parts)
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(buckets)).cast("int")


def with_bucket(df: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED,
                train_share: float = 0.8) -> DataFrame:
    """Add ``bucket`` and ``in_training`` columns."""
    cut = int(round(train_share * BUCKETS))
    return df.withColumn("bucket", key_bucket(keys, seed)).withColumn(
        "in_training", F.col("bucket") < F.lit(cut)
    )


def keyed_split(df: DataFrame, keys: Sequence[str], seed: int = DEFAULT_SEED,
                train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Training and holdout sides of a layout-independent split."""
    cut = int(round(train_share * BUCKETS))
    b = key_bucket(keys, seed)
    return df.where(b < cut), df.where(b >= cut)


def fold_of(keys: Sequence[str], folds: int = 5, seed: int = DEFAULT_SEED) -> Column:
    """Fold number of a row for keyed k-fold cross-validation: bucket mod ``folds``."""
    return (key_bucket(keys, seed) % F.lit(folds)).cast("int")


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2),
                 seed: int = DEFAULT_SEED) -> list[DataFrame]:
    """Spark's ``randomSplit``: approximate shares, layout-dependent membership."""
    return df.randomSplit(list(weights), seed)


def random_membership(df: DataFrame, train_share: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """``in_training`` flag drawn per row with ``rand(seed)``: one pass, no shuffle.

    Like ``randomSplit``, the draw depends on partitioning and row order."""
    return df.withColumn("in_training", F.rand(seed) < F.lit(train_share))


def stable_layout(df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Fix the row layout so seeded samplers (bootstraps, random splits)
    repeat exactly: hash-partition on the key into a fixed count, then sort
    within partitions.  Costs one shuffle; use it where repeatability matters."""
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)
