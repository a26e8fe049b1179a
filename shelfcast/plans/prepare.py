"""Labelled rows, encoded and split once, shared by many model fits.

``prepare`` runs the common front half of every experiment: the keyed split,
vocabularies on the labelled rows, and the featurizer.  Encoding is a cheap
projection applied on the fly.  Learners that draw bootstrap samples need
their training rows in a fixed order to draw the same ones on every run: with
``seeded`` these rows are laid out by a hash of the row key, sorted, and
persisted until ``release``.  Everything else reads ``labelled`` itself, so
results computed from it stay valid afterwards and repeat no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.features import (
    HANDLE_ERROR,
    Vocabulary,
    featurizer,
    fit_vocabulary,
    slot_layout,
)
from shelfcast.operators.linear import SlotLayout, layout_of
from shelfcast.operators.split import stable_layout, with_bucket
from shelfcast.spec import DEFAULT_SEED, RETAIL_SPEC, FeatureSpec


#: Rows per partition of a fixed layout, once the session's partition count is outgrown.
LAYOUT_ROWS = 2_000_000


@dataclass
class Prepared:
    spec: FeatureSpec
    vocab: Vocabulary
    featurizer: PipelineModel
    data: DataFrame
    train: DataFrame
    holdout: DataFrame
    laid: DataFrame | None = None

    @property
    def layout(self) -> SlotLayout:
        indexes = [(c, self.spec.index_col(c), self.vocab.size(c)) for c in self.spec.categorical]
        return layout_of(slot_layout(self.vocab, self.spec), indexes)

    def release(self) -> None:
        if self.laid is not None:
            self.laid.unpersist()


def layout_partitions(rows: DataFrame) -> int:
    """Partition count of a fixed layout: the session's own, or more for large inputs."""
    configured = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, math.ceil(rows.count() / LAYOUT_ROWS))


def prepare(
    labelled: DataFrame,
    spec: FeatureSpec = RETAIL_SPEC,
    split_keys: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
    vocab: Vocabulary | None = None,
    handle_invalid: str = HANDLE_ERROR,
    keep: Sequence[str] = (),
    seeded: bool = True,
) -> Prepared:
    """Encode ``labelled`` (keys, ``label``, predictors) and split it by key.

    The vocabulary is fitted on all labelled rows unless given.  Output rows
    hold the keys, ``keep`` columns, the raw predictors, their category
    indices, ``label``, ``bucket``, ``in_training`` and ``features``.
    ``labelled`` is read several times and should be a stored table."""
    keys = list(spec.keys)
    split_keys = list(split_keys) if split_keys is not None else keys
    split = with_bucket(labelled, split_keys, seed)
    if vocab is None:
        vocab = fit_vocabulary(labelled, spec.categorical)
    model = featurizer(labelled, spec, vocab, handle_invalid)
    index_cols = [spec.index_col(c) for c in spec.categorical]
    cols = dict.fromkeys([*keys, *keep, *spec.predictors, *index_cols, "label", "bucket", "in_training",
                          "features"])
    # Spark moves no filter below the encoders, so each side is chosen before it is encoded.
    data, train, holdout = (model.transform(rows).select(*cols) for rows in (
        split, split.where(F.col("in_training")), split.where(~F.col("in_training"))))
    if not seeded:
        return Prepared(spec, vocab, model, data, train, holdout)
    laid = stable_layout(split.where(F.col("in_training")), keys or split_keys, layout_partitions(labelled))
    laid = laid.persist(StorageLevel.MEMORY_AND_DISK)
    return Prepared(spec, vocab, model, data, model.transform(laid).select(*cols), holdout, laid)
