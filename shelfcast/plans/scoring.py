"""The fitted unit (encoders plus a forest) and scoring of unlabelled rows.

A request is scorable when its predictors are non-null and every category
value is in the training vocabulary.  The check is one projection: the
training indexer, set to ``keep``, maps unknown values to index ``k``, so no
join against the vocabulary is needed and the rows are never shuffled.
Unscorable rows go to a quarantine table with the reason.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.features import (
    HANDLE_ERROR,
    HANDLE_KEEP,
    Vocabulary,
    featurizer,
    fit_vocabulary,
    indexer_model,
    slot_layout,
)
from shelfcast.operators.linear import fit_family, layout_of
from shelfcast.operators.models import forest_estimator
from shelfcast.session import build_once
from shelfcast.operators.split import stable_layout
from shelfcast.operators.trees import HistogramLearner
from shelfcast.plans.experiments import CANDIDATES, LINEAR_PENALTIES
from shelfcast.plans.history import first_null_column
from shelfcast.plans.prepare import layout_partitions
from shelfcast.spec import RETAIL_SPEC, FeatureSpec


def scorable_split(
    requests: DataFrame,
    vocab: Vocabulary,
    spec: FeatureSpec = RETAIL_SPEC,
    keys: Sequence[str] = ("request_id",),
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Scorable rows ``(keys, keep, predictors)`` and quarantined rows with ``reason``
    (``null_predictor`` before ``unseen_category``)."""
    passthrough = [*keys, *[c for c in keep if c not in keys and c not in spec.predictors]]
    base = requests.select(*passthrough, *spec.predictors)
    idx = indexer_model(vocab, spec, HANDLE_KEEP).transform(base)
    unseen = F.lit(False)
    for c in spec.categorical:
        unseen = unseen | (F.col(spec.index_col(c)) >= F.lit(vocab.size(c)))
    null_col = first_null_column(spec.predictors)
    reason = (
        F.when(null_col.isNotNull(), F.lit("null_predictor"))
        .when(unseen, F.lit("unseen_category"))
    )
    tagged = idx.withColumn("reason", reason)
    scorable = tagged.where(F.col("reason").isNull()).select(*passthrough, *spec.predictors)
    quarantine = tagged.where(F.col("reason").isNotNull()).select(*passthrough, *spec.predictors, "reason")
    return scorable, quarantine


def numbers_present_split(requests: DataFrame, spec: FeatureSpec = RETAIL_SPEC,
                          keys: Sequence[str] = ("request_id",)) -> tuple[DataFrame, DataFrame]:
    """Rows whose numeric predictors are all non-null, and the rest with a reason."""
    missing = first_null_column(spec.numeric)
    tagged = requests.select(*keys, *spec.predictors).withColumn(
        "reason", F.when(missing.isNotNull(), F.lit("null_number"))
    )
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def fit_unit(
    labelled: DataFrame,
    spec: FeatureSpec = RETAIL_SPEC,
    estimator=None,
    vocab: Vocabulary | None = None,
    handle_invalid: str = HANDLE_ERROR,
) -> PipelineModel:
    """Fit vocabularies, encoders and a regressor (default: 5 trees of depth 5)
    as one ``PipelineModel`` on ``labelled`` (keys, ``label``, predictors).

    Rows are laid out by key before the fit so the seeded bootstrap repeats."""
    if estimator is None:
        estimator = forest_estimator(num_trees=5, max_depth=5)
    keys = list(spec.keys)
    data = labelled
    if keys:
        data = stable_layout(labelled, keys, layout_partitions(labelled))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if vocab is None:
            vocab = fit_vocabulary(data, spec.categorical)
        feats = featurizer(data, spec, vocab, handle_invalid)
        if isinstance(estimator, HistogramLearner):
            indexes = [(c, spec.index_col(c), vocab.size(c)) for c in spec.categorical]
            estimator = estimator.with_layout(layout_of(slot_layout(vocab, spec, handle_invalid), indexes))
        return Pipeline(stages=[*feats.stages, estimator]).fit(data)
    finally:
        data.unpersist()


def refit_candidate(labelled: DataFrame, name: str, vocab: Vocabulary, spec: FeatureSpec = RETAIL_SPEC) -> PipelineModel:
    """One of the compared models, fitted on all of ``labelled`` with the settings it
    was compared with, as a unit that can be saved and scores raw rows."""
    if name not in LINEAR_PENALTIES:
        return fit_unit(labelled, spec, CANDIDATES[name](), vocab)
    layout = layout_of(slot_layout(vocab, spec))
    fit = fit_family(labelled, {name: LINEAR_PENALTIES[name]}, layout=layout)[name]
    return PipelineModel(stages=[fit.as_stage()])


def score(unit: PipelineModel, df: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Apply a fitted unit; keep ``keep`` and ``prediction``.  A pure projection:
    no shuffle and no Python evaluation."""
    return unit.transform(df).select(*[c for c in keep if c in df.columns], "prediction")


def unit_fingerprint(*parts) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:16]


def load_or_fit_unit(path: str, fit) -> tuple[PipelineModel, bool]:
    """Reuse the unit saved at ``path`` if a finished save exists; otherwise fit
    it with ``fit()`` and save it.  Returns the unit and whether it was loaded."""
    fitted = []

    def save(folder: str) -> None:
        fitted.append(fit())
        fitted[0].save(folder)

    build_once(SparkSession.active(), path, save)
    return (fitted[0], False) if fitted else (PipelineModel.load(path), True)
