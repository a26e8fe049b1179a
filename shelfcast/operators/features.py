"""Category vocabularies, indexing, one-hot blocks and vector assembly.

A vocabulary ranks each categorical column's values by frequency (ties by
code-point order) in one aggregation over all categorical columns at once.
The ranked values become a stock ``StringIndexerModel``, followed by a
``OneHotEncoderModel`` (``k`` values give ``k - 1`` slots, the rarest value
none) and a ``VectorAssembler`` in the predictor order.  The chain is a plain
``PipelineModel``, so it scores batch or streaming DataFrames, saves and
reloads, and evaluates inside Spark's generated code with no Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.spec import FeatureSpec

# The indexer's two ways with unknown or null values: fail the job, or map
# them to one extra index k (an all-zero block after one-hot encoding).
HANDLE_ERROR = "error"
HANDLE_KEEP = "keep"


def value_counts(df: DataFrame, cols: Sequence[str], counted: str | None = None) -> DataFrame:
    """``(column_name, value, row_count)`` for every non-null value of ``cols``.  If
    the rows of ``df`` are counts already, ``counted`` names the column that holds them;
    values whose counts add up to nothing are left out.

    The columns are unpivoted and counted in one hash aggregation; partial
    counts are combined map-side, so the shuffle carries one row per distinct
    value and task."""
    given = [counted] if counted else []
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols], *given).unpivot(
        given, list(cols), "column_name", "value"
    )
    counts = (
        long.where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg((F.sum(counted) if counted else F.count(F.lit(1))).alias("row_count"))
    )
    return counts.where("row_count > 0") if counted else counts


def vocabulary_table(df: DataFrame, cols: Sequence[str], counted: str | None = None) -> DataFrame:
    """Rank values per column: index 0 for the most frequent, ties by code point.

    The ranking window partitions by column name over already-aggregated
    counts, so each window holds one column's distinct values only."""
    w = Window.partitionBy("column_name").orderBy(F.desc("row_count"), F.asc("value"))
    return value_counts(df, cols, counted).withColumn(
        "category_index", (F.row_number().over(w) - 1).cast("int")
    )


@dataclass(frozen=True)
class Vocabulary:
    """Ranked category values per column, as fitted on labelled rows."""

    columns: tuple[str, ...]
    labels: tuple[tuple[str, ...], ...]
    counts: tuple[tuple[int, ...], ...]

    def size(self, column: str) -> int:
        return len(self.labels[self.columns.index(column)])

    def values(self, column: str) -> tuple[str, ...]:
        return self.labels[self.columns.index(column)]

    def rows(self):
        for c, labels, counts in zip(self.columns, self.labels, self.counts):
            for i, (v, n) in enumerate(zip(labels, counts)):
                yield (c, v, int(n), i)


def fit_vocabulary(df: DataFrame, cols: Sequence[str], counted: str | None = None) -> Vocabulary:
    """Fit the vocabularies of ``cols`` in one pass (``counted`` as in ``value_counts``).

    Only the ranked distinct values reach the driver: they are the model
    state, bounded by the categories' domain, not by the row count."""
    ranked = vocabulary_table(df, cols, counted).collect()
    by_col: dict[str, list] = {c: [] for c in cols}
    for r in ranked:
        by_col[r["column_name"]].append((r["category_index"], r["value"], r["row_count"]))
    labels, counts = [], []
    for c in cols:
        entries = sorted(by_col[c])
        labels.append(tuple(v for _, v, _ in entries))
        counts.append(tuple(n for _, _, n in entries))
    return Vocabulary(tuple(cols), tuple(labels), tuple(counts))


def vocabulary_frame(spark, vocab: Vocabulary) -> DataFrame:
    """The fitted vocabulary as a DataFrame ``(column_name, value, row_count, category_index)``."""
    return spark.createDataFrame(
        list(vocab.rows()),
        "column_name string, value string, row_count bigint, category_index int",
    )


def indexer_models(vocab: Vocabulary, spec: FeatureSpec, handle_invalid: str = HANDLE_ERROR) -> list[StringIndexerModel]:
    """One stock ``StringIndexerModel`` per categorical column, holding ``vocab``."""
    return [
        StringIndexerModel.from_labels(
            list(vocab.values(c)), inputCol=c, outputCol=spec.index_col(c), handleInvalid=handle_invalid
        )
        for c in spec.categorical
    ]


def indexer_model(vocab: Vocabulary, spec: FeatureSpec, handle_invalid: str = HANDLE_ERROR) -> PipelineModel:
    """The indexers of all categorical columns as one transformer."""
    return PipelineModel(stages=indexer_models(vocab, spec, handle_invalid))


def fit_one_hot(indexed: DataFrame, spec: FeatureSpec, drop_last: bool = True):
    """One-hot encoder over the index columns; reads category counts from the
    indexer's column metadata, so fitting runs no job."""
    cols = list(spec.categorical)
    return OneHotEncoder(
        inputCols=[spec.index_col(c) for c in cols],
        outputCols=[spec.vec_col(c) for c in cols],
        dropLast=drop_last,
        handleInvalid="error",
    ).fit(indexed)


def assembler(spec: FeatureSpec, output: str = "features") -> VectorAssembler:
    """Concatenate numbers and indicator blocks in predictor order; a null or
    NaN number fails the job."""
    inputs = [spec.vec_col(c) if c in spec.categorical else c for c in spec.predictors]
    return VectorAssembler(inputCols=inputs, outputCol=output, handleInvalid="error")


def featurizer(
    df: DataFrame,
    spec: FeatureSpec,
    vocab: Vocabulary | None = None,
    handle_invalid: str = HANDLE_ERROR,
) -> PipelineModel:
    """Fitted indexer, encoder and assembler as one ``PipelineModel``.

    The vocabulary is fitted on ``df`` unless given; it is never refitted on
    the rows being scored, which would silently reorder the slots."""
    if vocab is None:
        vocab = fit_vocabulary(df, spec.categorical)
    indexers = indexer_models(vocab, spec, handle_invalid)
    encoder = fit_one_hot(PipelineModel(stages=indexers).transform(df.limit(0)), spec)
    return PipelineModel(stages=[*indexers, encoder, assembler(spec)])


def featurize(df: DataFrame, model: PipelineModel, keep: Sequence[str] = ("label",)) -> DataFrame:
    """Apply a featurizer and keep ``keep`` plus ``features``."""
    present = [c for c in keep if c in df.columns]
    return model.transform(df).select(*present, "features")


def dense_features(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace the vector column by a dense ``array<double>``."""
    return df.withColumn(features, vector_to_array(F.col(features)))


def block_width(vocab: Vocabulary, column: str, handle_invalid: str = HANDLE_ERROR) -> int:
    """Slots of one indicator block: ``k - 1``, or ``k`` when unknowns are kept."""
    k = vocab.size(column)
    return k if handle_invalid == HANDLE_KEEP else k - 1


def slot_layout(vocab: Vocabulary, spec: FeatureSpec, handle_invalid: str = HANDLE_ERROR) -> list[tuple]:
    """``(slot, source_column, category, is_binary)`` for every vector position."""
    out, slot = [], 0
    for c in spec.predictors:
        if c in spec.categorical:
            values = vocab.values(c)
            for i in range(block_width(vocab, c, handle_invalid)):
                out.append((slot, c, values[i], True))
                slot += 1
        else:
            out.append((slot, c, None, False))
            slot += 1
    return out


def feature_width(vocab: Vocabulary, spec: FeatureSpec, handle_invalid: str = HANDLE_ERROR) -> int:
    return len(slot_layout(vocab, spec, handle_invalid))


def slot_layout_frame(spark, vocab: Vocabulary, spec: FeatureSpec, handle_invalid: str = HANDLE_ERROR) -> DataFrame:
    return spark.createDataFrame(
        slot_layout(vocab, spec, handle_invalid),
        "slot int, source_column string, category string, is_binary boolean",
    )


def index_frame(df: DataFrame, vocab: Vocabulary, spec: FeatureSpec, keys: Sequence[str],
                handle_invalid: str = HANDLE_ERROR) -> DataFrame:
    """Keys and one integer index per categorical column."""
    idx = indexer_model(vocab, spec, handle_invalid).transform(df)
    return idx.select(*keys, *[F.col(spec.index_col(c)).cast("int").alias(spec.index_col(c))
                               for c in spec.categorical])


def set_slots(indexed: DataFrame, vocab: Vocabulary, spec: FeatureSpec, keys: Sequence[str]) -> DataFrame:
    """``(keys, column_name, slot)`` for each row and column whose block has a set slot.

    Index ``i`` sets slot ``i`` of a ``k - 1`` wide block; the rarest value
    (index ``k - 1``) sets none.  A column with a single value has no block
    and is rejected."""
    for c in spec.categorical:
        if vocab.size(c) < 2:
            raise ValueError(f"column {c!r} has a single category; its indicator block would be empty")
    long = indexed.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(spec.index_col(c)).alias("slot"),
                     F.lit(vocab.size(c) - 1).alias("width"))
            for c in spec.categorical
        ])).alias("_b"),
    )
    return long.where(F.col("_b.slot") < F.col("_b.width")).select(
        *keys, F.col("_b.column_name").alias("column_name"), F.col("_b.slot").cast("int").alias("slot")
    )
