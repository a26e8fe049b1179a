"""Testing models the way they are used: fitted on what was known at a past date,
judged by the sales that followed.

``known_versions`` finds the versions that were current at any of several dates
in one aggregation over the history, so that more dates cost no more scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.evaluate import r2_many
from shelfcast.operators.features import fit_vocabulary, slot_layout
from shelfcast.operators.linear import fit_family, layout_of
from shelfcast.plans.history import ORDER_COLS, needed_columns, split_labelled
from shelfcast.plans.scoring import fit_unit, scorable_split
from shelfcast.spec import RETAIL_SPEC, SALES_KEY, FeatureSpec

#: Days after the date of a backtest whose sales are forecast: weeks that begin up to 13 weeks on.
HORIZON_DAYS = 90


def _midnight(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def known_versions(history: DataFrame, dates: Sequence[dt.date], spec: FeatureSpec = RETAIL_SPEC) -> DataFrame:
    """Every version that was its key's latest at the start (UTC) of one of
    ``dates``, with those dates in ``known_on``.  Each version appears once."""
    rows = needed_columns(history, spec)
    rest = [c for c in rows.columns if c not in SALES_KEY and c not in ORDER_COLS]
    version = F.struct(*ORDER_COLS, *rest)
    latest = [F.max(F.when(F.col("loaded_at") <= _midnight(d), version)).alias(f"v{i}") for i, d in enumerate(dates)]
    keys = rows.where(F.col("loaded_at") <= _midnight(max(dates))).groupBy(*SALES_KEY).agg(*latest)
    held = [F.struct(F.lit(d).alias("day"), F.col(f"v{i}").alias("version")) for i, d in enumerate(dates)]
    keys = keys.select(*SALES_KEY, F.array(*held).alias("held"))
    versions = keys.select("*", F.explode(F.array_distinct(F.transform("held", lambda x: x["version"]))).alias("version"))
    days = F.transform(F.filter("held", lambda x: x["version"] == F.col("version")), lambda x: x["day"])
    return versions.where(F.col("version").isNotNull()).select(*SALES_KEY, "version.*", days.alias("known_on"))


def backtest(known: DataFrame, sales: DataFrame, day: dt.date, spec: FeatureSpec = RETAIL_SPEC) -> dict:
    """Least squares and the 5-tree forest, fitted on the labelled versions of
    ``known`` that were current on ``day`` and scored on those rows of ``sales``
    (labelled, with ``period_start``) that begin on ``day`` or in the weeks after it.

    Rows with a category that the training rows lack are counted as ``unseen_rows``
    and not scored.  Without training rows nothing can be scored."""
    train = split_labelled(known.where(F.array_contains("known_on", F.lit(day))), spec)[0]
    until = day + dt.timedelta(days=HORIZON_DAYS)
    test = sales.where(F.col("period_start").between(F.lit(day), F.lit(until)))
    vocab = fit_vocabulary(train, spec.categorical)
    training_rows, test_rows = sum(vocab.counts[0]), test.count()
    found = {"as_of": day, "training_rows": training_rows, "test_rows": test_rows, "unseen_rows": test_rows, "least_squares_r2": None, "forest_r2": None}
    if not training_rows:
        return found
    scored, _ = scorable_split(test, vocab, spec, keys=spec.keys, keep=("label",))
    line = fit_family(train, {"line": (0.0, 0.0)}, layout=layout_of(slot_layout(vocab, spec)))["line"]
    forest = fit_unit(train, spec, vocab=vocab)
    both = forest.transform(scored).withColumnRenamed("prediction", "forest").withColumn("least_squares", line.column_expr())
    scores = r2_many(both, {"least_squares_r2": "least_squares", "forest_r2": "forest"}, rows_name="rows").collect()
    return found | {"unseen_rows": test_rows - scores[0]["rows"]} | {r["model"]: r["r2"] for r in scores}
