"""shelfcast: regression on large retail tables, as Spark DataFrame and MLlib jobs.

The library turns raw sales history and scoring requests into feature vectors,
makes layout-independent holdout splits, fits linear and tree-based regressors,
ranks them by R², and scores unlabelled rows with a fitted pipeline.  Every
operator takes and returns DataFrames; only fitted models, vocabularies and
metrics ever reach the driver.
"""

from shelfcast.spec import FeatureSpec, RETAIL_SPEC

__all__ = ["FeatureSpec", "RETAIL_SPEC"]
