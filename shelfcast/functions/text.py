"""Normal form of category text, for finding spelling variants.

Spark has no Unicode normalisation function, so the normal form runs in a
vectorised pandas UDF.  Callers apply it to distinct values only (after an
aggregation), never to every row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _normal_form_fn():
    # Built in a closure so the UDF ships by value and workers need not
    # import this package.
    import unicodedata

    def normal_form(value):
        """NFKC, format characters (category Cf, e.g. zero-width space)
        removed, runs of white space (no-break space included) made one
        space, trimmed, case-folded."""
        if value is None:
            return None
        text = unicodedata.normalize("NFKC", value)
        text = "".join(ch for ch in text if unicodedata.category(ch) != "Cf")
        return " ".join(text.split()).casefold()

    return normal_form


normal_form = _normal_form_fn()


def _make_udf():
    fn = _normal_form_fn()

    def normal_forms(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return F.pandas_udf(normal_forms, StringType())


normal_form_udf = _make_udf()
