"""Which columns are the label, the predictors and the keys of a table."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeatureSpec:
    """Describes a regression table.

    ``predictors`` is the fixed feature order; numeric and categorical
    predictors may interleave.  ``categorical`` names the predictors that are
    encoded as indicator blocks.  ``keys`` pass through every projection so
    that predictions can be traced back to their rows.
    """

    label: str
    predictors: tuple[str, ...]
    categorical: tuple[str, ...]
    keys: tuple[str, ...] = field(default_factory=tuple)

    def __post_init__(self):
        unknown = [c for c in self.categorical if c not in self.predictors]
        if unknown:
            raise ValueError(f"categorical columns {unknown} are not predictors")
        if len(set(self.predictors)) != len(self.predictors):
            raise ValueError("predictors must be distinct")

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c in self.predictors if c not in self.categorical)

    def index_col(self, column: str) -> str:
        return f"{column}_index"

    def vec_col(self, column: str) -> str:
        return f"{column}_vec"

    def with_keys(self, *keys: str) -> "FeatureSpec":
        return FeatureSpec(self.label, self.predictors, self.categorical, tuple(keys))


# The retail sales layout: visibility, item type, price, outlet, location tier
# and outlet type, in that order, predicting the item's sales at the outlet.
RETAIL_SPEC = FeatureSpec(
    label="item_outlet_sales",
    predictors=(
        "item_visibility",
        "item_type",
        "item_mrp",
        "outlet_identifier",
        "outlet_location_type",
        "outlet_type",
    ),
    categorical=("item_type", "outlet_identifier", "outlet_location_type", "outlet_type"),
    keys=("record_id",),
)

# The key of one sales figure: an item at an outlet in one week.
SALES_KEY = ("item_identifier", "outlet_identifier", "period_start")

# Seed of the original experiments, used for splits and every random learner.
DEFAULT_SEED = 12345
