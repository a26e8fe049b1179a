"""Single-step operators over DataFrames: projections, splits, encoders, learners, metrics."""
