"""Linear models that give every value of one column a weight of its own, however
many values there are.

The objective is that of :mod:`shelfcast.operators.linear`.  A square matrix over all
slots would not fit anywhere, but no two values of a column meet in a row: once
the other weights are given, each value's weight follows from the sums over its own rows.
So the values are eliminated.  What is left is a system as wide as the other
slots, whose matrix is a sum over the values, taken by the executors.

* Least squares: one such sum gives the minimisers, a second one the one of least norm.
* Ridge: one sum.
* Lasso: which values have a weight depends on the other weights, so the sum is
  repeated until they agree (Newton steps on a piecewise quadratic function).  Of
  equally good solutions it takes the one of least norm over the other slots.

The driver holds matrices of the other slots only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.linear import EIGEN_CUTOFF, LinearFit, Moments, SlotLayout, column_moments, dot_expr, solve_standardised

MAX_STEPS = 100


def value_sums(rows: DataFrame, column: str, features: str = "features", label: str = "label") -> DataFrame:
    """For each value of ``column``: its rows ``n``, the sums of their feature
    vectors and of their labels.  Rows are combined before the shuffle."""
    return rows.groupBy(column).agg(
        F.count(F.lit(1)).alias("n"), Summarizer.metrics("sum").summary(F.col(features))["sum"].alias("sums"),
        F.sum(label).alias("total"))


@dataclass(frozen=True)
class _Scale:
    """The other slots and the label about their means, slots that vary in units of
    their deviation."""

    m: Moments

    @property
    def keep(self) -> np.ndarray:
        return self.m.sd[:-1] > 1e-12 * np.maximum(1.0, np.abs(self.m.mean[:-1]))

    def gram(self) -> np.ndarray:
        """Products of ``[1, slots, label]`` over all rows, divided by their number."""
        keep, sy = self.keep, self.m.sd[-1]
        p = int(keep.sum())
        out = np.eye(p + 2)
        out[1:-1, 1:-1] = np.nan_to_num(self.m.corr[:-1, :-1][np.ix_(keep, keep)])
        np.fill_diagonal(out, 1.0)
        out[1:-1, -1] = out[-1, 1:-1] = np.nan_to_num(self.m.corr[:-1, -1][keep]) * sy
        out[-1, -1] = sy * sy
        return out


def _sum_products(sums: DataFrame, scale: _Scale, weigh: Callable) -> np.ndarray:
    """``Σ u v vᵀ`` over the values, where ``weigh(n, v)`` gives the weights ``u`` and the
    vectors for a block of values with ``n`` rows and scaled sums ``v = [n, slots, label]``."""
    keep, mean, sd = scale.keep, scale.m.mean, scale.m.sd
    width = int(keep.sum()) + 2

    def partial(batches):
        out = np.zeros((width, width))
        for batch in batches:
            if not batch.num_rows:
                continue
            n = batch.column("n").to_numpy().astype(float)
            x = batch.column("sums").flatten().to_numpy().reshape(len(n), -1)
            x = (x[:, keep] - n[:, None] * mean[:-1][keep]) / sd[:-1][keep]
            v = np.column_stack([n, x, batch.column("total").to_numpy() - n * mean[-1]])
            u, v = weigh(n, v)
            out += (v * u[:, None]).T @ v
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(width), pa.int32()), "products": pa.array(list(out))})

    parts = sums.select("n", vector_to_array("sums").alias("sums"), "total").mapInArrow(partial, "row int, products array<double>")
    total = parts.groupBy("row").agg(Summarizer.metrics("sum").summary(array_to_vector("products"))["sum"].alias("sum"))
    return np.array([r["sum"].toArray() for r in total.orderBy("row").collect()]).reshape(-1, width)


def _without_intercept(s: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matrix and right side of the slots' system once the intercept is eliminated, and its row."""
    first = s[0] / s[0, 0]
    rest = s - np.outer(s[0], first)
    return rest[1:-1, 1:-1], rest[1:-1, -1], first


def _least_squares(sums, scale, base):
    n_all, gram = scale.m.n, scale.gram()
    within = gram - _sum_products(sums, scale, lambda n, v: (1 / n, v)) / n_all
    vals, vecs = np.linalg.eigh(within[1:-1, 1:-1])
    free = vals <= EIGEN_CUTOFF * max(vals.max(), 1e-300)
    z = vecs[:, ~free] @ ((vecs[:, ~free].T @ within[1:-1, -1]) / vals[~free])
    base_n, base_x, base_y = base
    keep, mean, sd = scale.keep, scale.m.mean, scale.m.sd
    start = np.concatenate([[1.0], (base_x[keep] / base_n - mean[:-1][keep]) / sd[:-1][keep], [base_y / base_n - mean[-1]]])
    if free.any():
        # The weights of values are differences from the base value's mean.
        spread = _sum_products(sums, scale, lambda n, v: (n / n_all * (1 - n / n_all), v / n[:, None] - start))
        null = vecs[:, free]
        pull = spread[1:-1, -1] - spread[1:-1, 1:-1] @ z
        z = z + null @ np.linalg.solve(np.eye(null.shape[1]) + null.T @ spread[1:-1, 1:-1] @ null, null.T @ (pull - z))
    return z, start[-1] - start[1:-1] @ z


def _ridge(sums, scale, base_value, l2):
    n_all = scale.m.n

    def weigh(n, v):
        return 1 / (n + l2 * n * (1 - n / n_all)), v

    s = scale.gram() - _sum_products(sums.where(base_value), scale, weigh) / n_all
    matrix, right, first = _without_intercept(s)
    z = np.linalg.solve(matrix + l2 * np.eye(len(right)), right)
    return z, first[-1] - first[1:-1] @ z


def _lasso(sums, scale, base_value, l1):
    n_all, gram = scale.m.n, scale.gram()
    others = sums.where(base_value)

    def at(z, b):
        """The reduced products around given weights, and the objective there."""
        line = np.concatenate([[-b], -z, [1.0]])

        def weigh(n, v):
            bound = l1 * np.sqrt(n * (n_all - n))
            rest = v @ line
            active = np.abs(rest) > bound
            v = v.copy()
            v[:, -1] -= bound * np.sign(rest)
            return active / n, v

        shifted = _sum_products(others, scale, weigh) / n_all
        return gram - shifted, 0.5 * line @ (gram - shifted) @ line + l1 * np.abs(z).sum()

    z, b = solve_standardised(gram[1:-1, 1:-1], gram[1:-1, -1], l1, 0.0), 0.0
    s, cost = at(z, b)
    for _ in range(MAX_STEPS):
        matrix, right, first = _without_intercept(s)
        new = solve_standardised(matrix, right, l1, 0.0)
        step, up = new - z, first[-1] - first[1:-1] @ new - b
        if max(np.abs(step).max(initial=0.0), abs(up)) <= 1e-9 * max(1.0, scale.m.sd[-1]):
            return new, b + up
        share = 1.0
        while True:
            s, reached = at(z + share * step, b + share * up)
            if reached <= cost + 1e-12 * abs(cost) or share < 1e-6:
                break
            share /= 2
        z, b, cost = z + share * step, b + share * up, reached
    raise ArithmeticError(f"the lasso did not settle in {MAX_STEPS} steps")


def fit_wide(rows: DataFrame, sums: DataFrame, column: str, layout: SlotLayout, penalties: dict[str, tuple[float, float]],
             label: str = "label") -> tuple[dict[str, LinearFit], DataFrame]:
    """Fit ``name -> (reg, elastic_net)`` models, ``elastic_net`` being 0 or 1, on the slots of
    ``layout`` and an indicator for every value of ``column`` but the rarest.

    ``sums`` is a stored table of :func:`value_sums` over ``rows``; ``column`` must not be
    null.  Returns the models of the other slots, and a table of each value's
    weight in every model.  A prediction is the sum of both."""
    m = column_moments(rows, layout, label)
    scale, n_all, sy = _Scale(m), m.n, m.sd[-1]
    rarest = sums.orderBy("n", F.col(column).desc()).first()
    base = float(rarest["n"]), rarest["sums"].toArray(), rarest["total"]
    others = F.col(column) != F.lit(rarest[column])
    fits, weights = {}, {}
    for name, (reg, elastic_net) in penalties.items():
        if elastic_net not in (0, 1):
            raise ValueError("mixed penalties are not supported")
        l1, l2 = reg * elastic_net, reg * (1 - elastic_net) / sy if sy > 0 else 0.0
        if l1:
            z, b = _lasso(sums, scale, others, l1)
        else:
            z, b = _ridge(sums, scale, others, l2) if l2 else _least_squares(sums, scale, base)
        w = np.zeros(len(scale.keep))
        w[scale.keep] = z / m.sd[:-1][scale.keep]
        fits[name] = LinearFit(w, m.mean[-1] + b - float(m.mean[:-1] @ w), layout=layout)
        weights[name] = F.when(others, _value_weight(fits[name], n_all, l1, l2)).otherwise(0.0)
    return fits, sums.select(column, *(w.alias(name) for name, w in weights.items()))


def _value_weight(fit: LinearFit, n_all: int, l1: float, l2: float) -> Column:
    """A value's weight from its sums, given the other weights."""
    n = F.col("n").cast("double")
    rest = F.col("total") - n * fit.intercept - dot_expr("sums", fit.coefficients_array, 0.0)
    spare = F.greatest(F.abs(rest) - l1 * F.sqrt(n * (n_all - n)), F.lit(0.0))
    return F.signum(rest) * spare / (n * (1 + l2 * (1 - n / n_all)))
