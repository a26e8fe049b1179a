"""Penalised least squares solved exactly from distributed second moments.

MLlib's normal-equation solver falls back to quasi-Newton iterations when the
design is singular, and those stop about 1e-3 (relative) short of the
minimiser because the objective is evaluated with cancellation.  Here the
executors compute the same sufficient statistics MLlib would - feature and
label means, variances and the correlation matrix, via ``Summarizer`` and
``Correlation`` in one pass each - and the driver solves the small system
(as wide as the feature vector) exactly:

* no penalty: the minimum-norm solution in standardised coordinates, which
  is the minimiser with the least ``Σ σⱼ² wⱼ²``;
* L2 only: a direct solve of the regularised system;
* any L1 part: cyclic coordinate descent to machine precision, then the
  least-norm one of equally good solutions.

The objective is MLlib's: ``(1/2n) Σ (y − b − x·w)² + λ α Σ σⱼ |wⱼ|
+ λ (1 − α) / (2 σ_y) Σ σⱼ² wⱼ²`` with population standard deviations;
slots that never vary get weight 0.

Moments are additive once turned into raw sums, so the moments of several
disjoint row sets (cross-validation folds) are computed once each and any
union is obtained by addition or subtraction.

Prediction is a Spark expression.  When the fit knows the slot layout
(``with_layout``) and the raw predictor columns are present, it reads them
directly - numbers times weights plus one weight lookup per categorical
column - which stays in generated code; otherwise it takes the dot product
with the feature vector.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EIGEN_CUTOFF = 1e-10
CD_TOL = 1e-14
CD_MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class Moments:
    """Count, means, population standard deviations and correlations of
    ``[x_1 .. x_p, y]``, the label last."""

    n: int
    mean: np.ndarray
    sd: np.ndarray
    corr: np.ndarray
    nonzeros: np.ndarray

    def sums(self) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """``(n, Σ v, Σ v vᵀ, non-zero counts)`` over the rows."""
        cov = np.nan_to_num(self.corr) * np.outer(self.sd, self.sd)
        return self.n, self.n * self.mean, self.n * (cov + np.outer(self.mean, self.mean)), self.nonzeros

    @staticmethod
    def from_sums(n: int, s1: np.ndarray, s2: np.ndarray, nonzeros: np.ndarray) -> "Moments":
        """Moments from raw sums.  A column with no non-zero value is exactly 0;
        a variance within rounding of zero (from subtracting sums) is 0."""
        empty = nonzeros <= 0
        s1 = np.where(empty, 0.0, s1)
        s2 = s2.copy()
        s2[empty, :] = 0.0
        s2[:, empty] = 0.0
        mean = s1 / n
        cov = s2 / n - np.outer(mean, mean)
        var = np.diag(cov).copy()
        var[var <= 1e-12 * np.maximum(np.diag(s2) / n, 1e-300)] = 0.0
        sd = np.sqrt(np.maximum(var, 0.0))
        with np.errstate(divide="ignore", invalid="ignore"):
            corr = cov / np.outer(sd, sd)
        corr[~np.isfinite(corr)] = np.nan
        np.fill_diagonal(corr, np.where(sd > 0, 1.0, np.nan))
        return Moments(n, mean, sd, np.clip(corr, -1.0, 1.0), nonzeros)

    def __add__(self, other: "Moments") -> "Moments":
        a, b = self.sums(), other.sums()
        return Moments.from_sums(*(x + y for x, y in zip(a, b)))

    def __sub__(self, other: "Moments") -> "Moments":
        a, b = self.sums(), other.sums()
        return Moments.from_sums(*(x - y for x, y in zip(a, b)))


def moments(df: DataFrame, features: str = "features", label: str = "label") -> Moments:
    """One ``Summarizer`` pass and one ``Correlation`` pass over ``[features, label]``."""
    xy = VectorAssembler(inputCols=[features, label], outputCol="_xy",
                         handleInvalid="error").transform(df.select(features, label))
    s = xy.select(Summarizer.metrics("count", "mean", "variance", "numNonZeros")
                  .summary(F.col("_xy")).alias("s")).first()["s"]
    n = int(s["count"])
    if n == 0:
        raise ValueError("cannot fit a linear model on no rows")
    mean = s["mean"].toArray()
    sd = np.sqrt(np.maximum(s["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0), 0.0))
    corr = Correlation.corr(xy, "_xy", "pearson").first()[0].toArray()
    return Moments(n, mean, sd, corr, s["numNonZeros"].toArray())


def _sql_text(value: str) -> str:
    """A text literal.  Signs other than letters and digits are written by their code."""
    return "'" + "".join(c if c.isascii() and c.isalnum() else f"\\U{ord(c):08x}" for c in value) + "'"


def dot_expr(features: str, weights: np.ndarray, intercept: float) -> Column:
    """``intercept + features · weights`` over the vector column."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    prods = F.zip_with(vector_to_array(F.col(features)), w, lambda a, b: a * b)
    return F.aggregate(prods, F.lit(float(intercept)), lambda acc, v: acc + v)


@dataclass(frozen=True)
class SlotLayout:
    """Which raw column feeds each slot: ``(slot, column, category or None)``.
    Categories without a slot (the rarest value, unknown values) weigh 0.

    ``indexes`` optionally names, per categorical column, the column holding
    its category index and the vocabulary size ``k``; weights are then read
    from an array by index instead of being looked up by value."""

    slots: tuple[tuple[int, str, str | None], ...]
    indexes: tuple[tuple[str, str, int], ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(c for _, c, _ in self.slots))


class LinearFit:
    """A fitted linear model: ``coefficients``, ``intercept`` and ``transform``."""

    def __init__(self, coefficients: np.ndarray, intercept: float, features: str = "features",
                 prediction: str = "prediction", layout: SlotLayout | None = None):
        self.coefficients_array = np.asarray(coefficients, dtype=float)
        self.intercept = float(intercept)
        self.features = features
        self.prediction = prediction
        self.layout = layout

    @property
    def coefficients(self):
        from pyspark.ml.linalg import DenseVector

        return DenseVector(self.coefficients_array)

    def copy(self) -> "LinearFit":
        return LinearFit(self.coefficients_array, self.intercept, self.features, self.prediction, self.layout)

    def setPredictionCol(self, name: str) -> "LinearFit":
        self.prediction = name
        return self

    def with_layout(self, layout: SlotLayout) -> "LinearFit":
        fit = self.copy()
        fit.layout = layout
        return fit

    def column_expr(self) -> Column:
        """Prediction from the raw predictor columns of the layout."""
        w = self.coefficients_array
        expr = F.lit(self.intercept)
        by_col: dict[str, list[tuple[str, float]]] = {}
        for slot, col, cat in self.layout.slots:
            if cat is None:
                expr = expr + F.col(col).cast("double") * F.lit(float(w[slot]))
            else:
                by_col.setdefault(col, []).append((cat, float(w[slot])))
        for col, pairs in by_col.items():
            pairs = [(c, v) for c, v in pairs if v != 0.0]
            if pairs:
                lookup = F.create_map(*[x for c, v in pairs for x in (F.lit(c), F.lit(v))])
                expr = expr + F.coalesce(F.element_at(lookup, F.col(col)), F.lit(0.0))
        return expr

    def as_stage(self) -> SQLTransformer:
        """The model as a stock pipeline stage over the layout's raw columns, which
        can be saved, loaded and chained like any other."""
        w, terms, weights = self.coefficients_array, [f"{self.intercept!r}D"], {}
        for slot, col, cat in self.layout.slots:
            if cat is None:
                terms.append(f"`{col}` * {float(w[slot])!r}D")
            elif w[slot]:
                weights.setdefault(col, []).append(f"{_sql_text(cat)}, {float(w[slot])!r}D")
        terms += [f"coalesce(element_at(map({', '.join(pairs)}), `{col}`), 0D)" for col, pairs in weights.items()]
        return SQLTransformer(statement=f"SELECT *, {' + '.join(terms)} AS `{self.prediction}` FROM __THIS__")

    def index_expr(self) -> Column:
        """Prediction from numeric columns and category index columns: each
        block's weights sit in an array indexed by category index (the
        rarest value and unknown values hold 0)."""
        w = self.coefficients_array
        expr = F.lit(self.intercept)
        blocks: dict[str, list[float]] = {}
        for slot, col, cat in self.layout.slots:
            if cat is None:
                expr = expr + F.col(col).cast("double") * F.lit(float(w[slot]))
            else:
                blocks.setdefault(col, []).append(float(w[slot]))
        for col, index_col, k in self.layout.indexes:
            weights = blocks.get(col, [])
            weights = weights + [0.0] * (k + 1 - len(weights))
            table = F.array(*[F.lit(v) for v in weights])
            expr = expr + F.element_at(table, F.col(index_col).cast("int") + F.lit(1))
        return expr

    def _index_ready(self, df: DataFrame) -> bool:
        lay = self.layout
        numeric = [c for _, c, cat in lay.slots if cat is None]
        return bool(lay.indexes) and all(c in df.columns for c in numeric) and \
            all(ic in df.columns for _, ic, _ in lay.indexes)

    def transform(self, df: DataFrame) -> DataFrame:
        if self.layout is not None and self._index_ready(df):
            return df.withColumn(self.prediction, self.index_expr())
        if self.layout is not None and all(c in df.columns for c in self.layout.columns):
            return df.withColumn(self.prediction, self.column_expr())
        return df.withColumn(self.prediction, dot_expr(self.features, self.coefficients_array, self.intercept))


class ExactLinearRegression:
    """Estimator for the objective above; ``fit`` returns a :class:`LinearFit`."""

    def __init__(self, reg: float = 0.0, elastic_net: float = 0.0, features: str = "features",
                 label: str = "label", prediction: str = "prediction"):
        self.reg, self.alpha = float(reg), float(elastic_net)
        self.features, self.label, self.prediction = features, label, prediction

    def moments(self, df: DataFrame) -> Moments:
        return moments(df, self.features, self.label)

    def fit(self, df: DataFrame) -> LinearFit:
        return self.fit_from(self.moments(df))

    def fit_from(self, m: Moments) -> LinearFit:
        """Solve from precomputed moments; several penalties can share one pass."""
        p = len(m.mean) - 1
        mx, my, sx, sy = m.mean[:p], m.mean[p], m.sd[:p], m.sd[p]
        keep = sx > 1e-12 * np.maximum(1.0, np.abs(mx))
        w = np.zeros(p)
        if sy > 0 and keep.any():
            R = np.nan_to_num(m.corr[:p, :p][np.ix_(keep, keep)])
            np.fill_diagonal(R, 1.0)
            c = np.nan_to_num(m.corr[:p, p][keep]) * sy
            wz = solve_standardised(R, c, self.reg * self.alpha, self.reg * (1 - self.alpha) / sy)
            w[keep] = wz / sx[keep]
        b = my - float(mx @ w)
        return LinearFit(w, b, self.features, self.prediction)


def _least_norm_solve(A: np.ndarray, b: np.ndarray) -> np.ndarray:
    vals, vecs = np.linalg.eigh(A)
    cut = EIGEN_CUTOFF * max(vals.max(), 1e-300)
    inv = np.where(vals > cut, 1.0 / np.where(vals > cut, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ b))


def _cd_sweeps(R, c, l1, diag, z, grad, sweeps):
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(len(z)):
            rho = -(grad[j] - R[j, j] * z[j])
            new = math.copysign(max(abs(rho) - l1, 0.0), rho) / diag[j] if diag[j] > 0 else 0.0
            d = new - z[j]
            if d != 0.0:
                grad += R[:, j] * d
                z[j] = new
                biggest = max(biggest, abs(d) * math.sqrt(diag[j]))
        if biggest < CD_TOL * max(1.0, float(np.abs(c).max())):
            return True
    return False


def solve_standardised(R: np.ndarray, c: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Minimise ``½ zᵀRz − cᵀz + l1‖z‖₁ + ½ l2‖z‖²``; of several minimisers
    (``l2 = 0`` and a singular ``R``) the one of least norm.

    With an L1 part, coordinate descent finds the active set and signs; the
    stationarity equations on that set are then solved exactly and accepted
    once the optimality conditions hold for every coordinate.  Raises
    ``ArithmeticError`` if no minimiser is reached."""
    if l1 == 0.0:
        return _least_norm_solve(R + l2 * np.eye(len(c)), c)
    z = _lasso_solve(R, c, l1, l2)
    return z if l2 > 0.0 else _least_norm_tie(R, c, l1, z)


def _lasso_solve(R: np.ndarray, c: np.ndarray, l1: float, l2: float) -> np.ndarray:
    p = len(c)
    z = np.zeros(p)
    grad = -c.copy()  # R z - c, kept current
    diag = np.diag(R) + l2
    tol = 1e-10 * max(1.0, float(np.abs(c).max()))
    for _ in range(CD_MAX_SWEEPS // 50):
        if _cd_sweeps(R, c, l1, diag, z, grad, 50):
            return z
        active = z != 0.0
        if not active.any():
            continue
        signs = np.sign(z[active])
        RA = R[np.ix_(active, active)] + l2 * np.eye(int(active.sum()))
        trial = np.zeros(p)
        trial[active] = _least_norm_solve(RA, c[active] - l1 * signs)
        if np.any(np.sign(trial[active]) != signs):
            continue
        g = R @ trial + l2 * trial - c
        inactive_ok = np.all(np.abs(g[~active]) <= l1 + tol)
        active_ok = np.allclose(g[active], -l1 * signs, atol=tol)
        if inactive_ok and active_ok:
            return trial
        z[:] = trial
        grad[:] = R @ z - c
    raise ArithmeticError(f"coordinate descent did not converge in {CD_MAX_SWEEPS} sweeps")


def _least_norm_tie(R: np.ndarray, c: np.ndarray, l1: float, z: np.ndarray) -> np.ndarray:
    """The least-norm minimiser of the lasso objective, given any one of them.

    All minimisers share ``Rz`` and are non-zero only where the gradient
    reaches ``l1``, with its sign.  They differ by null vectors of ``R`` on
    those slots, so the answer is the point nearest to 0 where that flat meets
    the cone of right signs, found by Dykstra's alternating projections."""
    pull = c - R @ z
    tied = np.abs(pull) >= l1 - 1e-9 * max(1.0, float(np.abs(c).max()))
    if not z.any():
        return z
    sign = np.sign(pull[tied])
    vals, vecs = np.linalg.eigh(R[np.ix_(tied, tied)] * np.outer(sign, sign))
    null = vecs[:, vals <= EIGEN_CUTOFF * vals.max()]
    if not null.shape[1]:
        return z
    start = sign * z[tied]
    close = 1e-12 * max(1.0, float(np.abs(start).max()))
    point, excess = start - null @ (null.T @ start), np.zeros(len(start))
    for _ in range(CD_MAX_SWEEPS):
        inside = np.maximum(point + excess, 0.0)
        if np.abs(inside - point).max() <= close:
            out = np.zeros(len(z))
            out[tied] = sign * inside
            return out
        excess += point - inside
        point = start + null @ (null.T @ (inside - start))
    raise ArithmeticError(f"no least-norm solution found in {CD_MAX_SWEEPS} projections")


def fit_family(df: DataFrame, penalties: dict[str, tuple[float, float]], features: str = "features",
               label: str = "label", layout: SlotLayout | None = None,
               given: Moments | None = None) -> dict[str, LinearFit]:
    """Fit several ``name -> (reg, elastic_net)`` models from one pass of moments
    (or from ``given`` moments).  With a ``layout`` whose raw columns ``df``
    holds, the moments come from one aggregation over those columns."""
    if given is not None:
        m = given
    elif layout is not None and all(c in df.columns for c in layout.columns):
        m = column_moments(df, layout, label)
    else:
        m = moments(df, features, label)
    fits = {name: ExactLinearRegression(reg, alpha, features, label).fit_from(m)
            for name, (reg, alpha) in penalties.items()}
    if layout is not None:
        fits = {name: f.with_layout(layout) for name, f in fits.items()}
    return fits


def layout_of(slots: Sequence[tuple], indexes: Sequence[tuple[str, str, int]] = ()) -> SlotLayout:
    """Build a layout from ``(slot, source_column, category, is_binary)`` rows and
    optional ``(column, index_column, k)`` entries."""
    return SlotLayout(tuple((s, col, cat) for s, col, cat, _ in slots), tuple(indexes))


def _sum_columns(values: Sequence[str]) -> list[str]:
    pairs = [f"_p{i}_{j}" for i in range(len(values)) for j in range(i, len(values))]
    return ["_n", *(f"_{kind}{i}" for kind in "sz" for i in range(len(values))), *pairs]


def category_sums(df: DataFrame, categories: Sequence[str], values: Sequence[str], weight: str | None = None) -> DataFrame:
    """For each combination of ``categories``: rows, and over the numbers ``values``
    their sums, non-zero counts and sums of products.  Such sums are additive: a row with
    the ``weight`` -1 takes back an earlier one."""
    def total(x: Column) -> Column:
        return F.sum(x if weight is None else x * F.col(weight))

    numbers = [F.col(c).cast("double") for c in values]
    aggs = {"_n": F.lit(1)}
    for i, x in enumerate(numbers):
        aggs |= {f"_s{i}": x, f"_z{i}": (x != 0).cast("int")} | {f"_p{i}_{j}": x * numbers[j] for j in range(i, len(numbers))}
    return df.groupBy(*categories).agg(*(total(aggs[name]).alias(name) for name in _sum_columns(values)))


def column_moments(df: DataFrame, layout: SlotLayout, label: str = "label",
                   by: str | None = None) -> Moments | dict:
    """The moments of ``[slots, label]`` from the raw predictor columns, in one
    aggregation.

    A slot is a numeric column or one category of a categorical column, so
    every raw sum is a count or a sum of numbers within a group of one or two
    categorical columns.  The rows are first grouped by all categorical columns
    at once, combined map-side; ``GROUPING SETS`` over that small result (every
    single column, every pair, and the empty set) then yield the sums.  Their
    number is bounded by the category domains, not the row count.  With ``by``,
    every set is also grouped by that column and a dict ``{value: Moments}`` is
    returned."""
    numeric = [col for _, col, cat in layout.slots if cat is None]
    categorical = [c for c in layout.columns if c not in numeric]
    combined = category_sums(df, [*([by] if by is not None else []), *categorical], [*numeric, label])
    return moments_of_sums(combined, layout, label, by)


def moments_of_sums(combined: DataFrame, layout: SlotLayout, label: str = "label",
                    by: str | None = None) -> Moments | dict:
    """The moments of ``[slots, label]`` from ``category_sums`` over the layout's
    numeric columns, in its order, and the label."""
    numeric = [col for _, col, cat in layout.slots if cat is None]
    categorical = [c for c in layout.columns if c not in numeric]
    slot_of = {(col, cat): s for s, col, cat in layout.slots}
    num_slot = {col: s for s, col, cat in layout.slots if cat is None}
    p = len(layout.slots)
    values = [*numeric, label]
    pos = {**{c: num_slot[c] for c in numeric}, label: p}

    cats = [F.col(c) for c in categorical]
    sets = [[c] for c in cats] + [[a, b] for k, a in enumerate(cats) for b in cats[k + 1:]] + [[]]
    if by is not None:
        sets = [[F.col(by), *s] for s in sets]
    group_cols = ([F.col(by)] if by is not None else []) + cats
    totals = [F.sum(c).alias(c) for c in _sum_columns(values)]
    rows = combined.groupingSets(sets, *group_cols).agg(*totals, F.grouping_id().alias("_gid")).collect()

    width = len(group_cols)
    offset = 1 if by is not None else 0
    acc: dict = {}
    for r in rows:
        gid = r["_gid"]
        present = [c for k, c in enumerate(categorical) if not (gid >> (width - 1 - (k + offset))) & 1]
        key = r[by] if by is not None else None
        n_, s1, s2, nz = acc.setdefault(key, [0, np.zeros(p + 1), np.zeros((p + 1, p + 1)), np.zeros(p + 1)])
        if not present:
            acc[key][0] = r["_n"]
            for i, a in enumerate(values):
                s1[pos[a]] = r[f"_s{i}"] or 0.0
                nz[pos[a]] = r[f"_z{i}"]
                for j in range(i, len(values)):
                    v = r[f"_p{i}_{j}"] or 0.0
                    s2[pos[a], pos[values[j]]] = s2[pos[values[j]], pos[a]] = v
        elif len(present) == 1:
            s = slot_of.get((present[0], r[present[0]]))
            if s is None:
                continue
            s1[s] = s2[s, s] = nz[s] = r["_n"]
            for i, a in enumerate(values):
                s2[s, pos[a]] = s2[pos[a], s] = r[f"_s{i}"] or 0.0
        else:
            s, t = slot_of.get((present[0], r[present[0]])), slot_of.get((present[1], r[present[1]]))
            if s is not None and t is not None:
                s2[s, t] = s2[t, s] = r["_n"]
    out = {k: Moments.from_sums(v[0], v[1], v[2], v[3]) for k, v in acc.items()}
    return out if by is not None else out[None]
