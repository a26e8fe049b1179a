"""Exact linear models by NumPy, to compare fits with."""

import numpy as np


def numpy_minimisers(x, y):
    """Exact minimisers of the penalised objective on standardised slots, by
    NumPy: least-norm least squares, ridge closed form, lasso by coordinate descent."""
    mu, sd, my, sy = x.mean(0), x.std(0), y.mean(), y.std()
    keep = sd > 0
    z = (x[:, keep] - mu[keep]) / sd[keep]
    yc = y - my
    n = len(y)
    gram, cov = z.T @ z / n, z.T @ yc / n
    out = {"least_squares": np.linalg.lstsq(z, yc, rcond=1e-10)[0],
           "ridge_10": np.linalg.solve(gram + (10.0 / sy) * np.eye(len(cov)), cov)}
    w = np.zeros(len(cov))
    for _ in range(100000):
        biggest = 0.0
        for j in range(len(w)):
            rho = cov[j] - gram[j] @ w + gram[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - 13.0, 0.0) / gram[j, j]
            biggest, w[j] = max(biggest, abs(new - w[j])), new
        if biggest < 1e-13:
            break
    out["lasso_13"] = w
    result = {}
    for name, wz in out.items():
        full = np.zeros(x.shape[1])
        full[keep] = wz / sd[keep]
        result[name] = (full, my - mu @ full)
    return result
