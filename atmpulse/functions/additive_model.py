"""The additive trend and seasonality model, as small NumPy helpers.

The model of Taylor and Letham ("Forecasting at Scale", The American
Statistician 72(1), 2018), fitted as a maximum a posteriori estimate:

    y(t) = m + k*t + sum_j delta_j * max(t - s_j, 0) + Fourier terms + noise

with ``t`` scaled to [0, 1] over the history, ``y`` divided by its largest
absolute value, up to 25 changepoints ``s_j`` spread by row over the first
80% of the history, daily (order 4) and weekly (order 3) Fourier terms, and
priors ``m, k ~ N(0, 5)``, Fourier ``~ N(0, 10)``, ``delta ~ Laplace(0,
0.05)``, ``sigma ~ HalfNormal(0.5)``.

The model is linear in its coefficients, so the data enter the fit only
through ``X'X``, ``X'y``, ``y'y`` and ``n``, and what is solved per series is
a small penalised problem (at most 41 coefficients).
"""

from __future__ import annotations

import math

import numpy as np

DAY_SECONDS = 86_400.0

# Model settings (the published defaults of the method).
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
DAILY_ORDER = 4
WEEKLY_ORDER = 3
TREND_PRIOR_SD = 5.0
SEASONALITY_PRIOR_SD = 10.0
CHANGEPOINT_PRIOR_SCALE = 0.05
SIGMA_PRIOR_SD = 0.5
SIGMA2_FLOOR = 1e-12


def seasonal_orders(span_seconds: float, min_step_seconds: float | None) -> tuple[int, int]:
    """Daily and weekly Fourier orders for a history of this span and spacing."""
    step = min_step_seconds if min_step_seconds is not None else math.inf
    daily = DAILY_ORDER if span_seconds >= 2 * DAY_SECONDS and step < DAY_SECONDS else 0
    weekly = WEEKLY_ORDER if span_seconds >= 14 * DAY_SECONDS and step < 7 * DAY_SECONDS else 0
    return daily, weekly


def changepoint_count(n: int) -> int:
    """Number of changepoints for ``n`` history rows."""
    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    return max(0, min(N_CHANGEPOINTS, hist - 1))


def n_coefficients(n_cp: int, daily: int, weekly: int) -> int:
    return 2 + n_cp + 2 * daily + 2 * weekly


def design(epoch_s: np.ndarray, t0: float, span: float, cps: np.ndarray,
           daily: int, weekly: int) -> np.ndarray:
    """Design rows ``[1, t, (t - s_j)+, daily sin/cos, weekly sin/cos]``."""
    t = (epoch_s - t0) / span
    cols = [np.ones_like(t), t]
    if len(cps):
        cols.append(np.maximum(t[:, None] - cps[None, :], 0.0))
    days = epoch_s / DAY_SECONDS
    for period, order in ((1.0, daily), (7.0, weekly)):
        for i in range(1, order + 1):
            arg = 2.0 * math.pi * i * days / period
            cols.append(np.sin(arg))
            cols.append(np.cos(arg))
    parts = [c if c.ndim == 2 else c[:, None] for c in cols]
    return np.hstack(parts)


def _ridge_diag(n_cp: int, daily: int, weekly: int) -> np.ndarray:
    d = np.zeros(n_coefficients(n_cp, daily, weekly))
    d[0] = d[1] = 1.0 / TREND_PRIOR_SD ** 2
    d[2 + n_cp:] = 1.0 / SEASONALITY_PRIOR_SD ** 2
    return d


def _lasso_objective(S, c, mu, x):
    return 0.5 * x @ S @ x - c @ x + mu * np.abs(x).sum()


def _lasso_solved(S, c, mu, x, scale) -> bool:
    """Whether both optimality conditions hold at ``x``."""
    grad, zero = S @ x - c, x == 0
    return bool(np.all(np.abs(grad[zero]) <= mu + 1e-8 * scale)
                and np.all(np.abs(grad + mu * np.sign(x))[~zero] <= 1e-6 * scale))


def lasso_quadratic(S: np.ndarray, c: np.ndarray, mu: float, x0: np.ndarray | None = None,
                    max_iter: int = 500) -> np.ndarray:
    """Minimise ``x'Sx/2 - c'x + mu*|x|_1`` exactly (feature-sign search).

    Lee, Battle, Raina and Ng, "Efficient sparse coding algorithms", NIPS
    2006: guess the signs of the nonzero coefficients, solve the resulting
    linear system, and line-search over sign changes until both optimality
    conditions hold. Finite and exact, unlike coordinate descent on the
    badly conditioned changepoint columns.
    """
    n = len(c)
    if n == 0:
        return np.zeros(0)
    x = np.zeros(n) if x0 is None else x0.astype(float).copy()
    scale = max(1.0, float(np.abs(c).max()), mu)
    tol = 1e-10 * scale
    for _ in range(max_iter):
        grad = S @ x - c
        zero = np.where(x == 0)[0]
        theta = np.sign(x)
        if len(zero):
            i = zero[np.argmax(np.abs(grad[zero]))]
            if abs(grad[i]) > mu + tol:
                theta[i] = -np.sign(grad[i])
        for _inner in range(max_iter):
            act = np.where(theta != 0)[0]
            if len(act) == 0:
                break
            SA = S[np.ix_(act, act)]
            try:
                target = np.linalg.solve(SA, c[act] - mu * theta[act])
            except np.linalg.LinAlgError:
                target = np.linalg.lstsq(SA, c[act] - mu * theta[act], rcond=None)[0]
            old = x[act]
            if np.all(np.sign(target) == theta[act]):
                new = target
            else:
                step = target - old
                cand = [1.0]
                with np.errstate(divide="ignore", invalid="ignore"):
                    cross = -old / step
                cand += [float(a) for a in cross[np.isfinite(cross)] if 0.0 < a < 1.0]
                best, best_val = None, math.inf
                for a in cand:
                    trial = x.copy()
                    trial[act] = old + a * step
                    val = _lasso_objective(S, c, mu, trial)
                    if val < best_val:
                        best, best_val = trial[act], val
                new = best
            x[act] = new
            x[np.abs(x) <= 1e-15 * scale] = 0.0
            theta = np.sign(x)
            nz = np.where(x != 0)[0]
            g = S @ x - c
            if len(nz) == 0 or np.all(np.abs(g[nz] + mu * np.sign(x[nz])) <= 1e-8 * scale):
                break
        if _lasso_solved(S, c, mu, x, scale):
            break
    return x


def noise_variance(rss: float, n: int) -> float:
    """The sigma^2 minimising ``n log sigma + rss / (2 sigma^2) + sigma^2 / (2 s^2)``.

    Setting the derivative to zero gives ``a sigma^4 + n sigma^2 - rss = 0``
    with ``a = 1 / s^2``.
    """
    a = 1.0 / SIGMA_PRIOR_SD ** 2
    return (-n + math.sqrt(n * n + 4.0 * a * rss)) / (2.0 * a)


def solve_map(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, n_cp: int,
              daily: int, weekly: int, max_rounds: int = 200) -> tuple[np.ndarray, float, bool]:
    """MAP coefficients, noise level, and whether they settled, from the moments of one series."""
    p = len(xty)
    d = _ridge_diag(n_cp, daily, weekly)
    lam = 1.0 / CHANGEPOINT_PRIOR_SCALE
    cp = np.arange(2, 2 + n_cp)
    smooth = np.array([i for i in range(p) if not (2 <= i < 2 + n_cp)])
    sigma2 = max(yty / max(n, 1) * 0.01, 1e-6)
    theta = np.zeros(p)
    settled = False
    for _ in range(max_rounds):
        A = xtx + sigma2 * np.diag(d)
        if n_cp:
            Auu = A[np.ix_(smooth, smooth)]
            Aud = A[np.ix_(smooth, cp)]
            Add = A[np.ix_(cp, cp)]
            Auu_inv_Aud = np.linalg.solve(Auu, Aud)
            Auu_inv_bu = np.linalg.solve(Auu, xty[smooth])
            S = Add - Aud.T @ Auu_inv_Aud
            S = 0.5 * (S + S.T)
            c = xty[cp] - Aud.T @ Auu_inv_bu
            delta = lasso_quadratic(S, c, lam * sigma2, theta[cp])
            solved = _lasso_solved(S, c, lam * sigma2, delta, max(1.0, float(np.abs(c).max()), lam * sigma2))
            u = Auu_inv_bu - Auu_inv_Aud @ delta
            new = np.zeros(p)
            new[smooth] = u
            new[cp] = delta
        else:
            new, solved = np.linalg.solve(A, xty), True
        rss = max(float(yty - 2.0 * new @ xty + new @ xtx @ new), 0.0)
        new_sigma2 = max(noise_variance(rss, n), SIGMA2_FLOOR)
        # Forecasts are far coarser than these bounds; rounding keeps some fits from coming closer.
        settled = (solved and abs(new_sigma2 - sigma2) <= 1e-8 * max(sigma2, 1e-12)
                   and np.allclose(new, theta, rtol=1e-7, atol=1e-9))
        theta, sigma2 = new, new_sigma2
        if settled:
            break
    return theta, math.sqrt(sigma2), settled


def fit_series(epoch_s: np.ndarray, y: np.ndarray, most_changepoints: int = N_CHANGEPOINTS, weekly_terms: bool = True) -> dict:
    """The model of one series, its times ascending.

    It may be kept to fewer changepoints or do without the weekly terms.
    ``status`` is ``ok``; ``constant`` for a series of one value;
    ``too_few_points`` below two distinct times; ``not_converged`` when the
    last round still moved the coefficients (they are kept); or ``failed``.
    """
    n, t0, span = len(y), float(epoch_s[0]), float(epoch_s[-1] - epoch_s[0])
    steps = np.diff(epoch_s)
    daily, weekly = seasonal_orders(span, float(steps[steps > 0].min()) if span else None)
    weekly = weekly if weekly_terms else 0
    y_scale = float(np.abs(y).max())
    out = {"status": "ok", "n": n, "t0": t0, "span": span, "y_scale": y_scale, "constant": None, "changepoints": [],
           "daily_order": daily, "weekly_order": weekly, "coef": None, "sigma": None}
    if not span:
        return out | {"status": "too_few_points"}
    if y.min() == y.max():
        return out | {"status": "constant", "constant": float(y[0])}
    n_cp = min(most_changepoints, changepoint_count(n))
    last = math.floor(n * CHANGEPOINT_RANGE) - 1
    places = np.round(np.arange(1, n_cp + 1) * last / max(n_cp, 1)).astype(int)
    changepoints = (epoch_s[places] - t0) / span
    X, scaled = design(epoch_s, t0, span, changepoints, daily, weekly), y / y_scale
    return out | solved(X.T @ X, X.T @ scaled, float(scaled @ scaled), n, changepoints, daily, weekly)


def solved(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, changepoints: np.ndarray, daily: int, weekly: int) -> dict:
    """Status, changepoints, coefficients and noise level from the moments of one series."""
    try:
        coef, sigma, settled = solve_map(xtx, xty, yty, n, len(changepoints), daily, weekly)
    except (np.linalg.LinAlgError, ValueError, FloatingPointError):
        return {"status": "failed"}
    if not np.all(np.isfinite(coef)):
        return {"status": "failed"}
    return {"status": "ok" if settled else "not_converged", "changepoints": changepoints.tolist(), "coef": coef.tolist(), "sigma": sigma}


def predict(coef: np.ndarray, epoch_s: np.ndarray, t0: float, span: float, cps: np.ndarray,
            daily: int, weekly: int, y_scale: float) -> np.ndarray:
    return design(epoch_s, t0, span, cps, daily, weekly) @ coef * y_scale


def forecast(fitted: dict, epoch_s: np.ndarray) -> np.ndarray | None:
    """The values that a result of ``fit_series`` forecasts, or None without a usable model."""
    if fitted["status"] == "constant":
        return np.full(len(epoch_s), fitted["constant"])
    if fitted["coef"] is None:
        return None
    return predict(np.array(fitted["coef"]), epoch_s, fitted["t0"], fitted["span"], np.array(fitted["changepoints"]),
                   fitted["daily_order"], fitted["weekly_order"], fitted["y_scale"])
