"""Seasonal ARIMA errors with a weather regression, for one short series.

This is the per-group helper that the forecasting jobs run inside
``applyInPandas``: each call sees one route's daily series (hundreds of
rows, bounded by the calendar), never the taps.

Model, with D(L) = (1 - L)^d (1 - L^s)^D applied to y and to the exogenous
columns X:

    D(L) y_t = c + D(L) X_t b + v_t
    phi(L) Phi(L^s) v_t = theta(L) Theta(L^s) e_t

Parameters are estimated by conditional sum of squares (pre-sample errors
zero, Box and Jenkins) with Levenberg-Marquardt steps. Stationarity and invertibility are not enforced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Order:
    p: int
    d: int
    q: int
    sp: int = 0
    sd: int = 0
    sq: int = 0
    s: int = 12
    trend: bool = True

    def n_arma(self) -> int:
        return self.p + self.q + self.sp + self.sq


def diff_poly(d: int, sd: int, s: int) -> np.ndarray:
    """Coefficients of (1 - L)^d (1 - L^s)^sd, lag 0 first."""
    poly = np.array([1.0])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    for _ in range(sd):
        seasonal = np.zeros(s + 1)
        seasonal[0], seasonal[s] = 1.0, -1.0
        poly = np.convolve(poly, seasonal)
    return poly


def _lag_poly(coefs, seasonal, s: int, sign: float) -> np.ndarray:
    a = np.concatenate([[1.0], sign * np.asarray(coefs, float)])
    b = np.zeros(s * len(seasonal) + 1)
    b[0] = 1.0
    for i, c in enumerate(seasonal):
        b[s * (i + 1)] = sign * c
    return np.convolve(a, b)


def _inverse(poly: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` coefficients of 1 / poly(L), for a polynomial that begins with 1.

    Each turn doubles the known coefficients: what they leave of the product with
    ``poly`` beyond 1 gives the next ones."""
    psi = np.ones(1)
    while len(psi) < n and len(poly) > 1:
        known = len(psi)
        rest = np.convolve(psi, poly)[known : 2 * known]
        psi = np.concatenate([psi, -np.convolve(psi, rest)[:known]])
    return psi[:n]


def _apply(poly: np.ndarray, x: np.ndarray) -> np.ndarray:
    """sum_i poly[i] x[t - i] for every t (NaN where the lags run out)."""
    out = np.full(x.shape, np.nan)
    k = len(poly) - 1
    if len(x) > k:
        acc = np.zeros((len(x) - k,) + x.shape[1:])
        for i, c in enumerate(poly):
            if c != 0.0:
                acc = acc + c * x[k - i : len(x) - i]
        out[k:] = acc
    return out


class Model:
    def __init__(self, order: Order, n_exog: int):
        self.order = order
        self.k = n_exog
        self.dpoly = diff_poly(order.d, order.sd, order.s)

    def n_params(self) -> int:
        return int(self.order.trend) + self.k + self.order.n_arma()

    def unpack(self, theta):
        o, i = self.order, 0
        c = 0.0
        if o.trend:
            c, i = theta[0], 1
        b = theta[i : i + self.k]
        i += self.k
        ar, i = theta[i : i + o.p], i + o.p
        sar, i = theta[i : i + o.sp], i + o.sp
        ma, i = theta[i : i + o.q], i + o.q
        sma = theta[i : i + o.sq]
        return c, b, _lag_poly(ar, sar, o.s, -1.0), _lag_poly(ma, sma, o.s, 1.0)

    def _recursion(self, theta, y: np.ndarray, x: np.ndarray):
        """What the residuals are made of: v_t, and the series of 1 / m(L), up to the length of ``y``."""
        c, b, a, m = self.unpack(theta)
        v = _apply(self.dpoly, y) - c - (_apply(self.dpoly, x) @ b if self.k else 0.0)
        start = len(self.dpoly) - 1 + len(a) - 1
        return np.nan_to_num(v), a, start, _inverse(m, len(y))

    def errors(self, theta, y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, int]:
        """Residuals e_t over the whole series (0 before they are defined) and
        the first index where they are."""
        v, a, start, psi = self._recursion(theta, y, x)
        return self._filtered(v, a, start, psi), start

    @staticmethod
    def _filtered(v: np.ndarray, a: np.ndarray, start: int, psi: np.ndarray) -> np.ndarray:
        e = np.zeros(len(v))
        if start < len(v):
            e[start:] = np.convolve(psi, _apply(a, v)[start:])[: len(v) - start]
        return e

    def slopes(self, theta, y: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The derivative of each residual from the first defined one on, by each parameter."""
        o, n = self.order, len(y)
        v, a, start, psi = self._recursion(theta, y, x)
        e = self._filtered(v, a, start, psi)
        first = self.k + int(o.trend)
        ar, sar, ma, sma = np.split(theta[first:], np.cumsum([o.p, o.sp, o.q]))
        u = [np.full(n, -a.sum())] if o.trend else []
        u += list(-_apply(a, np.nan_to_num(_apply(self.dpoly, x))).T) if self.k else []

        def lagged(series: np.ndarray, lag: int, poly: np.ndarray) -> np.ndarray:
            return np.convolve(np.concatenate([np.zeros(lag), series]), poly)[:n]

        one = np.zeros(0)
        u += [-lagged(v, i + 1, _lag_poly(one, sar, o.s, -1.0)) for i in range(o.p)]
        u += [-lagged(v, o.s * (i + 1), _lag_poly(ar, one, o.s, -1.0)) for i in range(o.sp)]
        u += [-lagged(e, i + 1, _lag_poly(one, sma, o.s, 1.0)) for i in range(o.q)]
        u += [-lagged(e, o.s * (i + 1), _lag_poly(ma, one, o.s, 1.0)) for i in range(o.sq)]
        return np.column_stack([np.convolve(psi, own[start:])[: n - start] for own in u]) if u else np.zeros((n - start, 0))

    def fit(self, y: np.ndarray, x: np.ndarray, most_steps: int = 1000):
        """Parameters, noise variance and AIC at the least sum of squares.

        Steps go on until none lowers the sum any more by a millionth. ValueError if that takes
        more than ``most_steps``, or if the series is too short for the order."""
        theta = np.zeros(self.n_params())
        # Start the regression part from least squares on the differenced data.
        w = _apply(self.dpoly, y)
        ok = ~np.isnan(w)
        cols = ([np.ones(ok.sum())] if self.order.trend else []) + (
            [_apply(self.dpoly, x)[ok][:, j] for j in range(self.k)] if self.k else []
        )
        if cols:
            A = np.column_stack(cols)
            theta[: A.shape[1]] = np.linalg.lstsq(A, w[ok], rcond=None)[0]

        def resid(th):
            with np.errstate(all="ignore"):
                e, start = self.errors(th, y, x)
            return e[start:]

        r = resid(theta)
        if len(r) <= self.n_params() + 2:
            raise ValueError("series too short for this order")
        sse = float(r @ r)
        lam, finished = 1e-3, not len(theta)
        for _ in range(most_steps):
            if finished:
                break
            J = self.slopes(theta, y, x)
            g = J.T @ r
            H = J.T @ J
            finished = True
            while lam < 1e12:
                step = np.linalg.solve(H + lam * (np.diag(np.diag(H)) + 1e-9 * np.eye(len(theta))), -g)
                rc = resid(theta + step)
                with np.errstate(all="ignore"):
                    sc = float(rc @ rc)
                if np.isfinite(sc) and sc < sse:
                    finished = sse - sc <= 1e-6 * sse
                    theta, r, sse = theta + step, rc, sc
                    lam = max(lam / 10.0, 1e-9)
                    break
                lam *= 4.0
        if not finished:
            raise ValueError("fit did not converge")
        n = len(r)
        sigma2 = sse / n
        if not np.isfinite(sigma2) or not np.all(np.isfinite(theta)):
            raise ValueError("fit did not converge to finite values")
        aic = n * np.log(max(sigma2, 1e-300)) + 2 * (len(theta) + 1)
        return theta, sigma2, aic

    def one_step(self, theta, y: np.ndarray, x: np.ndarray) -> np.ndarray:
        """One-step-ahead predictions y_t - e_t, each from actual values before t."""
        e, start = self.errors(theta, y, x)
        pred = y - e
        pred[:start] = np.nan
        return pred

    def forecast(self, theta, y: np.ndarray, x: np.ndarray, x_future: np.ndarray) -> np.ndarray:
        """Multi-step forecasts for the rows of ``x_future``; future errors are zero."""
        c, b, a, m = self.unpack(theta)
        e, _ = self.errors(theta, y, x)
        steps = len(x_future)
        n = len(y)
        yy = np.concatenate([y, np.zeros(steps)])
        ee = np.concatenate([e, np.zeros(steps)])
        xx = np.vstack([x, x_future]) if self.k else None
        z = _apply(self.dpoly, xx) if self.k else None
        w = _apply(self.dpoly, yy)
        reg = c + (z @ b if self.k else np.zeros(len(yy)))
        v = w - reg
        for t in range(n, n + steps):
            vt = -sum(a[i] * v[t - i] for i in range(1, len(a)) if t - i >= 0 and np.isfinite(v[t - i]))
            vt += sum(m[j] * ee[t - j] for j in range(1, len(m)) if t - j >= 0)
            v[t] = vt
            wt = reg[t] + vt
            yy[t] = wt - sum(self.dpoly[i] * yy[t - i] for i in range(1, len(self.dpoly)))
            w[t] = wt
        return yy[n:]

    def term_names(self, exog_names) -> list[str]:
        o = self.order
        names = (["const"] if o.trend else []) + list(exog_names)
        names += [f"ar.L{i + 1}" for i in range(o.p)] + [f"ar.S.L{o.s * (i + 1)}" for i in range(o.sp)]
        names += [f"ma.L{i + 1}" for i in range(o.q)] + [f"ma.S.L{o.s * (i + 1)}" for i in range(o.sq)]
        return names
