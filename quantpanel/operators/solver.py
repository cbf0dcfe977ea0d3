"""Dense convex quadratic programs for one portfolio problem.

Used inside a grouped Pandas function: each group is one account's problem
with at most ``max_assets`` assets, so the matrices are tiny (about a hundred
variables) and a primal-dual interior-point method converges in a few dozen
Newton steps to high accuracy.

Solves ``minimize 1/2 z'Pz + q'z  subject to  Az = b, Gz <= h``.
"""

from __future__ import annotations

import numpy as np


def solve_qp(P, q, A, b, G, h, tol: float = 1e-10, max_iter: int = 200,
             accept: float = 1e-8):
    """Mehrotra predictor-corrector interior-point method.

    Stops when the scaled dual residual, the primal residuals and the mean
    complementarity gap are all below ``tol``.  Near the optimum the Newton
    system grows ill-conditioned and later steps can lose accuracy, so the
    iterate with the smallest error seen is kept and returned; it counts as
    converged when that error is below ``accept``.

    Returns ``(z, converged)``.
    """
    n, m, p = P.shape[0], G.shape[0], A.shape[0]
    z = np.zeros(n)
    y = np.zeros(p)
    s = np.maximum(h - G @ z, 1.0)
    lam = np.ones(m)
    scale = max(1.0, np.abs(q).max(initial=0.0), np.abs(h).max(initial=0.0))
    best_z, best_err = z, np.inf
    for _ in range(max_iter):
        r_d = P @ z + q + A.T @ y + G.T @ lam
        r_p = A @ z - b
        r_g = G @ z + s - h
        mu = s @ lam / m
        err = max(np.linalg.norm(r_d, np.inf) / scale, np.linalg.norm(r_p, np.inf),
                  np.linalg.norm(r_g, np.inf), mu)
        if err < best_err:
            best_z, best_err = z, err
        if err < tol:
            return z, True
        d = lam / s
        K = np.zeros((n + p, n + p))
        K[:n, :n] = P + G.T @ (d[:, None] * G) + 1e-14 * np.eye(n)
        K[:n, n:] = A.T
        K[n:, :n] = A

        def step(r_c):
            rhs = np.concatenate([-r_d - G.T @ (d * (r_g - r_c / lam)), -r_p])
            sol = np.linalg.solve(K, rhs)
            dz, dy = sol[:n], sol[n:]
            dlam = d * (G @ dz + r_g - r_c / lam)
            ds = (-r_c - s * dlam) / lam
            return dz, dy, dlam, ds

        def max_step(v, dv):
            neg = dv < 0
            return min(1.0, float(np.min(-v[neg] / dv[neg]))) if neg.any() else 1.0

        try:
            dz, dy, dlam, ds = step(s * lam)
        except np.linalg.LinAlgError:  # singular: no step from here leads on
            break
        a_aff = min(max_step(s, ds), max_step(lam, dlam))
        mu_aff = (s + a_aff * ds) @ (lam + a_aff * dlam) / m
        sigma = (mu_aff / mu) ** 3
        dz, dy, dlam, ds = step(s * lam + ds * dlam - sigma * mu)
        alpha = 0.99 * min(max_step(s, ds), max_step(lam, dlam))
        z, y, lam, s = z + alpha * dz, y + alpha * dy, lam + alpha * dlam, s + alpha * ds
    return best_z, best_err < accept


def mean_variance(mu, sigma, w_prev, sector_ids, risk_aversion=10.0, lower=0.0, upper=0.10,
                  sector_cap=0.5, sector_penalty=1000.0, turnover_penalty=10.0):
    """Weights maximizing ``mu'w - l w'Sw - c sum_k (e_k^2 + e_k) - t |w - w_prev|_1``
    with ``sum w = 1`` and bounds, ``e_k`` the excess of sector ``k`` over the
    cap.  Returns ``None`` when the bounds cannot sum to one."""
    n = len(mu)
    if n * lower > 1.0 + 1e-12 or n * upper < 1.0 - 1e-12:
        return None
    sectors = sorted(set(sector_ids))
    k = len(sectors)
    S = np.zeros((k, n))
    for j, sec in enumerate(sector_ids):
        S[sectors.index(sec), j] = 1.0
    nv = 2 * n + k
    P = np.zeros((nv, nv))
    P[:n, :n] = 2.0 * risk_aversion * sigma
    P[2 * n:, 2 * n:] = 2.0 * sector_penalty * np.eye(k)
    q = np.concatenate([-mu, turnover_penalty * np.ones(n), sector_penalty * np.ones(k)])
    A = np.zeros((1, nv))
    A[0, :n] = 1.0
    b = np.array([1.0])
    I, Z = np.eye(n), np.zeros((n, n))
    rows = [
        (np.hstack([-I, Z, np.zeros((n, k))]), -lower * np.ones(n)),
        (np.hstack([I, Z, np.zeros((n, k))]), upper * np.ones(n)),
        (np.hstack([I, -I, np.zeros((n, k))]), w_prev),
        (np.hstack([-I, -I, np.zeros((n, k))]), -w_prev),
        (np.hstack([np.zeros((k, 2 * n)), -np.eye(k)]), np.zeros(k)),
        (np.hstack([S, np.zeros((k, n)), -np.eye(k)]), sector_cap * np.ones(k)),
    ]
    G = np.vstack([r[0] for r in rows])
    h = np.concatenate([r[1] for r in rows])
    z, ok = solve_qp(P, q, A, b, G, h)
    return z[:n] if ok else None


def ridge_weights(mu, sigma, ridge=10.0, lower=0.0, upper=0.10):
    """``pinv(sigma + ridge I) mu`` clipped to the bounds and divided by its
    sum; ``None`` when every entry clips to zero."""
    x = np.linalg.pinv(sigma + ridge * np.eye(len(mu))) @ mu
    x = np.clip(x, lower, upper)
    total = x.sum()
    if total == 0:
        return None
    return x / total
