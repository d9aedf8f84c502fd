"""The small feed-forward network used for availability curves.

Layout of ``weights`` (for layers such as ``[1, 15, 10, 5, 1]``): for each
unit of the next layer the weights hold its bias, then one weight per unit of
the previous layer, in order; units are taken in order, layer after layer.
Hidden units apply the logistic function, the output unit is linear.

The forward pass and its gradient are NumPy code run inside grouped pandas
functions, for fitting and for scoring alike, so both use one definition.
An unrolled Column-expression version was measured about 20 times slower
under whole-stage code generation (its fused method is too large for the
JIT), and network inputs here are few per region, so it is not offered.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

LAYERS = (1, 15, 10, 5, 1)


def n_weights(layers=LAYERS) -> int:
    """Number of weights and biases of a network with these layer sizes."""
    return sum((layers[i - 1] + 1) * layers[i] for i in range(1, len(layers)))


def usable(layers_col="layers", weights_col="weights", layers=LAYERS) -> Column:
    """True when the stored layers equal ``layers`` and the weights fit them with no null."""
    lay = F.col(layers_col) if isinstance(layers_col, str) else layers_col
    w = F.col(weights_col) if isinstance(weights_col, str) else weights_col
    expected = F.array(*[F.lit(n) for n in layers])
    return F.coalesce(
        (lay == expected)
        & (F.size(w) == n_weights(layers))
        & F.forall(w, lambda v: v.isNotNull()),
        F.lit(False),
    )


# ---------------------------------------------------------------- NumPy side

def unpack(weights: np.ndarray, layers=LAYERS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split a flat weight vector into (bias[n_out], matrix[n_out, n_in]) per layer."""
    out, off = [], 0
    for li in range(1, len(layers)):
        n_in, n_out = layers[li - 1], layers[li]
        block = weights[off: off + n_out * (n_in + 1)].reshape(n_out, n_in + 1)
        out.append((block[:, 0], block[:, 1:]))
        off += n_out * (n_in + 1)
    return out


def forward(weights: np.ndarray, x: np.ndarray, layers=LAYERS) -> np.ndarray:
    """Network output for a vector of scalar inputs."""
    h = np.asarray(x, dtype=float).reshape(-1, 1)
    params = unpack(np.asarray(weights, dtype=float), layers)
    for li, (b, m) in enumerate(params):
        z = h @ m.T + b
        h = z if li == len(params) - 1 else 1.0 / (1.0 + np.exp(-z))
    return h[:, 0]


def error_and_gradient(weights, x, count, sum_y, sum_yy, layers=LAYERS):
    """Half sum of squared errors and its gradient for grouped rows.

    Rows with equal input are given as (x, count, sum of y, sum of y^2), so
    0.5 * sum (y - f(x))^2 = 0.5 * sum_x (count f^2 - 2 f sum_y + sum_yy),
    with the same gradient as the ungrouped rows.
    """
    params = unpack(weights, layers)
    acts = [np.asarray(x, dtype=float).reshape(-1, 1)]
    for li, (b, m) in enumerate(params):
        z = acts[-1] @ m.T + b
        acts.append(z if li == len(params) - 1 else 1.0 / (1.0 + np.exp(-z)))
    f = acts[-1][:, 0]
    err = 0.5 * float(np.sum(count * f * f - 2.0 * f * sum_y + sum_yy))
    delta = (count * f - sum_y).reshape(-1, 1)
    grads = []
    for li in range(len(params) - 1, -1, -1):
        b, m = params[li]
        a_in = acts[li]
        grads.append(np.concatenate([delta.sum(axis=0)[:, None], delta.T @ a_in], axis=1).ravel())
        if li > 0:
            delta = (delta @ m) * a_in * (1.0 - a_in)
    grad = np.concatenate(grads[::-1])
    return err, grad


def fit_rprop(x, count, sum_y, sum_yy, seed: int, threshold: float = 0.05,
              max_steps: int = 100000, layers=LAYERS):
    """Resilient backpropagation with weight backtracking (Riedmiller and Braun, 1993).

    Starts from standard-normal weights drawn from ``seed`` and stops when
    every partial derivative of the half squared error is below ``threshold``
    in absolute value, or after ``max_steps`` steps.
    Returns (weights, steps, converged, error).
    """
    rng = np.random.default_rng(seed)
    w = rng.standard_normal(n_weights(layers))
    step = np.full_like(w, 0.1)
    prev_grad = np.zeros_like(w)
    prev_dw = np.zeros_like(w)
    eta_plus, eta_minus, step_max, step_min = 1.2, 0.5, 50.0, 1e-10
    err, grad = error_and_gradient(w, x, count, sum_y, sum_yy, layers)
    steps = 0
    converged = bool(np.all(np.abs(grad) < threshold))
    while not converged and steps < max_steps:
        sign = prev_grad * grad
        pos, neg = sign > 0, sign < 0
        step = np.where(pos, np.minimum(step * eta_plus, step_max), step)
        step = np.where(neg, np.maximum(step * eta_minus, step_min), step)
        dw = np.where(neg, -prev_dw, -np.sign(grad) * step)
        w = w + dw
        grad_used = np.where(neg, 0.0, grad)
        prev_dw = np.where(neg, 0.0, dw)
        prev_grad = grad_used
        err, grad = error_and_gradient(w, x, count, sum_y, sum_yy, layers)
        steps += 1
        converged = bool(np.all(np.abs(grad) < threshold))
    return w, steps, converged, err
