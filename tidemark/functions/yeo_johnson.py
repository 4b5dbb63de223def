"""Maximum-likelihood fit of the Yeo-Johnson transform to one set of values."""

from __future__ import annotations

import math

import numpy as np

GOLDEN = (math.sqrt(5) - 1) / 2
LARGEST_EXPONENT = 300.0


def transformed(x: np.ndarray, lam: float) -> tuple[np.ndarray, float, float]:
    """The transform of x as ``shape, scale, base``: it equals ``base + exp(scale) * shape``.

    Strong transforms squeeze all values into the last digits of one number, or
    overflow. Values of one sign are therefore measured from the one that moves
    most, and huge ones from their largest exponent, which keeps their spread exact.
    """
    if x.max() <= 0 and x.min() < 0:
        shape, scale, base = transformed(-x, 2 - lam)
        return -shape, scale, -base
    logs = np.log1p(np.abs(x))
    if x.min() >= 0:
        anchor = float(logs.max() if lam > 0 else logs.min())
        return growth(logs - anchor, lam), lam * anchor, float(growth(np.array([anchor]), lam)[0])
    rate = np.where(x >= 0, lam, 2 - lam)
    top = float((rate * logs).max())
    if top < LARGEST_EXPONENT:
        return np.where(x >= 0, growth(logs, lam), -growth(logs, 2 - lam)), 0.0, 0.0
    shape = (np.exp(rate * logs - top) - math.exp(-top)) / np.where(rate == 0, 1.0, rate)
    return np.where(x >= 0, shape, -shape), top, 0.0


def growth(t: np.ndarray, rate: float) -> np.ndarray:
    """``(exp(rate * t) - 1) / rate``, which is t at rate 0."""
    with np.errstate(over="ignore"):
        return t if rate == 0 else np.expm1(rate * t) / rate


def fit_yeo_johnson(x: np.ndarray) -> tuple[float, float, float]:
    """Lambda of the greatest likelihood, and the mean and population deviation it gives.

    The likelihood has a single peak and falls on both sides of it for values that
    are not all equal, so the search first widens a bracket until it holds the peak,
    wherever that is, and then narrows it by golden sections.
    """
    weight = float(np.sum(np.sign(x) * np.log1p(np.abs(x))))

    def likelihood(lam: float) -> float:
        shape, scale, _ = transformed(x, lam)
        spread = float(shape.std())
        return -len(x) * (math.log(spread) + scale) + (lam - 1) * weight if spread > 0 else -math.inf

    low, high, step = 0.0, 2.0, 1.0
    middle = likelihood(1.0)
    centre = 1.0
    while True:
        below, above = likelihood(low), likelihood(high)
        if max(below, above) <= middle:
            break
        step *= 2
        centre, middle = (low, below) if below > above else (high, above)
        low, high = centre - step, centre + step
    a, b = high - GOLDEN * (high - low), low + GOLDEN * (high - low)
    at_a, at_b = likelihood(a), likelihood(b)
    while high - low > 1e-10 * max(1.0, abs(low)) and low < a < b < high:
        if at_a >= at_b:
            high, b, at_b = b, a, at_a
            a = high - GOLDEN * (high - low)
            at_a = likelihood(a)
        else:
            low, a, at_a = a, b, at_b
            b = low + GOLDEN * (high - low)
            at_b = likelihood(b)
    lam = (low + high) / 2
    shape, scale, base = transformed(x, lam)
    size = math.exp(min(scale, 709.0))
    return lam, base + size * float(shape.mean()), size * float(shape.std())
