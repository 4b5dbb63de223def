"""Scalers, spline fill and argument checks against NumPy brute force on small built tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import numpy as np
import pytest

from comparing import same_value
from tidemark.operators import missing, scale
from tidemark.operators.align import master_calendar

START = dt.date(2001, 1, 1)


def bars(spark, series):
    rows = [(n, START + dt.timedelta(days=i), v) for n, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "series string, trade_date date, x double")


def by_series(df, column="x"):
    out = {}
    for r in df.orderBy("series", "trade_date").collect():
        out.setdefault(r["series"], []).append(r[column])
    return out


def sample_series():
    rng = random.Random(3)
    long = [round(rng.gauss(50, 10), 1) for _ in range(1500)]  # repeated values from rounding
    long[10] = None
    long[20] = float("nan")
    long[30] = float("inf")
    short = [rng.choice([1.0, 2.0, 2.0, 3.0, 10.0]) for _ in range(40)]
    return {"long": long, "short": short, "one": [5.0], "empty": [None, float("nan")]}


def quantile_reference(values):
    v = np.array([x for x in values if x is not None and math.isfinite(x)])
    k = len(v)
    out = []
    for x in values:
        if x is None or not math.isfinite(x) or k == 0:
            out.append(None)
            continue
        if k == 1:
            out.append(0.0)
            continue
        levels = np.linspace(0, 1, min(1000, k))
        # With k < 1000 the l_j quantile is exactly the j-th order statistic; np.quantile
        # would reach it through rounded fractional ranks.
        qs = np.sort(v) if k < 1000 else np.quantile(v, levels)
        up = np.interp(x, qs, levels)
        down = -np.interp(-x, -qs[::-1], -levels[::-1])
        out.append(float(0.5 * (up + down)))
    return out


def test_quantile_transform_matches_numpy(spark):
    series = sample_series()
    got = by_series(scale.quantile_transform(bars(spark, series), "series", ["x"]))
    for name, values in series.items():
        want = quantile_reference(values)
        bad = [(i, g, w) for i, (g, w) in enumerate(zip(got[name], want)) if not same_value(g, w, 1e-9, 1e-9)]
        assert not bad, f"{name}: {bad[:3]}"


def test_quantile_transform_approx_within_rank_error(spark):
    series = sample_series()
    got = by_series(scale.quantile_transform(bars(spark, series), "series", ["x"], approximate=True))
    for name, values in series.items():
        fin = [x for x in values if x is not None and math.isfinite(x)]
        pairs = []
        for x, u in zip(values, got[name]):
            if x is None or not math.isfinite(x):
                assert u is None
                continue
            mid = (sum(v < x for v in fin) + 0.5 * sum(v == x for v in fin)) / len(fin)
            assert 0.0 <= u <= 1.0
            assert abs(u - mid) <= 0.01, (name, x, u, mid)
            pairs.append((x, u))
        pairs.sort()
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(pairs, pairs[1:]))


def test_robust_scaling_exact_and_approx_keep_order(spark):
    series = sample_series()
    exact = by_series(scale.robust_scale(bars(spark, series), "series", ["x"]))
    fin = np.array([x for x in series["short"]])
    q1, med, q3 = np.quantile(fin, [0.25, 0.5, 0.75])
    iqr = (q3 - q1) or 1.0
    for x, u in zip(series["short"], exact["short"]):
        assert same_value(u, (x - med) / iqr, 1e-12, 1e-12)
    approx = by_series(scale.robust_scale(bars(spark, series), "series", ["x"], approximate=True))
    pairs = sorted((x, u) for x, u in zip(series["long"], approx["long"]) if x is not None and math.isfinite(x))
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def yeo_johnson(x, lam):
    x = np.asarray(x, dtype=float)
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    out[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
    return out


def loglike(x, lam):
    t = yeo_johnson(x, lam)
    return -len(x) / 2 * math.log(t.var()) + (lam - 1) * float(np.sum(np.sign(x) * np.log1p(np.abs(x))))


def test_power_transform_finds_the_likelihood_maximum(spark):
    rng = random.Random(11)
    series = {
        "skewed": [math.exp(rng.gauss(0, 0.7)) for _ in range(300)],
        "signs": [rng.gauss(0, 3) for _ in range(200)],
        "flat": [4.0] * 10,
        "single": [1.0],
    }
    fitted = {r["series"]: r for r in scale.power_transform_fit(bars(spark, series), "series", ["x"]).collect()}
    assert set(fitted) == {"skewed", "signs"}
    for name in ("skewed", "signs"):
        x = np.array(series[name])
        grid = np.linspace(-10, 10, 20001)
        best = grid[int(np.argmax([loglike(x, g) for g in grid]))]
        lam = fitted[name]["lambda"]
        assert abs(lam - best) <= 1e-3
        assert loglike(x, lam) >= loglike(x, best) - 1e-9
        t = yeo_johnson(x, lam)
        assert same_value(fitted[name]["mean"], float(t.mean()), 1e-9, 1e-9)
        assert same_value(fitted[name]["sd"], float(t.std()), 1e-9, 1e-9)
        assert fitted[name]["k"] == len(x)


def dense_spline(values):
    """Natural cubic spline fill by a dense linear solve (reference)."""
    knots = [i for i, v in enumerate(values) if v is not None and math.isfinite(v)]
    out = list(values)
    if len(knots) < 2:
        return out
    x = np.array(knots, dtype=float)
    y = np.array([values[i] for i in knots])
    n = len(x)
    a = np.zeros((n, n))
    rhs = np.zeros(n)
    a[0, 0] = a[-1, -1] = 1.0
    for i in range(1, n - 1):
        h0, h1 = x[i] - x[i - 1], x[i + 1] - x[i]
        a[i, i - 1], a[i, i], a[i, i + 1] = h0, 2 * (h0 + h1), h1
        rhs[i] = 6 * ((y[i + 1] - y[i]) / h1 - (y[i] - y[i - 1]) / h0)
    m = np.linalg.solve(a, rhs)
    for p, v in enumerate(values):
        if v is None and knots[0] < p < knots[-1]:
            j = int(np.searchsorted(x, p)) - 1
            h = x[j + 1] - x[j]
            a0, b0 = x[j + 1] - p, p - x[j]
            out[p] = float(
                m[j] * a0**3 / (6 * h) + m[j + 1] * b0**3 / (6 * h)
                + (y[j] / h - m[j] * h / 6) * a0 + (y[j + 1] / h - m[j + 1] * h / 6) * b0
            )
    return out


def test_b_spline_fill_sorts_each_series_once(spark):
    filled = missing.b_spline_fill(bars(spark, {"a": [1.0, None, 2.0]}), "series", "trade_date", ["x"])
    plan = filled._jdf.queryExecution().sparkPlan().toString() + filled._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1


def test_linear_and_b_spline_fill_fixture(spark):
    gold = [100.0, 110.0, None, None, 140.0, 126.0, None]
    df = bars(spark, {"Gold": gold})
    linear = by_series(missing.linear_fill(df, "series", "trade_date", ["x"]))["Gold"]
    assert linear == [100.0, 110.0, 120.0, 130.0, 140.0, 126.0, None]
    bspl = by_series(missing.b_spline_fill(df, "series", "trade_date", ["x"]))["Gold"]
    t = 1 / 3
    want = ((1 - t) ** 3 * 100 + (3 * t**3 - 6 * t**2 + 4) * 110 + (-3 * t**3 + 3 * t**2 + 3 * t + 1) * 140 + t**3 * 126) / 6
    assert same_value(bspl[2], want, 1e-12, 1e-12)
    assert bspl[:2] == [100.0, 110.0] and bspl[4:] == [140.0, 126.0, None]


def test_calendar_fails_without_dates(spark):
    empty = spark.createDataFrame([("a", None, 1.0)], "series string, trade_date date, x double")
    with pytest.raises(Exception, match="no row has a date"):
        master_calendar(empty).collect()
