"""Pairwise covariance and correlation matrices against a per-pair brute force."""

from __future__ import annotations

import math
import random

from comparing import same_value
from tidemark.operators.stats import pairwise_matrix


def brute(rows, i, j):
    pairs = [(r[i], r[j]) for r in rows]
    both = [(a, b) for a, b in pairs if a is not None and b is not None and not math.isnan(a) and not math.isnan(b)]
    n = len(both)
    if n < 2:
        return n, None, None
    ma = sum(a for a, _ in both) / n
    mb = sum(b for _, b in both) / n
    sxy = sum((a - ma) * (b - mb) for a, b in both)
    sxx = sum((a - ma) ** 2 for a, _ in both)
    syy = sum((b - mb) ** 2 for _, b in both)
    const_a = len({a for a, _ in both}) == 1
    const_b = len({b for _, b in both}) == 1
    corr = None if const_a or const_b else sxy / math.sqrt(sxx * syy)
    return n, sxy / (n - 1), corr


def test_matrix_matches_brute_force(spark):
    rng = random.Random(5)
    cols = ["a", "b", "c", "d"]
    data = {}
    for s in ("x", "y"):
        rows = []
        for t in range(300):
            a = 1000 + rng.gauss(0, 5) + t
            b = None if t < 40 else a * 0.5 + rng.gauss(0, 1)
            c = 7.25 if t % 3 else None  # constant wherever present
            d = float("nan") if t % 17 == 0 else rng.gauss(0, 1)
            rows.append((a, b, c, d))
        data[s] = rows
    data["short"] = [(1.0, 2.0, None, 3.0)]
    flat = [(s, *r) for s, rows in data.items() for r in rows]
    df = spark.createDataFrame(flat, "series string, a double, b double, c double, d double")
    got = {(r["series"], r["col_a"], r["col_b"]): r for r in pairwise_matrix(df, cols, "series").collect()}
    assert len(got) == 3 * 16
    for s, rows in data.items():
        for i, ca in enumerate(cols):
            for j, cb in enumerate(cols):
                n, cov, corr = brute(rows, i, j)
                r = got[(s, ca, cb)]
                assert r["n"] == n, (s, ca, cb)
                assert same_value(r["covariance"], cov, 1e-9, 1e-9), (s, ca, cb, r["covariance"], cov)
                assert same_value(r["correlation"], corr, 1e-9, 1e-9), (s, ca, cb, r["correlation"], corr)


def test_infinite_values_give_nan(spark):
    rows = [("s", 1.0, 2.0), ("s", 2.0, float("inf")), ("s", 3.0, 5.0)]
    df = spark.createDataFrame(rows, "series string, a double, b double")
    got = {(r["col_a"], r["col_b"]): r for r in pairwise_matrix(df, ["a", "b"], "series").collect()}
    assert got[("a", "b")]["n"] == 3
    assert math.isnan(got[("a", "b")]["correlation"]) and math.isnan(got[("a", "b")]["covariance"])


def test_infinity_outside_shared_rows_has_no_effect(spark):
    rows = [("s", 1.0, 2.0), ("s", None, float("inf")), ("s", 3.0, 5.0), ("s", 4.0, 5.5)]
    df = spark.createDataFrame(rows, "series string, a double, b double")
    got = {(r["col_a"], r["col_b"]): r for r in pairwise_matrix(df, ["a", "b"], "series").collect()}
    n, cov, corr = brute([(a, b) for _, a, b in rows if a is not None], 0, 1)
    assert got[("a", "b")]["n"] == n
    assert same_value(got[("a", "b")]["covariance"], cov, 1e-12, 0) and same_value(got[("b", "a")]["correlation"], corr, 1e-12, 0)
    assert math.isnan(got[("b", "b")]["covariance"])
