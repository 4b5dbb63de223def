"""Saved tables, streaming additions, the wide export, curve fills and the fill backtest on small built tables."""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np
import pytest

from test_scalers_fills import bars, by_series
from tidemark.functions.yeo_johnson import fit_yeo_johnson
from tidemark.operators import missing
from tidemark.operators.align import align_to_calendar
from tidemark.operators.backtest import fill_errors
from tidemark.sources.tables import read_saved, save_table
from tidemark.streaming.ingest import LANDED_SCHEMA, add_batch, read_ingested

NAN, INF = float("nan"), float("inf")


def test_a_write_that_stops_leaves_the_saved_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(ValueError):
        read_saved(spark, path)
    save_table(spark.range(3), path)
    fails = spark.range(10).selectExpr("if(id = 7, raise_error('stopped'), id) as id")
    with pytest.raises(Exception, match="stopped"):
        save_table(fails, path)
    assert read_saved(spark, path).count() == 3
    save_table(read_saved(spark, path).union(spark.range(2)), path)
    assert read_saved(spark, path).count() == 5


def test_replayed_batches_and_files_without_lines(spark, tmp_path):
    """The quotes are made up for the test."""
    path, now, header = str(tmp_path / "table"), dt.datetime(2024, 1, 1), ["Date", "Price"]

    def line(file_id, number, folder, name, header, price):
        return (file_id, number, folder, name, header, now, "01/02/2024" if number else None, price, *[None] * 5)

    late = [line(2, 1, "Gold", "b.csv", header, "2.0"), line(3, 1, "Tin", "a.csv", header, "3.0")]
    early = [line(1, 1, "Gold", "a.csv", header, "1.0"), line(4, None, "Tin", "b.csv", ["Date"], None)]
    for number, rows in ((0, late), (0, late), (1, early), (0, late)):
        add_batch(spark.createDataFrame(rows, LANDED_SCHEMA), number, path)
    assert [(r.series, r.price) for r in read_ingested(spark, path).collect()] == [("Gold", 1.0)]


def observed(values):
    at = [i for i, v in enumerate(values) if v is not None and math.isfinite(v)]
    return np.array(at, dtype=float), np.array([values[i] for i in at])


def chebyshev_value(values, p):
    x, y = observed(values)
    return np.polynomial.Chebyshev.fit(x, y, min(10, len(x) - 1))(p)


def gaussian_value(values, p):
    x, y = observed(values)
    near = np.concatenate([np.flatnonzero(x < p)[-3:], np.flatnonzero(x > p)[:3]])
    x, y = x[near], y[near]
    weights = np.linalg.solve(np.exp(-(((x[:, None] - x) / 2) ** 2)), y - y.mean())
    return y.mean() + weights @ np.exp(-(((p - x) / 2) ** 2))


@pytest.mark.parametrize(("method", "value"), [("Chebyshev", chebyshev_value), ("radial_basis_function", gaussian_value)])
def test_curve_fills(spark, method, value):
    rng = np.random.default_rng(5)
    long = [None if rng.random() < 0.4 else float(v) for v in 50 + np.cumsum(rng.normal(size=400))]
    long[7], long[9] = NAN, INF
    series = {"long": long, "few": [None, 2.0, None, None, 8.0, NAN, None, 3.0, None], "one": [None, 3.0, None], "none": [None, None]}
    got = by_series(missing.interpolate(bars(spark, series), method, "series", "trade_date", ["x"]))
    for name, values in series.items():
        at, _ = observed(values)
        for p, (v, g) in enumerate(zip(values, got[name], strict=True)):
            if v is None and len(at) > 1 and at[0] < p < at[-1]:
                assert math.isclose(g, value(values, p), rel_tol=1e-8), (name, p)
            else:
                assert g == v or (v is not None and math.isnan(v) and math.isnan(g)), (name, p)


def test_fill_errors_hide_one_value_at_a_time(spark):
    series = {"s": [1.0, None, 4.0, NAN, 2.0, 2.0], "short": [1.0, 2.0], "none": [None]}
    got = {(r.series, r.method): (r.n, r.mean_abs_error) for r in fill_errors(bars(spark, series), columns=["x"]).collect()}
    assert len(got) == 9
    assert got["s", "ffill"] == (2, 2.5) and got["s", "bfill"] == (2, 1.0)
    assert got["s", "linear"] == (2, pytest.approx(((4 - 1.5) + (4 - 2 * 2 / 3 - 2)) / 2))
    assert got["short", "linear"] == got["none", "bfill"] == (0, None)


def test_yeo_johnson_beyond_ten():
    rng = np.random.default_rng(2)
    x = 5 + rng.exponential(0.1, 400)
    lam, _, sd = fit_yeo_johnson(x)

    def likelihood(lam):  # of the values above their least, in terms that do not cancel
        logs = np.log1p(x)
        shape = np.expm1(lam * (logs - logs.min())) / lam
        return -len(x) * (np.log(shape.std()) + lam * logs.min()) + (lam - 1) * logs.sum()

    assert lam < -10 and sd > 0
    assert likelihood(lam) >= max(likelihood(lam - 1e-3), likelihood(lam + 1e-3))
    mirrored, _, _ = fit_yeo_johnson(-x)
    assert mirrored == pytest.approx(2 - lam, rel=1e-6)


def test_alignment_of_undated_and_empty_series(spark):
    day = dt.date(2024, 1, 1)
    rows = [("a", None, 9.0), ("a", day + dt.timedelta(days=1), 1.0), ("b", None, 2.0), ("b", None, 3.0), ("c", day, 4.0), ("c", day + dt.timedelta(days=3), None)]
    got = by_series(align_to_calendar(spark.createDataFrame(rows, "series string, trade_date date, x double")))
    assert got == {"a": [None, 1.0, None, None], "b": [None] * 4, "c": [4.0, None, None, None]}
