"""Per-series scalers with separate fit and transform.

Each scaler fits its parameters per series and measure on the finite values
(null, NaN and infinities are left out), as one grouped aggregation with
partial aggregation on the map side. The parameter table has one row per
series, so the runtime planner broadcasts it when it is small and the
transform is a map-side join; data rows are never shuffled by series.
Fitting on a subset (for example a training period) and applying to all rows
is the same join with a filtered fit input.

Transforms give null for null, NaN and infinite inputs, and for every row of
a series and measure without a finite fitted value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.columns import as_list, col, quote
from tidemark.functions.numeric import finite_or_null, is_finite, null_double
from tidemark.functions.search import count_at_most
from tidemark.functions.yeo_johnson import fit_yeo_johnson

QUANTILE_LEVELS = 1000
APPROX_QUANTILE_LEVELS = 201
# percentile_approx accuracy: rank error at most count / accuracy.
APPROX_ACCURACY = 10000


def _p(c: str, what: str) -> str:
    return f"__{what}__{c}"


def _apply(
    df: DataFrame,
    params: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fn,
) -> DataFrame:
    joined = df.join(params, on=list(keys), how="left")
    scaled = {c: F.when(is_finite(col(c)), fn(c)).otherwise(null_double()) for c in columns}
    helper = [c for c in params.columns if c not in keys]
    return joined.withColumns(scaled).drop(*helper).select(*[col(c) for c in df.columns])


def fit_standard(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    aggs = []
    for c in columns:
        fin = finite_or_null(col(c))
        aggs += [F.avg(fin).alias(_p(c, "mean")), F.stddev_pop(fin).alias(_p(c, "sd"))]
    return df.groupBy(*[col(k) for k in keys]).agg(*aggs)


def standard_scale(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    columns: Sequence[str] = (),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """``(x - mean) / sd`` per series, sd the population standard deviation (zero replaced by 1)."""
    keys = as_list(keys)
    params = fit_standard(fit_on if fit_on is not None else df, keys, columns)

    def fn(c: str) -> Column:
        sd = F.col(_p(c, "sd"))
        return (col(c) - F.col(_p(c, "mean"))) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)

    return _apply(df, params, keys, columns, fn)


def minmax_scale(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    columns: Sequence[str] = (),
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """``(x - min) / (max - min)`` per series; equal min and max give divisor 1."""
    keys = as_list(keys)
    fit = fit_on if fit_on is not None else df
    aggs = []
    for c in columns:
        fin = finite_or_null(col(c))
        aggs += [F.min(fin).alias(_p(c, "min")), F.max(fin).alias(_p(c, "max"))]
    params = fit.groupBy(*[col(k) for k in keys]).agg(*aggs)

    def fn(c: str) -> Column:
        span = F.col(_p(c, "max")) - F.col(_p(c, "min"))
        return (col(c) - F.col(_p(c, "min"))) / F.when(span == 0, F.lit(1.0)).otherwise(span)

    return _apply(df, params, keys, columns, fn)


def robust_scale(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    columns: Sequence[str] = (),
    approximate: bool = False,
    accuracy: int = APPROX_ACCURACY,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """``(x - median) / (Q3 - Q1)`` per series; a zero range is replaced by 1.

    Exact quantiles interpolate linearly between order statistics. With
    ``approximate`` they come from ``percentile_approx`` sketches, whose rank
    error is at most ``count / accuracy``; sketches merge across partitions,
    so a very long series is not gathered in one place.
    """
    keys = as_list(keys)
    fit = fit_on if fit_on is not None else df
    levels = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    aggs = []
    for c in columns:
        fin = finite_or_null(col(c))
        q = F.percentile_approx(fin, levels, accuracy) if approximate else F.percentile(fin, levels)
        aggs.append(q.alias(_p(c, "q")))
    params = fit.groupBy(*[col(k) for k in keys]).agg(*aggs)

    def fn(c: str) -> Column:
        q = F.col(_p(c, "q"))
        iqr = q[2] - q[0]
        return (col(c) - q[1]) / F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)

    return _apply(df, params, keys, columns, fn)


def quantile_positions(fitted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in [0, 1] among the quantiles of the finite fitted values, NaN for values that are not finite.

    Where quantiles are tied, it is the middle of their lowest and highest level.
    """
    order = np.sort(fitted[np.isfinite(fitted)])
    found = np.full(len(values), np.nan)
    finite = np.isfinite(values)
    if not len(order) or not finite.any():
        return found
    grid, top = order, min(QUANTILE_LEVELS, len(order)) - 1
    if len(order) > QUANTILE_LEVELS:
        at = np.arange(QUANTILE_LEVELS) * ((len(order) - 1) / top)
        below = np.minimum(at.astype(np.int64), len(order) - 2)
        grid = order[below] + (at - below) * (order[below + 1] - order[below])
    if top == 0:
        found[finite] = 0.0
        return found
    x = values[finite]
    last, first = np.searchsorted(grid, x, "right") - 1, np.searchsorted(grid, x, "left")
    low, high = np.clip(last, 0, top - 1), np.clip(first, 1, top)
    with np.errstate(divide="ignore", invalid="ignore"):
        up = low + (x - grid[low]) / (grid[low + 1] - grid[low])
        down = high - (grid[high] - x) / (grid[high] - grid[high - 1])
    up = np.where(last < 0, 0.0, np.where(last >= top, top, up))
    down = np.where(first <= 0, 0.0, np.where(first > top, top, down))
    found[finite] = (up + down) / (2 * top)
    return found


def quantile_transform(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    columns: Sequence[str] = (),
    approximate: bool = False,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Map each finite value to its uniform quantile position in [0, 1], per series.

    Exact mode: quantile points at ``L = min(1000, k)`` evenly spaced levels of the
    ``k`` finite values, with linear interpolation between order statistics. Each series
    is sorted once and its values are then looked up in its own grid, as one Arrow
    group, which is bounded by the length of the calendar. One value maps to 0.
    Values outside the fitted range clip to 0 or 1.

    Approximate mode, for groups of any size: the share of values below x plus half of
    those equal to it, read from 201 evenly spaced quantiles of ``percentile_approx``
    sketches (rank error 1e-4). It is within 0.01 of the exact share for any number of
    values and non-decreasing in x. Sketches merge across partitions.
    """
    keys = as_list(keys)
    if approximate:
        return _approximate_positions(df, keys, columns, df if fit_on is None else fit_on)
    plain = {c: f"c{i}" for i, c in enumerate(df.columns)}

    def place(rows: pa.Table, fitted: pa.Table) -> pa.Table:
        for c in columns:
            at = rows.schema.get_field_index(plain[c])
            cells = [np.asarray(t.column(plain[c]).cast(pa.float64()).fill_null(np.nan)) for t in (fitted, rows)]
            found = quantile_positions(*cells)
            rows = rows.set_column(at, plain[c], pa.array(found, mask=np.isnan(found)))
        return rows

    fields = [T.StructField(plain[c], T.DoubleType() if c in columns else df.schema[c].dataType) for c in df.columns]
    groups = df.toDF(*plain.values()).groupBy(*[plain[k] for k in keys])
    if fit_on is None:
        placed = groups.applyInArrow(lambda rows: place(rows, rows), T.StructType(fields))
    else:
        fit = fit_on.select(*[col(c).alias(plain[c]) for c in [*keys, *columns]]).groupBy(*[plain[k] for k in keys])
        placed = groups.cogroup(fit).applyInArrow(place, T.StructType(fields))
    return placed.toDF(*df.columns)


def _approximate_positions(df: DataFrame, keys: Sequence[str], columns: Sequence[str], fit: DataFrame) -> DataFrame:
    n_levels = APPROX_QUANTILE_LEVELS
    levels = F.expr("array(" + ", ".join(f"{(j + 0.5) / n_levels!r}D" for j in range(n_levels)) + ")")
    quantiles = [F.percentile_approx(finite_or_null(col(c)), levels, APPROX_ACCURACY).alias(_p(c, "q")) for c in columns]
    staged = df.join(fit.groupBy(*[col(k) for k in keys]).agg(*quantiles), on=list(keys), how="left")

    def share(c: str) -> Column:
        qs, x = quote(_p(c, "q")), quote(c)
        return (count_at_most(qs, x, n_levels) + count_at_most(qs, x, n_levels, strict=True)) / (2 * n_levels)

    scaled = {c: F.when(is_finite(col(c)) & F.col(_p(c, "q")).isNotNull(), share(c)).otherwise(null_double()) for c in columns}
    return staged.withColumns(scaled).select(*[col(c) for c in df.columns])


# ---------------------------------------------------------------------------
# Yeo-Johnson power transform
# ---------------------------------------------------------------------------


def yeo_johnson(x: Column, lam: Column) -> Column:
    """The Yeo-Johnson transform of x for parameter lam."""
    eps = 1e-12
    pos = F.when(F.abs(lam) < eps, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < eps, -F.log1p(-x)).otherwise(-(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def power_transform_fit(df: DataFrame, keys: str | Sequence[str] = "series", columns: Sequence[str] = ()) -> DataFrame:
    """Fit a Yeo-Johnson lambda per series and measure by maximum likelihood.

    Returns ``keys, measure, k, lambda, mean, sd`` for groups with at least two
    finite values that are not all equal; mean and sd (population) are those of the
    transformed values. A series' values are fitted together as one Arrow group, so
    a series must fit in a task, as one row per day does.
    """
    keys = as_list(keys)
    inputs = df.select(*[col(k) for k in keys], *[col(c).cast("double").alias(c) for c in columns])
    fields = [f for f in inputs.schema.fields if f.name in keys]
    schema = T.StructType([*fields, *T.StructType.fromDDL("measure string, k long, lambda double, mean double, sd double").fields])

    def fit(table: pa.Table) -> pa.Table:
        found = []
        for c in columns:
            x = pc.fill_null(table.column(c), float("nan")).to_numpy()
            x = x[np.isfinite(x)]
            if len(x) and x.min() < x.max():
                lam, mean, sd = fit_yeo_johnson(x)
                found.append({"measure": c, "k": len(x), "lambda": lam, "mean": mean, "sd": sd})
        kinds = pa.schema([("measure", pa.string()), ("k", pa.int64()), ("lambda", pa.float64()), ("mean", pa.float64()), ("sd", pa.float64())])
        result = pa.Table.from_pylist(found, kinds)
        for place, k in enumerate(keys):
            result = result.add_column(place, table.schema.field(k), table.column(k).take(pa.array([0] * len(found), pa.int64())))
        return result

    return inputs.groupBy(*[col(k) for k in keys]).applyInArrow(fit, schema)


def power_transform(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    columns: Sequence[str] = (),
    params: DataFrame | None = None,
) -> DataFrame:
    """Apply a fitted Yeo-Johnson transform, then standardise (sd of zero replaced by 1)."""
    keys = as_list(keys)
    if params is None:
        params = power_transform_fit(df, keys, columns)
    wide = params.groupBy(*[col(k) for k in keys]).pivot("measure", list(columns)).agg(
        F.first("lambda").alias("lam"), F.first("mean").alias("mean"), F.first("sd").alias("sd")
    )
    renamed = wide.select(
        *[col(k) for k in keys],
        *[col(f"{c}_{p}").alias(_p(c, p)) for c in columns for p in ("lam", "mean", "sd")],
    )

    def fn(c: str) -> Column:
        sd = F.col(_p(c, "sd"))
        t = yeo_johnson(col(c), F.col(_p(c, "lam")))
        return (t - F.col(_p(c, "mean"))) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)

    return _apply(df, renamed, keys, columns, fn)

