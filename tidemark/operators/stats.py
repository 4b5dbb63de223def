"""Covariance and correlation matrices, and latest rows per series.

Per-series matrices over a handful of feature columns are one grouped
aggregation holding one set of pairwise aggregates per column pair; no pair
rows are emitted. Statistics are pairwise-complete: each pair uses the rows
where both values are non-null and not NaN.

Matrices *across series* cannot be written as aggregates over one row. The
series are cut into tiles of ``tile_size`` series and the days into chunks; the
values of a tile and chunk become one matrix, and matrices are joined on the
chunk. NumPy inside an Arrow task turns each pair of them into the pairwise sums
(count, sums, cross products, infinities) of every series pair. The sums are added
up across chunks by an ordinary aggregation. No row is made for a pair of series
and a day, and every matrix has the same bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.columns import as_list, col, quote
from tidemark.functions.numeric import finite_or_null, is_finite, nan_to_null, null_double


def correlation_from_sums(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson coefficient; null with fewer than two rows or a constant side."""
    return F.when((n >= 2) & (sxx != 0) & (syy != 0), sxy / F.sqrt(sxx * syy)).otherwise(null_double())


def covariance_from_sums(n: Column, sxy: Column) -> Column:
    """Sample covariance; null with fewer than two rows."""
    return F.when(n >= 2, sxy / (n - 1)).otherwise(null_double())


def _masked_pair_sums(x: np.ndarray) -> dict[str, np.ndarray]:
    """Pairwise-complete count and centred sums of squares and products of the columns of ``x``.

    ``x`` holds NaN where a value is missing. Each column is first centred on
    its own mean; constant sides are found from exact masked minima and maxima.
    An infinity makes the sums NaN for the pairs that share its row, and no other.
    """
    m, finite = ~np.isnan(x), np.isfinite(x)
    z = np.where(finite, x, 0.0)
    z = np.where(finite, z - z.sum(axis=0) / np.maximum(finite.sum(axis=0), 1), 0.0)
    mf = m.astype(float)
    infinite = (m & ~finite).astype(float).T @ mf > 0
    infinite |= infinite.T
    n = mf.T @ mf
    sa = z.T @ mf  # sum of a over rows where b is present
    saa = (z * z).T @ mf
    sab = z.T @ z
    with np.errstate(invalid="ignore", divide="ignore"):
        sxx = saa - sa * sa / n
        syy = sxx.T
        sxy = sab - sa * sa.T / n
    sxx, syy, sxy = (np.where(infinite, np.nan, sums) for sums in (sxx, syy, sxy))
    width = x.shape[1]
    lo = np.empty((width, width))
    hi = np.empty((width, width))
    for j in range(width):
        both = m & m[:, [j]]
        lo[:, j] = np.where(both, x, np.inf).min(axis=0)
        hi[:, j] = np.where(both, x, -np.inf).max(axis=0)
    const_a = lo == hi  # column a constant over rows where both are present
    sxx = np.where(const_a, 0.0, sxx)
    syy = np.where(const_a.T, 0.0, syy)
    return {"n": n.astype(np.int64), "sxx": sxx, "syy": syy, "sxy": sxy}


def pairwise_matrix(
    df: DataFrame,
    columns: Sequence[str],
    keys: str | Sequence[str] = "series",
    covariance: bool = True,
    correlation: bool = True,
) -> DataFrame:
    """Long matrix per group: ``keys, col_a, col_b, n[, covariance][, correlation]``.

    Every ordered pair of the columns is listed, both orders and the diagonal
    included. Rows count for a pair when both values are non-null and not NaN.
    Each group (a series: bounded by the calendar length on an aligned panel)
    is handed to NumPy as Arrow columns, which computes all pairs with masked
    matrix products instead of one aggregate per pair.
    """
    keys = as_list(keys)
    cols = list(columns)
    names = [f"__v{i}" for i in range(len(cols))]
    clean = df.select(*[col(k) for k in keys], *[nan_to_null(col(c)).cast("double").alias(v) for c, v in zip(cols, names)])
    key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name in keys}
    out_fields = [f"{quote(k)} {key_types[k]}" for k in keys] + ["col_a string", "col_b string", "n bigint"]
    out_fields += ["sxx double", "syy double", "sxy double"]
    schema = ", ".join(out_fields)

    def per_group(table: pa.Table) -> pa.Table:
        if table.num_rows == 0:
            return pa.Table.from_pylist([], schema=_arrow_schema(table, keys))
        x = np.column_stack(
            [np.asarray(table.column(v).to_numpy(zero_copy_only=False), dtype=float) for v in names]
        )
        sums = _masked_pair_sums(x)
        width = len(cols)
        ia, ib = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
        out = {k: pa.array([table.column(k)[0].as_py()] * width * width, type=table.schema.field(k).type) for k in keys}
        out["col_a"] = pa.array([cols[i] for i in ia.ravel()])
        out["col_b"] = pa.array([cols[j] for j in ib.ravel()])
        for name, values in sums.items():
            out[name] = pa.array(values.ravel())
        return pa.Table.from_pydict(out)

    sums = clean.groupBy(*[col(k) for k in keys]).applyInArrow(per_group, schema)
    n = F.col("n")
    fields = [*[col(k) for k in keys], F.col("col_a"), F.col("col_b"), n]
    if covariance:
        fields.append(covariance_from_sums(n, F.col("sxy")).alias("covariance"))
    if correlation:
        fields.append(correlation_from_sums(n, F.col("sxy"), F.col("sxx"), F.col("syy")).alias("correlation"))
    return sums.select(*fields)


def _arrow_schema(table: pa.Table, keys: Sequence[str]) -> pa.Schema:
    fields = [table.schema.field(k) for k in keys]
    fields += [pa.field("col_a", pa.string()), pa.field("col_b", pa.string()), pa.field("n", pa.int64())]
    fields += [pa.field(c, pa.float64()) for c in ("sxx", "syy", "sxy")]
    return pa.schema(fields)


# ---------------------------------------------------------------------------
# Matrices across series
# ---------------------------------------------------------------------------

_SUMS = ("sa", "sb", "saa", "sbb", "sab", "infinite", "amin", "amax", "bmin", "bmax")
_PAIR_SCHEMA = "tile_a int, tile_b int, ia int, ib int, n bigint, " + ", ".join(f"{c} double" for c in _SUMS)


def _packed_tile(cells: pa.Table, days: int, width: int) -> pa.Table:
    """The values of a tile over a chunk of days as the bytes of one matrix, NaN where there is none."""
    matrix = np.full((days, width), np.nan)
    x = cells.column("x").cast(pa.float64())
    matrix[cells.column("day").to_numpy(), cells.column("slot").to_numpy()] = x.fill_null(np.nan).to_numpy()
    return pa.table({"tile": cells.column("tile")[:1], "chunk": cells.column("chunk")[:1], "cells": pa.array([matrix.tobytes()], pa.binary())})


def _pair_sums(ta: int, tb: int, xa: np.ndarray, xb: np.ndarray) -> pa.RecordBatch:
    """Pairwise sums of every series pair of two tiles over a chunk of days."""
    schema = pa.schema(
        [("tile_a", pa.int32()), ("tile_b", pa.int32()), ("ia", pa.int32()), ("ib", pa.int32()), ("n", pa.int64())]
        + [(c, pa.float64()) for c in _SUMS]
    )
    width = xa.shape[1]
    ma, mb = ~np.isnan(xa), ~np.isnan(xb)
    held_a, held_b, wild_a, wild_b = (x.astype(float) for x in (ma, mb, np.isinf(xa), np.isinf(xb)))
    za, zb = np.where(np.isfinite(xa), xa, 0.0), np.where(np.isfinite(xb), xb, 0.0)
    ia, ib = np.meshgrid(np.arange(width, dtype=np.int32), np.arange(width, dtype=np.int32), indexing="ij")
    amin, amax = _shared_extremes(xa, ma, mb)
    bmin, bmax = (x.T for x in _shared_extremes(xb, mb, ma))
    cols = {
        "tile_a": np.full(ia.shape, ta, dtype=np.int32),
        "tile_b": np.full(ia.shape, tb, dtype=np.int32),
        "ia": ia,
        "ib": ib,
        "n": (held_a.T @ held_b).astype(np.int64),
        "sa": za.T @ held_b,
        "sb": held_a.T @ zb,
        "saa": (za * za).T @ held_b,
        "sbb": held_a.T @ (zb * zb),
        "sab": za.T @ zb,
        "infinite": wild_a.T @ held_b + held_a.T @ wild_b,
        "amin": amin,
        "amax": amax,
        "bmin": bmin,
        "bmax": bmax,
    }
    return pa.RecordBatch.from_pydict({name: values.ravel() for name, values in cols.items()}, schema=schema)


def _shared_extremes(x: np.ndarray, held: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value of each column of ``x`` over the days on which a column of the other tile has one too.

    Most series have a value on all days of a chunk or on none, so few need a look of their own.
    """
    low, high = np.where(held, x, np.inf), np.where(held, x, -np.inf)
    full, none = other.all(axis=0), ~other.any(axis=0)
    least = np.where(full, low.min(axis=0)[:, None], np.inf)
    greatest = np.where(full, high.max(axis=0)[:, None], -np.inf)
    for j in np.flatnonzero(~full & ~none):
        least[:, j], greatest[:, j] = low[other[:, j]].min(axis=0), high[other[:, j]].max(axis=0)
    return least, greatest


def cross_series_matrix(
    panel: DataFrame,
    value: str,
    key: str = "series",
    time: str = "trade_date",
    include_diagonal: bool = True,
    tile_size: int = 64,
    days_per_chunk: int = 512,
) -> DataFrame:
    """Pairwise-complete statistics of ``value`` between every pair of series.

    Returns ``series_a, series_b, n, infinite, sxx, syy, sxy`` for
    ``series_a < series_b`` (``<=`` with the diagonal), where the sums are of
    deviations from the pair's own means over the days on which both values
    are present (non-null). Values must already be NaN-free; pass NaN as null.
    ``infinite`` is above 0 where one of the ``n`` days has an infinity; the
    sums then mean nothing.

    Each series is first centred on its own mean, so the one-pass sums do
    not lose precision to large price levels; exact minima and maxima over
    the shared days make a constant side give exactly zero spread.
    """
    values = panel.select(col(key).alias("s"), col(time).alias("d"), col(value).cast("double").alias("x"))
    centre = values.groupBy("s").agg(F.avg(finite_or_null(F.col("x"))).alias("c"))
    names = values.select("s").distinct()
    # The series list is small (one row per series); number it in key order.
    indexed = names.withColumn("idx", F.row_number().over(Window.orderBy("s")) - 1).select(
        "s",
        (F.col("idx") / tile_size).cast("int").alias("tile"),
        (F.col("idx") % tile_size).cast("int").alias("slot"),
    )
    day = F.datediff(F.col("d"), F.lit("1970-01-01"))
    centred = values.join(centre, "s").join(indexed, "s").select(
        "tile", "slot", F.floor(day / days_per_chunk).alias("chunk"), F.pmod(day, F.lit(days_per_chunk)).alias("day"),
        (F.col("x") - F.coalesce(F.col("c"), F.lit(0.0))).alias("x"),
    )
    tiles = centred.groupBy("tile", "chunk").applyInArrow(
        lambda cells: _packed_tile(cells, days_per_chunk, tile_size), "tile int, chunk long, cells binary"
    )
    pairs = tiles.toDF("tile_a", "chunk", "a").join(tiles.toDF("tile_b", "chunk", "b"), "chunk").where("tile_a <= tile_b")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                ta, tb, *both = (v.as_py() for v in row)
                yield _pair_sums(ta, tb, *[np.frombuffer(x).reshape(-1, tile_size) for x in both])

    partial = pairs.select("tile_a", "tile_b", "a", "b").mapInArrow(add_up, _PAIR_SCHEMA)
    sums = partial.groupBy("tile_a", "tile_b", "ia", "ib").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab", "infinite")],
        *[F.min(c).alias(c) for c in ("amin", "bmin")],
        *[F.max(c).alias(c) for c in ("amax", "bmax")],
    )
    ia = indexed.select(F.col("s").alias("series_a"), F.col("tile").alias("tile_a"), F.col("slot").alias("ia"))
    ib = indexed.select(F.col("s").alias("series_b"), F.col("tile").alias("tile_b"), F.col("slot").alias("ib"))
    named = sums.join(ia, ["tile_a", "ia"]).join(ib, ["tile_b", "ib"])
    keep = (F.col("series_a") <= F.col("series_b")) if include_diagonal else (F.col("series_a") < F.col("series_b"))
    named = named.where(keep)
    n = F.col("n").cast("double")
    out = named.select(
        "series_a",
        "series_b",
        F.col("n"),
        F.col("infinite"),
        F.when(n > 0, F.when(F.col("amin") == F.col("amax"), F.lit(0.0)).otherwise(
            F.col("saa") - F.col("sa") * F.col("sa") / n)).alias("sxx"),
        F.when(n > 0, F.when(F.col("bmin") == F.col("bmax"), F.lit(0.0)).otherwise(
            F.col("sbb") - F.col("sb") * F.col("sb") / n)).alias("syy"),
        F.when(n > 0, F.col("sab") - F.col("sa") * F.col("sb") / n).alias("sxy"),
    )
    return out


def cross_series_correlation(panel: DataFrame, value: str, key: str = "series", time: str = "trade_date") -> DataFrame:
    """Pearson correlation of ``value`` for every pair ``series_a < series_b``.

    Days count when both values are non-null and not NaN; infinite values
    make the coefficient NaN; fewer than two days or a constant side give null.
    """
    v = col(value)
    clean = panel.select(col(key), col(time), F.when(~F.isnan(v), v).alias("__x"))
    sums = cross_series_matrix(clean, "__x", key, time, include_diagonal=False)
    found = correlation_from_sums(F.col("n"), F.col("sxy"), F.col("sxx"), F.col("syy"))
    wild = (F.col("infinite") > 0) & (F.col("n") >= 2)
    return sums.select("series_a", "series_b", F.col("n").cast("bigint").alias("n"), F.when(wild, F.lit(float("nan"))).otherwise(found).alias("correlation"))


def cross_series_covariance(panel: DataFrame, value: str, key: str = "series", time: str = "trade_date") -> DataFrame:
    """Sample covariance of ``value`` for every pair ``series_a <= series_b`` over days where both are finite."""
    v = col(value)
    finite = panel.select(col(key), col(time), F.when(is_finite(v), v).alias("__x"))
    stats = cross_series_matrix(finite, "__x", key, time, include_diagonal=True)
    return stats.select(
        "series_a",
        "series_b",
        F.col("n").cast("bigint").alias("n"),
        covariance_from_sums(F.col("n"), F.col("sxy")).alias("covariance"),
    )


def latest_rows(
    df: DataFrame,
    n: int = 5,
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
) -> DataFrame:
    """The ``n`` most recent dated rows of every series, with ``recency`` 1 for the latest."""
    keys = as_list(keys)
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(time).desc())
    ranked = df.where(col(time).isNotNull()).withColumn("recency", F.row_number().over(w))
    return ranked.where(F.col("recency") <= n)
