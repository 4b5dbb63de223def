"""Missing values on the aligned panel: flags, complete-row filters, gap summary and fills.

All fills are window expressions over ``partitionBy(keys).orderBy(time)``.
Backward-looking fills use a running frame (``unboundedPreceding`` to the
current row), which Spark evaluates incrementally; forward-looking fills use
the same running frame over the reversed order rather than a frame ending at
``unboundedFollowing``, which Spark would re-evaluate for every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.columns import FLAG_SUFFIX, as_list, col, quote
from tidemark.operators.align import carries_name

FILL_METHODS = (
    "ffill",
    "bfill",
    "linear",
    "cubic_spline",
    "b_spline",
    "Chebyshev",
    "radial_basis_function",
)


# Optional block column: rows of a series cut into consecutive blocks of
# BLOCK_ROWS rows. When a DataFrame carries it, every series window orders by
# (block, time), which is the same row order as by time alone, so block-level
# windows and plain series windows share one sort.
BLOCK_COLUMN = "__tm_blk"
BLOCK_ROWS = 1024


def series_window(
    keys: Sequence[str], time: str, descending: bool = False, df: DataFrame | None = None
) -> WindowSpec:
    """``partitionBy(keys).orderBy(time)``, through the block column when ``df`` carries one."""
    part = Window.partitionBy(*[col(k) for k in keys])
    if descending:
        if df is not None and BLOCK_COLUMN in df.columns:
            return part.orderBy(F.col(BLOCK_COLUMN).desc(), col(time).desc())
        return part.orderBy(col(time).desc())
    if df is not None and BLOCK_COLUMN in df.columns:
        return part.orderBy(F.col(BLOCK_COLUMN).asc(), col(time).asc())
    return part.orderBy(col(time).asc())


def with_blocks(df: DataFrame, keys: Sequence[str], time: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Add the block column (``row index // rows`` within the series) unless present."""
    if BLOCK_COLUMN in df.columns:
        return df
    pos = F.row_number().over(Window.partitionBy(*[col(k) for k in keys]).orderBy(col(time).asc())) - 1
    return df.withColumn(BLOCK_COLUMN, F.floor(pos / rows))


def with_calendar_blocks(panel: DataFrame, time: str, first_day, rows: int = BLOCK_ROWS) -> DataFrame:
    """Block column of an aligned panel, from the day offset (no window needed)."""
    return panel.withColumn(BLOCK_COLUMN, F.floor(F.datediff(col(time), first_day) / rows))


def running(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def value_columns(df: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str] | None) -> list[str]:
    if columns is not None:
        return list(columns)
    skip = {*keys, time}
    return [c for c, t in df.dtypes if c not in skip and not c.startswith("__") and not c.endswith(FLAG_SUFFIX)]


def track_nulls(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``{c}_was_null``: 1 where the value is null, else 0 (NaN and infinity count as present)."""
    keys = as_list(keys)
    cols = value_columns(df, keys, time, columns)
    return df.withColumns({f"{c}{FLAG_SUFFIX}": col(c).isNull().cast("tinyint") for c in cols})


def _row_complete(measures: Sequence[str], use_carried: bool) -> Column:
    cond = F.lit(True)
    for m in measures:
        present = col(m).isNotNull()
        if use_carried:
            present = present | ~col(carries_name(m))
        cond = cond & present
    return cond


def complete_rows(
    panel: DataFrame,
    measures: Sequence[str],
    use_carried: bool = True,
) -> DataFrame:
    """Keep rows on which every measure the series carries is non-null.

    With ``use_carried`` the panel must hold the ``__carries_<m>`` flags from
    :func:`tidemark.operators.align.align_to_calendar`; a measure a series never
    has is then ignored. NaN and infinity count as present. Without it, every
    listed measure must be non-null.
    """
    return panel.where(_row_complete(measures, use_carried))


def complete_days(
    panel: DataFrame,
    measures: Sequence[str],
    time: str = "trade_date",
    use_carried: bool = True,
) -> DataFrame:
    """Keep all rows of the days on which every series' row is complete.

    The per-day verdict is a partial-then-final aggregation (one small row per
    day), joined back on the day; the day table is small enough for the
    runtime planner to broadcast.
    """
    verdict = panel.groupBy(col(time)).agg(F.min(_row_complete(measures, use_carried).cast("int")).alias("__ok"))
    good_days = verdict.where(F.col("__ok") == 1).select(col(time))
    return panel.join(good_days, on=time, how="left_semi")


def gap_summary(
    panel: DataFrame,
    measure: str = "price",
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
) -> DataFrame:
    """Per series: calendar days, missing days, leading and trailing missing runs, longest interior gap."""
    keys = as_list(keys)
    w = series_window(keys, time)
    pos = F.row_number().over(w) - 1
    staged = panel.select(*[col(k) for k in keys], col(time), col(measure).alias("__v")).withColumn("__pos", pos)
    obs = F.col("__v").isNotNull()
    prev_obs = F.last(F.when(obs, F.col("__pos")), ignorenulls=True).over(before(w))
    staged = staged.withColumn("__gap", F.when(obs, F.col("__pos") - prev_obs - 1))
    summary = staged.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(~obs, 1)).alias("n_missing"),
        F.min(F.when(obs, F.col("__pos"))).alias("__first"),
        F.max(F.when(obs, F.col("__pos"))).alias("__last"),
        F.max(F.col("__gap")).alias("__gap"),
    )
    return summary.select(
        *[col(k) for k in keys],
        F.col("n_days"),
        F.col("n_missing"),
        F.coalesce(F.col("__first").cast("bigint"), F.col("n_days")).alias("leading_missing"),
        F.coalesce((F.col("n_days") - 1 - F.col("__last")).cast("bigint"), F.lit(0).cast("bigint")).alias("trailing_missing"),
        F.coalesce(F.col("__gap").cast("bigint"), F.lit(0).cast("bigint")).alias("longest_interior_gap"),
    )


def forward_fill(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """A null takes the nearest earlier non-null value of its series, with no distance limit."""
    keys = as_list(keys)
    cols = value_columns(df, keys, time, columns)
    w = running(series_window(keys, time, df=df))
    return df.withColumns({c: F.last(col(c), ignorenulls=True).over(w) for c in cols})


def backward_fill(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """A null takes the nearest later non-null value of its series; trailing nulls stay."""
    keys = as_list(keys)
    cols = value_columns(df, keys, time, columns)
    w = running(series_window(keys, time, descending=True, df=df))
    return df.withColumns({c: F.last(col(c), ignorenulls=True).over(w) for c in cols})


def linear_fill(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fill interior gaps on the straight line between the neighbouring observations.

    Positions are row numbers in time order (calendar days on an aligned panel).
    Leading and trailing nulls stay; observed values are unchanged.
    """
    keys = as_list(keys)
    cols = value_columns(df, keys, time, columns)
    w = series_window(keys, time, df=df)
    staged = df.withColumn("__pos", F.row_number().over(w))
    past = running(w)
    future = running(series_window(keys, time, descending=True, df=df))
    prev_cols = {}
    next_cols = {}
    for i, c in enumerate(cols):
        point = F.when(col(c).isNotNull(), F.struct(F.col("__pos").alias("p"), col(c).alias("y")))
        prev_cols[f"__prev{i}"] = F.last(point, ignorenulls=True).over(past)
        next_cols[f"__next{i}"] = F.last(point, ignorenulls=True).over(future)
    staged = staged.withColumns(prev_cols).withColumns(next_cols)
    filled = {}
    for i, c in enumerate(cols):
        p0 = F.col(f"__prev{i}")
        p1 = F.col(f"__next{i}")
        line = p0["y"] + (p1["y"] - p0["y"]) * (F.col("__pos") - p0["p"]) / (p1["p"] - p0["p"])
        filled[c] = F.when(col(c).isNotNull(), col(c)).when(p0.isNotNull() & p1.isNotNull(), line)
    helpers = ["__pos", *prev_cols, *next_cols]
    return staged.withColumns(filled).drop(*helpers)


def b_spline_fill(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fill interior gaps with a uniform cubic B-spline over two observations on each side.

    For a null at position p between observations P1 (at p1) and P2 (at p2),
    with P0 the observation before P1 (P1 if none) and P3 the one after P2
    (P2 if none), and t = (p - p1) / (p2 - p1)::

        ((1-t)^3 P0 + (3t^3 - 6t^2 + 4) P1 + (-3t^3 + 3t^2 + 3t + 1) P2 + t^3 P3) / 6
    """
    keys = as_list(keys)
    cols = value_columns(df, keys, time, columns)
    w = series_window(keys, time, df=df)
    staged = df.withColumn("__pos", F.row_number().over(w))

    def near(side: str, nth: int, value: str) -> Column:
        """The nth one that is not null before (``lag``) or after (``lead``) a row."""
        return F.expr(f"{side}({value}, {nth}) IGNORE NULLS").over(w)

    # All in the order of the first window, so each series is sorted once, before it gets wider.
    around = {}
    for i, c in enumerate(cols):
        name = quote(c)
        for p, (side, nth) in enumerate((("lag", 2), ("lag", 1), ("lead", 1), ("lead", 2))):
            around[f"__p{p}_{i}"] = near(side, nth, name)
        around[f"__left{i}"] = near("lag", 1, f"if({name} is null, null, __pos)")
        around[f"__right{i}"] = near("lead", 1, f"if({name} is null, null, __pos)")
    staged = staged.withColumns(around)
    filled = {}
    for i, c in enumerate(cols):
        p0, p1, p2, p3, left, right = (F.col(f"__{n}{i}") for n in ("p0_", "p1_", "p2_", "p3_", "left", "right"))
        t = (F.col("__pos") - left) / (right - left)
        curve = (
            F.pow(1 - t, 3) * F.coalesce(p0, p1)
            + (3 * F.pow(t, 3) - 6 * F.pow(t, 2) + 4) * p1
            + (-3 * F.pow(t, 3) + 3 * F.pow(t, 2) + 3 * t + 1) * p2
            + F.pow(t, 3) * F.coalesce(p3, p2)
        ) / 6
        filled[c] = F.when(col(c).isNotNull(), col(c)).when(left.isNotNull() & right.isNotNull(), curve)
    return staged.withColumns(filled).drop("__pos", *around)


def interpolate(
    df: DataFrame,
    method: str,
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fill by method name (case-sensitive), one of :data:`FILL_METHODS`.

    "None" returns the input unchanged; an unknown name raises ``ValueError``.
    """
    from tidemark.operators import curves, spline

    fills = {
        "ffill": forward_fill,
        "bfill": backward_fill,
        "linear": linear_fill,
        "b_spline": b_spline_fill,
        "cubic_spline": spline.cubic_spline_fill,
        "Chebyshev": curves.chebyshev_fill,
        "radial_basis_function": curves.radial_basis_fill,
    }
    if method == "None":
        return df
    if method not in fills:
        raise ValueError(f"no fill method is named {method!r}; there are {', '.join(fills)} and None")
    return fills[method](df, keys, time, columns)
