"""Date bounds, the shared daily calendar, and alignment of all series on it.

The aligned panel is long: one row per series and calendar day. Every series
therefore has exactly the same number of rows (the calendar length), which
keeps the per-series windows of later operators balanced whatever the input
skew. The calendar bounds stay inside the plan as scalar subqueries, so nothing
is collected to the driver. The observations are shuffled by series once; each then
expands to the days up to the next one, without a join, and every later window
over a series reuses that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.columns import as_list, col

NO_DATES_MESSAGE = "cannot build a calendar: no row has a date"


def date_bounds(df: DataFrame, keys: str | Sequence[str] = "series", time: str = "trade_date") -> DataFrame:
    """Least and greatest date and dated-row count per series, plus an overall row.

    The overall row has null keys. Rows with a null date are ignored, so a
    series whose dates are all null gives no row of its own.
    """
    keys = as_list(keys)
    dated = df.where(col(time).isNotNull())
    aggs = [
        F.min(col(time)).alias("first_date"),
        F.max(col(time)).alias("last_date"),
        F.count(F.lit(1)).alias("n_dated"),
    ]
    if len(keys) == 1:
        return dated.rollup(*[col(k) for k in keys]).agg(*aggs)
    return dated.groupingSets([[col(k) for k in keys], []], *[col(k) for k in keys]).agg(*aggs)


def calendar_bounds(df: DataFrame, time: str = "trade_date") -> tuple[Column, Column]:
    """The overall least and greatest date as scalar-subquery columns.

    Evaluating the lower bound raises an error when no row has a date.
    """
    lo = df.select(F.min(col(time))).scalar()
    hi = df.select(F.max(col(time))).scalar()
    checked_lo = F.coalesce(lo, F.raise_error(F.lit(NO_DATES_MESSAGE)).cast("date"))
    return checked_lo, hi


def master_calendar(df: DataFrame, time: str = "trade_date") -> DataFrame:
    """Every day from the overall first to the last date, with its offset from the first.

    Weekends and holidays are included whether or not any series traded.
    The job fails when no row has a date.
    """
    lo, hi = calendar_bounds(df, time)
    days = df.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias(time))
    return days.select(col(time), F.datediff(col(time), lo).cast("int").alias("day_index"))


def carries_name(measure: str) -> str:
    return f"__carries_{measure}"


def align_to_calendar(
    df: DataFrame,
    keys: str | Sequence[str] = "series",
    time: str = "trade_date",
    measures: Sequence[str] | None = None,
    carried_flags: bool = False,
    position: str | None = None,
) -> DataFrame:
    """Give every series one row per day of the shared calendar.

    One row per series and day between the overall least and greatest date;
    measures come from the series' row for that day, else null. Null-dated
    rows are dropped, NaN stays a value, and a series whose dates are all null
    still gets every day with null measures. The input must hold at most one
    row per series and date (deduplicate first otherwise).

    ``carried_flags`` adds ``__carries_<m>`` columns, true where the series has the
    measure on at least one of its rows;
    ``position`` names an optional column holding the day's offset from the
    calendar start.
    """
    keys = as_list(keys)
    if measures is None:
        measures = [c for c in df.columns if c not in keys and c != time]
    lo, hi = calendar_bounds(df, time)
    whole = Window.partitionBy(*[col(k) for k in keys])
    by_day = whole.orderBy(col(time).asc_nulls_last())
    carried = {carries_name(m): F.count(col(m)).over(whole) > 0 for m in measures} if carried_flags else {}
    observed = df.select(
        *[col(k) for k in keys],
        *[col(m) for m in measures],
        *[flag.alias(name) for name, flag in carried.items()],
        col(time).alias("__day"),
        F.row_number().over(by_day).alias("__nth"),
        F.lead(col(time)).over(by_day).alias("__next"),
    )
    # Each observation stands for the days up to the next one, the first also for those before it.
    # A row without a date counts only where its series has no other.
    first = F.when(F.col("__nth") == 1, lo).otherwise(F.col("__day"))
    last = F.when(F.col("__next").isNull(), hi).otherwise(F.greatest(F.date_sub("__next", 1), F.col("__day")))
    days = observed.where("__day is not null or __nth = 1").withColumn(time, F.explode(F.sequence(first, last)))
    panel = days.select(
        *[col(k) for k in keys],
        col(time),
        *[F.when(col(time) == F.col("__day"), col(m)).alias(m) for m in measures],
        *[col(name) for name in carried],
    )
    if position:
        panel = panel.withColumn(position, F.datediff(col(time), lo))
    return panel
