"""How well each fill method restores values that are known."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.columns import as_list, col
from tidemark.functions.numeric import is_finite
from tidemark.operators.missing import before, series_window


def fill_errors(
    df: DataFrame, keys: str | Sequence[str] = "series", time: str = "trade_date", columns: Sequence[str] = ()
) -> DataFrame:
    """Mean absolute error per series, measure and method, hiding one value at a time.

    Every finite value with an earlier and a later one is predicted from these two:
    by the earlier (``ffill``), the later (``bfill``), and the straight line between
    them in calendar days (``linear``). Returns ``keys, measure, method, n,
    mean_abs_error`` for every series; the error is null where nothing was hidden.
    """
    keys = as_list(keys)
    past = before(series_window(keys, time, df=df))
    future = before(series_window(keys, time, descending=True, df=df))
    points = {}
    for i, c in enumerate(columns):
        point = F.when(is_finite(col(c)) & col(time).isNotNull(), F.struct(col(time).alias("day"), col(c).cast("double").alias("x")))
        points[f"__at{i}"] = point
        points[f"__past{i}"] = F.last(point, ignorenulls=True).over(past)
        points[f"__next{i}"] = F.last(point, ignorenulls=True).over(future)
    staged = df.select(*[col(k) for k in keys], *[p.alias(name) for name, p in points.items()])

    def result(i: int, measure: str, method: str) -> Column:
        at, past, following = (F.col(f"__{which}{i}") for which in ("at", "past", "next"))
        share = F.datediff(at["day"], past["day"]) / F.datediff(following["day"], past["day"])
        guess = {"ffill": past["x"], "bfill": following["x"], "linear": past["x"] + (following["x"] - past["x"]) * share}[method]
        hidden = at.isNotNull() & past.isNotNull() & following.isNotNull()
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(method).alias("method"),
            F.count(F.when(hidden, 1)).alias("n"),
            F.avg(F.when(hidden, F.abs(guess - at["x"]))).alias("mean_abs_error"),
        )

    results = [result(i, c, method) for i, c in enumerate(columns) for method in ("ffill", "bfill", "linear")]
    grouped = staged.groupBy(*[col(k) for k in keys]).agg(F.array(*results).alias("__results"))
    return grouped.select(*[col(k) for k in keys], F.inline("__results"))
