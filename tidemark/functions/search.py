"""Binary search in a sorted array column, as a built-in higher-order expression.

Used to place a value among per-series quantile points without leaving the
JVM: ``ceil(log2(n)) + 1`` halving steps of ``aggregate`` instead of a scan.
The expression is written as SQL text, which keeps plan building cheap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_at_most_sql(sorted_values: str, x: str, max_len: int, strict: bool = False) -> str:
    """SQL for the number of elements ``<= x`` (``< x`` when ``strict``) of an ascending array."""
    steps = max(1, math.ceil(math.log2(max(max_len, 1) + 1)) + 1)
    cmp = "<" if strict else "<="
    mid = "CAST(floor((acc.lo + acc.hi) / 2) AS INT)"
    probe = f"element_at({sorted_values}, least({mid}, size({sorted_values}) - 1) + 1)"
    right = f"({probe} {cmp} {x})"
    return (
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0, 'hi', size({sorted_values})), "
        f"(acc, i) -> CASE WHEN acc.lo < acc.hi AND {right} THEN named_struct('lo', {mid} + 1, 'hi', acc.hi) "
        f"WHEN acc.lo < acc.hi THEN named_struct('lo', acc.lo, 'hi', {mid}) ELSE acc END, acc -> acc.lo)"
    )


def count_at_most(sorted_values: str, x: str, max_len: int, strict: bool = False) -> Column:
    """Number of elements ``<= x`` (``< x`` when ``strict``) in an ascending array column.

    ``sorted_values`` and ``x`` are SQL expressions (for example quoted column
    names); ``max_len`` bounds the array length and fixes the number of steps.
    """
    return F.expr(count_at_most_sql(sorted_values, x, max_len, strict))
