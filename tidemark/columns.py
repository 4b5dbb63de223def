"""Column-name helpers shared by every operator.

Feature names encode their parent column and operator (``price_ma_20d``,
``high_ewma_alpha_0.1``); some contain dots or spaces, so every reference to a
column goes through :func:`col`, which quotes the name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measures of a cleaned daily bar, in output order.
DEFAULT_MEASURES: tuple[str, ...] = ("price", "open", "high", "low", "volume")

# Substrings that mark a column as a derived feature rather than a base value.
FEATURE_MARKERS: tuple[str, ...] = ("_ma_", "_ewma_", "_rolling_std_", "_rolling_var_")
FLAG_SUFFIX = "_was_null"
PERCENT_SUFFIX = "_percent_return"
LOG_SUFFIX = "_log_return"


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Column reference that tolerates dots, spaces and other symbols."""
    return F.col(quote(name))


def as_list(value: str | Iterable[str] | None) -> list[str]:
    if value is None:
        return []
    if isinstance(value, str):
        return [value]
    return list(value)


def base_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns that receive features: values and plain returns.

    Left out are the excluded (key and order) columns, missing-value flags,
    moving averages, EWMAs, rolling statistics, and a return of a return
    (a name ending in one return suffix while containing the other).
    """
    skip = set(exclude)
    out = []
    for name in df.columns:
        if name in skip or name.endswith(FLAG_SUFFIX):
            continue
        if any(marker in name for marker in FEATURE_MARKERS):
            continue
        if name.endswith(LOG_SUFFIX) and PERCENT_SUFFIX in name:
            continue
        if name.endswith(PERCENT_SUFFIX) and LOG_SUFFIX in name:
            continue
        out.append(name)
    return out


def check_unique_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` when two requested features would share an output name."""
    seen: set[str] = set()
    for name in names:
        if name in seen:
            raise ValueError(f"two feature settings produce the column {name!r}")
        seen.add(name)
