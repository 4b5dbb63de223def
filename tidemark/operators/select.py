"""Choosing features by what they are instead of by their names.

The feature pipeline writes into the metadata of each column which ``measure`` it
belongs to, its ``family`` (``value``, ``missing``, ``moving_average``, ``ewma``,
``return``, ``rolling_std`` or ``rolling_var``) and the column it is taken ``of``. It stays with
the column in selections, filters and Parquet files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tidemark.columns import as_list, col


def select_features(
    features: DataFrame,
    series: str | None = None,
    measures: str | Iterable[str] | None = None,
    families: str | Iterable[str] | None = None,
    key: str = "series",
    time: str = "trade_date",
) -> DataFrame:
    """Key and date with the chosen features, those of one column side by side; rows of one series if it is named.

    Each choice that is left out chooses everything. A series is chosen by its whole name.
    """
    chosen = [f for f in features.schema.fields if f.metadata.get("family")]
    if measures is not None:
        chosen = [f for f in chosen if f.metadata["measure"] in as_list(measures)]
    if families is not None:
        chosen = [f for f in chosen if f.metadata["family"] in as_list(families)]
    sources = list(dict.fromkeys(f.metadata["of"] for f in chosen))
    chosen.sort(key=lambda f: sources.index(f.metadata["of"]))
    rows = features if series is None else features.where(col(key) == series)
    return rows.select(col(key), col(time), *[col(f.name) for f in chosen])


def as_columns_of(features: DataFrame, series: str, key: str = "series", time: str = "trade_date") -> DataFrame:
    """The rows of one series with its name before that of each feature, ready to plot or to join by date."""
    names = [c for c in features.columns if c not in (key, time)]
    return features.where(col(key) == series).select(col(time), *[col(c).alias(f"{series}_{c}") for c in names])
