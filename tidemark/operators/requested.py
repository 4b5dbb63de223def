"""Features that a table of settings asks for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.columns import as_list, col
from tidemark.operators.ewma import EwmaSpec, ewma_columns
from tidemark.operators.returns import add_log_returns, add_percent_returns
from tidemark.operators.rolling import RollingRequest, rolling_columns
from tidemark.operators.series_pass import add_series_columns
from tidemark.operators.specs import require_unique_names, require_valid, spec_suffixes
from tidemark.settings import Decay


def requested_features(
    panel: DataFrame, specs: DataFrame, keys: str | Sequence[str] = "series", time: str = "trade_date", measures: Sequence[str] = ()
) -> DataFrame:
    """One row per row of the panel and requested feature, with that feature of each measure.

    ``feature`` is the name's suffix, such as ``_ma_20d``. Rolling statistics are taken of
    the measures and of every requested return. The settings (see
    :mod:`tidemark.operators.specs`) come to the driver, as they make the plan; the run is
    rejected with a ``ValueError`` if one is invalid or two produce one name.
    """
    keys, measures = as_list(keys), list(measures)
    named = spec_suffixes(require_unique_names(require_valid(specs)))
    settings = specs.drop("stats", "return_types").join(named, "spec_id").orderBy("spec_id", "suffix").collect()

    steps = {"percent": add_percent_returns, "log": add_log_returns}
    returns = [s.suffix for s in settings if s.kind == "returns"]
    for s in settings:
        if s.kind == "returns":
            panel = steps[s.part](panel, keys, time, measures)
    rolling, averages, features = [], [], list(returns)
    for s in settings:
        if s.kind == "ewma":
            alpha, adjust, gaps = Decay(s.decay, s.decay_value).alpha, s.adjust is not False, bool(s.ignore_nulls)
            averages += [EwmaSpec(m, alpha, adjust, gaps, 1, m + s.suffix) for m in measures]
            features.append(s.suffix)
        elif s.kind in ("moving_average", "rolling"):
            inputs = ["", *(returns if s.kind == "rolling" else [])]
            rolling += [RollingRequest(m + i, s.window, s.part or "mean", s.min_samples or 1, m + i + s.suffix) for i in inputs for m in measures]
            features += [i + s.suffix for i in inputs]
    wide = add_series_columns(panel, [*ewma_columns(averages), *rolling_columns(rolling)], keys, time)
    rows = [F.struct(F.lit(f).alias("feature"), *[col(m + f).alias(m) for m in measures]) for f in features]
    if not rows:
        return panel.limit(0).select(*[col(k) for k in [*keys, time]], F.lit("").alias("feature"), *[col(m) for m in measures])
    return wide.select(*[col(k) for k in [*keys, time]], F.explode(F.array(*rows)).alias("row")).select(*[col(k) for k in [*keys, time]], "row.*")
