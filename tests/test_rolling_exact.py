"""Rolling statistics on values that defeat running sums, and settings that must be rejected."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from comparing import data_dir
from tidemark.plans import jobs
from tidemark.settings import Decay, Frame, InvalidSetting, Spread, read_returns


@pytest.mark.parametrize(
    "read",
    [
        lambda: Frame(0), lambda: Frame(3, 4), lambda: Frame(True), lambda: Frame(2.5),
        lambda: Spread.read({"window_size": 5, "stats": "std"}), lambda: Spread.read({"stats": ["std"]}),
        lambda: Decay.read({"alpha": 0}), lambda: Decay.read({"alpha": 1.5}), lambda: Decay.read({"span": 0.5}),
        lambda: Decay.read({"half_life": math.inf}), lambda: Decay.read({}), lambda: Decay.read([1]),
        lambda: read_returns([]), lambda: read_returns(["Log"]), lambda: read_returns(None),
    ],
)
def test_bad_settings_are_rejected(read):
    with pytest.raises(InvalidSetting):
        read()


def test_decay_edges():
    assert Decay.read({"alpha": 1}).alpha == 1 and Decay.read({"span": 1}).alpha == 1
    assert math.isclose(Decay.read({"half_life": 1}).alpha, 0.5)
    assert Decay.read({"span": 20}).suffix == "_ewma_span_20"


def test_feature_job_equals_independent_features(spark):
    """All 21 columns of two measures against pandas, and the layout of the rest."""
    folder = data_dir("sf0.001")
    features = jobs.features_from_saved_bars(spark, folder)
    assert len(features.columns) == 2 + 5 * 21
    got = features.toPandas().sort_values(["series", "trade_date"]).reset_index(drop=True)
    bars = pd.read_parquet(f"{folder}/daily_bars.parquet").dropna(subset="trade_date")
    bars["trade_date"] = pd.to_datetime(bars["trade_date"])
    days = pd.date_range(bars.trade_date.min(), bars.trade_date.max(), name="trade_date")
    # pandas takes NaN for a missing value, so series that hold one are left out.
    wild = {r.series for r in spark.read.parquet(f"{folder}/daily_bars.parquet").filter("isnan(price) or isnan(volume)").select("series").collect()}
    compared = 0
    for series, rows in got.groupby("series"):
        own = bars[bars.series == series].drop_duplicates("trade_date").set_index("trade_date")
        for m in ("price", "volume"):
            raw = own[m].reindex(days)
            if series in wild or not np.isfinite(raw.dropna()).all():
                continue
            x = raw.ffill()
            with np.errstate(all="ignore"):
                log = np.log(x).diff()
            want = {m: x, f"{m}_was_null": raw.isna().astype(int), f"{m}_log_return": log}
            want |= {f"{m}_ewma_alpha_0.1": x.ewm(alpha=0.1).mean(), f"{m}_ewma_span_20": x.ewm(span=20).mean(), f"{m}_ewma_hl_10": x.ewm(halflife=10).mean()}
            for n in (20, 50, 200, 365, 730):
                want[f"{m}_ma_{n}d"] = x.rolling(n, min_periods=1).mean()
                want[f"{m}_rolling_std_{n}d"] = x.rolling(n, min_periods=2).apply(lambda v: np.std(v[~np.isnan(v)], ddof=1) if (~np.isnan(v)).sum() > 1 else np.nan, raw=True)
                if (x.dropna() > 0).all():
                    want[f"{m}_log_return_rolling_std_{n}d"] = log.rolling(n, min_periods=2).apply(lambda v: np.std(v[~np.isnan(v)], ddof=1), raw=True)
            for name, values in want.items():
                scale = 1 + np.nanmax(np.abs(values), initial=0)
                assert np.allclose(rows[name].astype(float), values, rtol=1e-7, atol=1e-9 * scale, equal_nan=True), (series, name)
                compared += 1
    assert compared > 60
