"""Features by settings table, by name and after new exports, against the plain ways to get them."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, data_dir
from tidemark.operators import exports as ex
from tidemark.operators.requested import requested_features
from tidemark.operators.select import select_features
from tidemark.plans import jobs
from tidemark.plans.refresh import price_features, refresh_price_features, save_price_features
from tidemark.sources.tables import read_saved, read_table, saved_versions


def same_tables(got, want, keys=("series", "trade_date")):
    assert got.columns == want.columns
    assert_same_rows(got.columns, got.collect(), want.collect(), list(keys))


@pytest.mark.parametrize("bad", ["kind = 'ewma' and decay_value > 1 and decay = 'alpha'", "kind = 'moving_average' and window = 20"])
def test_runs_with_bad_or_colliding_settings_are_rejected(spark, bad):
    specs = read_table(spark, data_dir("sf0.001"), "feature_specs").where(bad)
    if bad.startswith("kind = 'moving"):
        specs = specs.limit(1).unionByName(specs.limit(1).withColumn("spec_id", F.lit(999).cast("long")))
    with pytest.raises(ValueError, match="invalid|collide"):
        requested_features(jobs.forward_fill(spark, data_dir("sf0.001")), specs, measures=["price"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_volatility_of_one_series_by_name(spark, scale):
    found = jobs.select_features_by_name(spark, data_dir(scale))
    assert found.columns == ["trade_date", *[f"Gold_high{of}_rolling_std_{n}d" for of in ("", "_log_return") for n in (20, 50, 200, 365, 730)]]
    lines, files = (read_table(spark, data_dir(scale), t) for t in ("quote_lines", "export_files"))
    everything = jobs.feature_pipeline(ex.clean_exports(lines, files, keep_change=False))
    want = everything.where("series = 'Gold'").select("trade_date", *[F.col(c.removeprefix("Gold_")).alias(c) for c in found.columns[1:]])
    same_tables(found, want, ["trade_date"])


def test_features_are_chosen_by_what_they_are(spark):
    features = jobs.features_from_saved_bars(spark, data_dir("sf0.001"))
    assert select_features(features, series="no such series").count() == 0
    assert len(select_features(features).columns) == len(features.columns)
    assert select_features(features, families="ewma", measures="low").columns == ["series", "trade_date", "low_ewma_alpha_0.1", "low_ewma_span_20", "low_ewma_hl_10"]
    assert len(select_features(features, families=["rolling_std"]).columns) == 2 + 50


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_features_equal_those_of_all_files(spark, scale, tmp_path):
    lines, files = (read_table(spark, data_dir(scale), t) for t in ("quote_lines", "export_files"))
    want = price_features(ex.clean_exports(lines, files)).cache()
    early = F.col("modified_at") < F.lit(jobs.MERGE_CUTOFF)
    bars, features = f"{tmp_path}/bars", f"{tmp_path}/features"
    save_price_features(lines, files.where(early), bars, features)
    assert refresh_price_features(spark, lines, files.where(~early), files, bars, features)
    same_tables(read_saved(spark, features), want)
    # A second run finds nothing to do.
    assert not refresh_price_features(spark, lines, files.where(~early), files, bars, features)
    assert len(saved_versions(spark, features)) == 2 and math.isfinite(want.count())
