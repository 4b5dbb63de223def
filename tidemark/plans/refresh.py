"""Keeping a saved feature table current when new exports arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import exports as ex
from tidemark.plans.pipeline import feature_pipeline
from tidemark.session import cut_lineage
from tidemark.sources.tables import read_saved, save_table

PRICE_FEATURES = ["price", "price_ma_20d", "price_ma_730d", "price_ewma_span_20", "price_log_return", "price_log_return_rolling_std_20d"]


def price_features(bars: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Forward-filled daily price of each series with its averages, return and volatility."""
    features = feature_pipeline(
        bars, measures=["price"], track_nans=False, ma_configs=[(20, 1), (730, 1)], ewma_configs=[{"span": 20}],
        rolling_var_features=[{"window_size": 20, "stats": ["std"]}], only=only,
    )
    return features.select("series", "trade_date", *PRICE_FEATURES)


def save_price_features(lines: DataFrame, files: DataFrame, bars_path: str, features_path: str) -> None:
    """Clean the given export files and save their rows and features as new tables."""
    spark = lines.sparkSession
    save_table(ex.clean_exports_with_source(lines, files), bars_path)
    save_table(price_features(read_saved(spark, bars_path)), features_path)


def refresh_price_features(spark: SparkSession, lines: DataFrame, new_files: DataFrame, all_files: DataFrame, bars_path: str, features_path: str) -> bool:
    """Bring both saved tables up to date with new export files, late ones of old dates included.

    Features are computed anew for series with a changed row; all others keep theirs, unless
    the calendar that all series share has grown. The features are saved before the rows
    they come from, so after a stop at any point the same call finds the same changes and
    does what is left. Returns whether anything was written; a second call writes nothing.
    """
    saved, features = read_saved(spark, bars_path), read_saved(spark, features_path)
    checks = ex.header_check(ex.read_files(all_files))
    merged = cut_lineage(ex.merge_cleaned(saved, ex.clean_exports_with_source(lines, new_files), checks))
    bounds = [F.min("trade_date"), F.max("trade_date")]
    changed = merged.where("action <> 'kept'").select("series").distinct()
    moved = merged.agg(*bounds).first() != saved.agg(*bounds).first()
    dropped = saved.select("series").distinct().join(merged, "series", "left_anti")
    if not moved and changed.isEmpty() and dropped.isEmpty():
        return False
    rows = merged.drop("action")
    if moved:
        save_table(price_features(rows), features_path)
    else:
        kept = features.join(changed, "series", "left_anti").join(merged, "series", "left_semi")
        save_table(kept.unionByName(price_features(rows, changed)), features_path)
    save_table(rows, bars_path)
    return True
