"""Named jobs over a data folder.

Each job takes a session and a data folder holding the input tables as
``<folder>/<table>.parquet`` and returns a lazy DataFrame. The tables:

* ``daily_bars``: saved cleaned bars, ``series, trade_date, price, open,
  high, low, volume``;
* ``quote_lines`` and ``export_files``: the raw export lines and file listing
  (see :mod:`tidemark.operators.exports`);
* ``feature_specs``: requested feature settings (see :mod:`tidemark.operators.specs`);
* ``orders``: order records, used as daily price series per order priority.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.columns import DEFAULT_MEASURES, col
from tidemark.operators import curves
from tidemark.operators import exports as ex
from tidemark.operators.align import align_to_calendar, date_bounds, master_calendar as build_calendar
from tidemark.operators.backtest import fill_errors
from tidemark.operators.ewma import exponential_weighted_moving_average
from tidemark.operators.missing import (
    b_spline_fill as fill_b_spline,
    backward_fill as fill_backward,
    complete_days,
    complete_rows,
    forward_fill as fill_forward,
    gap_summary,
    linear_fill,
    track_nulls,
)
from tidemark.operators.requested import requested_features as compute_requested
from tidemark.operators.returns import add_log_returns, add_percent_returns, add_returns
from tidemark.operators.rolling import RollingRequest, add_rolling_stats, moving_average, rolling_features
from tidemark.operators.scale import (
    minmax_scale,
    power_transform_fit,
    quantile_transform as quantile_map,
    robust_scale,
    standard_scale,
)
from tidemark.operators.select import as_columns_of, select_features
from tidemark.operators.specs import first_of_each_name, name_collisions, validate_specs
from tidemark.operators.stats import cross_series_correlation, cross_series_covariance, latest_rows, pairwise_matrix
from tidemark.operators.wide import export_wide
from tidemark.plans.pipeline import DEFAULT_WINDOWS, feature_pipeline
from tidemark.plans.refresh import refresh_price_features, save_price_features
from tidemark.session import cut_lineage, warehouse_path
from tidemark.sources.tables import read_saved, read_table, save_table

KEY = "series"
TIME = "trade_date"
MEASURES = list(DEFAULT_MEASURES)
BAR_COLUMNS = [KEY, TIME, *MEASURES]

# Exports written before this instant form the saved table that later exports are merged into.
MERGE_CUTOFF = dt.datetime(2020, 1, 1)
# Training rows for the train-period scaler end before this day.
TRAIN_END = dt.date(2020, 1, 1)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_bars").select(*[col(c) for c in BAR_COLUMNS])


def new_table_path(spark: SparkSession, name: str) -> str:
    """A path in the session's warehouse that no other call uses."""
    return warehouse_path(spark, "tidemark", f"{name}-{uuid.uuid4().hex}")


def _panel(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return align_to_calendar(_bars(spark, data_dir), KEY, TIME, MEASURES, **kw)


# ---------------------------------------------------------------------------
# Calendar and alignment
# ---------------------------------------------------------------------------


def series_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last trade date and dated-row count per series, plus an overall row (series null)."""
    return date_bounds(_bars(spark, data_dir), KEY, TIME)


def master_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day from the overall first to the last trade date, with its day index; fails with no dates."""
    return build_calendar(_bars(spark, data_dir), TIME)


def align_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series on every calendar day, measures null where the series has no row."""
    return _panel(spark, data_dir)


def missing_value_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned panel with a ``{m}_was_null`` flag per measure, taken before any filling."""
    return track_nulls(_panel(spark, data_dir), KEY, TIME, MEASURES)


def complete_days_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the days on which every series has every measure it carries."""
    panel = _panel(spark, data_dir, carried_flags=True)
    return complete_days(panel, MEASURES, TIME).select(*[col(c) for c in BAR_COLUMNS])


def complete_rows_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows on which the series has every measure it carries."""
    panel = _panel(spark, data_dir, carried_flags=True)
    return complete_rows(panel, MEASURES).select(*[col(c) for c in BAR_COLUMNS])


def gap_summary_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing price days per series on the shared calendar: total, leading, trailing, longest interior gap."""
    return gap_summary(_panel(spark, data_dir), "price", KEY, TIME)


def latest_rows_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recent dated rows of every series, ``recency`` 1 for the latest."""
    rows = latest_rows(_bars(spark, data_dir), 5, KEY, TIME)
    return rows.select(KEY, TIME, F.col("recency").cast("int"), *MEASURES)


# ---------------------------------------------------------------------------
# Returns, averages and rolling statistics (no filling)
# ---------------------------------------------------------------------------


def percent_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day percent return (a fraction) of every measure on the aligned panel."""
    return add_percent_returns(_panel(spark, data_dir), KEY, TIME, MEASURES)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-day log return of every measure on the aligned panel."""
    return add_log_returns(_panel(spark, data_dir), KEY, TIME, MEASURES)


def percent_and_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both return types at once, which also yields the log return of the percent return."""
    out = add_returns(_panel(spark, data_dir), ["percent", "log"], KEY, TIME)
    order = [*BAR_COLUMNS] + [
        f"{m}{s}" for m in MEASURES for s in ("_percent_return", "_log_return", "_percent_return_log_return")
    ]
    return out.select(*[col(c) for c in order])


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple moving averages over 20, 50, 200, 365 and 730 rows of every measure."""
    out = moving_average(_panel(spark, data_dir), [(n, 1) for n in DEFAULT_WINDOWS], KEY, TIME, MEASURES)
    order = [*BAR_COLUMNS] + [f"{m}_ma_{n}d" for m in MEASURES for n in DEFAULT_WINDOWS]
    return out.select(*[col(c) for c in order])


def _rolling_query(spark: SparkSession, data_dir: str, stat: str) -> DataFrame:
    configs = [{"window_size": n, "stats": [stat]} for n in DEFAULT_WINDOWS]
    out = add_rolling_stats(_panel(spark, data_dir), configs, KEY, TIME, MEASURES)
    order = [*BAR_COLUMNS] + [f"{m}_rolling_{stat}_{n}d" for m in MEASURES for n in DEFAULT_WINDOWS]
    return out.select(*[col(c) for c in order])


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sample standard deviation over 20 to 730 rows of every measure."""
    return _rolling_query(spark, data_dir, "std")


def rolling_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling sample variance over 20 to 730 rows of every measure."""
    return _rolling_query(spark, data_dir, "var")


def rolling_stats_on_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling volatility: std of forward-filled daily log returns over 20 to 730 rows."""
    filled = fill_forward(_panel(spark, data_dir), KEY, TIME, MEASURES)
    with_returns = add_log_returns(filled, KEY, TIME, MEASURES)
    reqs = [
        RollingRequest(f"{m}_log_return", n, "std", 1, f"{m}_log_return_rolling_std_{n}d")
        for m in MEASURES
        for n in DEFAULT_WINDOWS
    ]
    out = rolling_features(with_returns, reqs, KEY, TIME)
    order = [*BAR_COLUMNS]
    for m in MEASURES:
        order += [f"{m}_log_return"] + [f"{m}_log_return_rolling_std_{n}d" for n in DEFAULT_WINDOWS]
    return out.select(*[col(c) for c in order])


def moving_average_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages that need a minimum count: (3 rows, 2 values) and (10 rows, 10 values)."""
    out = moving_average(_panel(spark, data_dir), [(3, 2), (10, 10)], KEY, TIME, MEASURES)
    order = [*BAR_COLUMNS] + [f"{m}_ma_{n}d" for m in MEASURES for n in (3, 10)]
    return out.select(*[col(c) for c in order])


def rolling_stats_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling std and variance over 5 rows with at least 3 values."""
    configs = [{"window_size": 5, "stats": ["std", "var"], "min_samples": 3}]
    out = add_rolling_stats(_panel(spark, data_dir), configs, KEY, TIME, MEASURES)
    order = [*BAR_COLUMNS] + [f"{m}_rolling_{s}_5d" for m in MEASURES for s in ("std", "var")]
    return out.select(*[col(c) for c in order])


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponential averages of every measure: alpha 0.1, span 20, half-life 10, and alpha 0.25 as a plain recursion."""
    ways = [{"alpha": 0.1}, {"span": 20}, {"half_life": 10}, {"alpha": 0.25, "adjust": False, "ignore_nulls": True}]
    out = exponential_weighted_moving_average(_panel(spark, data_dir), ways, KEY, TIME, MEASURES)
    order = [f"{m}_ewma_{way}" for m in MEASURES for way in ("alpha_0.1", "span_20", "hl_10", "alpha_0.25")]
    return out.select(*BAR_COLUMNS, *[col(c).alias(c.replace(".", "_")) for c in order])


# ---------------------------------------------------------------------------
# Fills
# ---------------------------------------------------------------------------


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls take the last earlier value of the series, however far back."""
    return fill_forward(_panel(spark, data_dir), KEY, TIME, MEASURES)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls take the next later value of the series."""
    return fill_backward(_panel(spark, data_dir), KEY, TIME, MEASURES)


def linear_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior gaps on a straight line between neighbouring observations."""
    return linear_fill(_panel(spark, data_dir), KEY, TIME, MEASURES)


def b_spline_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior gaps on a uniform cubic B-spline over two observations on each side."""
    return fill_b_spline(_panel(spark, data_dir), KEY, TIME, MEASURES)


def cubic_spline_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior gaps from a natural cubic spline through each series' finite observations."""
    from tidemark.operators.spline import cubic_spline_fill as fill_cubic

    return fill_cubic(_panel(spark, data_dir), KEY, TIME, MEASURES)


def chebyshev_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior gaps from one least-squares Chebyshev series over each series' observations."""
    return curves.chebyshev_fill(_panel(spark, data_dir), KEY, TIME, MEASURES)


def radial_basis_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior gaps by Gaussian interpolation of the three nearest observations on each side."""
    return curves.radial_basis_fill(_panel(spark, data_dir), KEY, TIME, MEASURES)


def fill_method_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error of forward, backward and linear filling on known values, hidden one at a time."""
    return fill_errors(_bars(spark, data_dir), KEY, TIME, MEASURES)


# ---------------------------------------------------------------------------
# Export ingest
# ---------------------------------------------------------------------------


def _exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "quote_lines"), read_table(spark, data_dir, "export_files")


def export_folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files the folder loader reads, their series and their order within the series."""
    files = read_table(spark, data_dir, "export_files")
    return ex.read_files(files).select("file_id", "series", "file_name", "file_order", "header")


def header_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series folder: files, distinct headers, Date and Change % presence, and status."""
    files = read_table(spark, data_dir, "export_files")
    return ex.header_check(ex.read_files(files)).select(
        "series", "n_files", "n_headers", "has_date", "has_change", "status"
    )


def parse_export_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct exported date text, its parsed date, and how many lines hold it."""
    from tidemark.functions.parsing import parse_mdy_date

    lines = read_table(spark, data_dir, "quote_lines")
    counted = lines.where(F.col("trade_date").isNotNull()).groupBy(F.col("trade_date").alias("date_text")).count()
    return counted.select("date_text", parse_mdy_date(F.col("date_text")).alias("parsed"), F.col("count").alias("n_lines"))


def parse_formatted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct measure text of the exports and its value under the export number rule."""
    from tidemark.functions.parsing import parse_formatted_number

    lines = read_table(spark, data_dir, "quote_lines")
    fields = ["price", "open", "high", "low", "volume", "change_pct"]
    texts = lines.select(F.explode(F.array(*[F.col(c) for c in fields])).alias("raw_text"))
    distinct = texts.where(F.col("raw_text").isNotNull()).distinct()
    return distinct.select("raw_text", parse_formatted_number(F.col("raw_text")).alias("value"))


def first_wins_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning export line per series and parsed date, and how many lines competed."""
    lines, files = _exports(spark, data_dir)
    return ex.first_wins(ex.attach_lines(lines, ex.read_files(files)), count_candidates=True)


def clean_series_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, deduplicated daily rows per series folder, keeping the change column, in date order."""
    lines, files = _exports(spark, data_dir)
    cleaned = ex.clean_exports(lines, files, keep_change=True)
    return cleaned.orderBy(F.col("series"), F.col("trade_date").asc_nulls_first())


def ingest_exports_to_parquet(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the whole export folder and save it as the new version of the table at ``output``.

    Returns the table as read back; by default it is a new one in the session's warehouse.
    """
    output = output or new_table_path(spark, "cleaned_exports")
    lines, files = _exports(spark, data_dir)
    cleaned = ex.clean_exports(lines, files, keep_change=False)
    save_table(cleaned.repartitionByRange("series", "trade_date").sortWithinPartitions("series", "trade_date"), output)
    return read_saved(spark, output)


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series counts of unreadable, repeated and junk export lines, and the date range."""
    lines, files = _exports(spark, data_dir)
    return ex.quality_report(lines, files)


def conflicting_duplicate_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series dates exported with differing values, and which line wins."""
    lines, files = _exports(spark, data_dir)
    return ex.conflicting_dates(lines, files)


def merge_new_exports(spark: SparkSession, data_dir: str, saved_path: str | None = None) -> DataFrame:
    """Build the cleaned table from exports before the cutoff, then upsert the later ones into it.

    Returns the merged rows with ``action``: ``inserted``, ``replaced`` or ``kept``.
    """
    saved_path = saved_path or new_table_path(spark, "merged_exports")
    lines, files = _exports(spark, data_dir)
    early = files.where(F.col("modified_at") < F.lit(MERGE_CUTOFF))
    late = files.where(~(F.col("modified_at") < F.lit(MERGE_CUTOFF)))
    save_table(ex.clean_exports_with_source(lines, early), saved_path)
    return merge_exports_into(spark, saved_path, lines, late, files)


def merge_exports_into(
    spark: SparkSession, saved_path: str, lines: DataFrame, new_files: DataFrame, all_files: DataFrame
) -> DataFrame:
    """Upsert the lines of ``new_files`` into the saved table at ``saved_path``.

    The merged rows become the table's next version; a stop before it is complete
    leaves the present one in place, and the merge can simply run again.
    """
    incoming = ex.clean_exports_with_source(lines, new_files)
    checks = ex.header_check(ex.read_files(all_files))
    merged = cut_lineage(ex.merge_cleaned(read_saved(spark, saved_path), incoming, checks))
    save_table(merged.drop("action"), saved_path)
    return merged.select(*BAR_COLUMNS, "action")


# ---------------------------------------------------------------------------
# Scalers
# ---------------------------------------------------------------------------


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure standardised per series (population sd, zero replaced by 1)."""
    return standard_scale(_bars(spark, data_dir), KEY, MEASURES)


def standard_scaling_train_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised with statistics fitted on rows before 2020 only, applied to all rows."""
    bars = _bars(spark, data_dir)
    train = bars.where(F.col(TIME) < F.lit(TRAIN_END))
    return standard_scale(bars, KEY, MEASURES, fit_on=train)


def minmax_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure rescaled per series to [0, 1] by its minimum and maximum."""
    return minmax_scale(_bars(spark, data_dir), KEY, MEASURES)


def robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure scaled per series by its median and interquartile range (exact quantiles)."""
    return robust_scale(_bars(spark, data_dir), KEY, MEASURES)


def robust_scaling_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and interquartile scaling from mergeable quantile sketches."""
    return robust_scale(_bars(spark, data_dir), KEY, MEASURES, approximate=True)


def quantile_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure mapped per series to its uniform quantile position (exact quantiles)."""
    return quantile_map(_bars(spark, data_dir), KEY, MEASURES)


def quantile_transform_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform quantile mapping from quantile sketches, within 0.01 of the exact position."""
    return quantile_map(_bars(spark, data_dir), KEY, MEASURES, approximate=True)


def power_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted Yeo-Johnson lambda, and the mean and sd of the transformed values, per series and measure."""
    return power_transform_fit(_bars(spark, data_dir), KEY, MEASURES)


# ---------------------------------------------------------------------------
# Feature settings
# ---------------------------------------------------------------------------


def feature_spec_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested feature setting, whether it is valid, and why not."""
    return validate_specs(read_table(spark, data_dir, "feature_specs"))


def feature_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output-name suffixes of the valid settings, flagging suffixes produced more than once."""
    return name_collisions(read_table(spark, data_dir, "feature_specs"))


def requested_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that the settings table asks for, over the forward-filled panel.

    Of settings that produce one name, the first counts; invalid ones and fills are left out.
    """
    specs = first_of_each_name(read_table(spark, data_dir, "feature_specs"))
    return compute_requested(forward_fill(spark, data_dir), specs, KEY, TIME, MEASURES)


# ---------------------------------------------------------------------------
# Features and matrices
# ---------------------------------------------------------------------------


def features_from_saved_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default feature pipeline over the saved daily bars (21 columns per measure)."""
    return feature_pipeline(_bars(spark, data_dir), KEY, TIME, MEASURES)


def wide_feature_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Save the features with one row per day and one column per series and feature, and describe the columns.

    Returns, for every column of the table as read back, its non-null cells, the first
    day that has one, and the cell of the last day.
    """
    output = output or new_table_path(spark, "wide_features")
    return export_wide(features_from_saved_bars(spark, data_dir), output, KEY, TIME, listing=_bars(spark, data_dir))


def select_features_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volatility of the high of the exported series Gold and of its log returns, as columns to plot."""
    series, measure = "Gold", "high"
    bars = cut_lineage(ex.clean_exports(*_exports(spark, data_dir), keep_change=False))
    features = feature_pipeline(bars, KEY, TIME, [measure], only=bars.where(col(KEY) == series).select(KEY).distinct())
    return as_columns_of(select_features(features, series, measure, ["rolling_std", "rolling_var"]), series)


def refresh_features_after_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the price features of exports before the cutoff, then bring them up to date with the later ones."""
    bars_path, features_path = new_table_path(spark, "refreshed_bars"), new_table_path(spark, "refreshed_features")
    lines, files = _exports(spark, data_dir)
    early = F.col("modified_at") < F.lit(MERGE_CUTOFF)
    save_price_features(lines, files.where(early), bars_path, features_path)
    refresh_price_features(spark, lines, files.where(~early), files, bars_path, features_path)
    return read_saved(spark, features_path)


def _high_features() -> list[str]:
    cols = ["high"]
    cols += [f"high_ma_{n}d" for n in DEFAULT_WINDOWS]
    cols += ["high_ewma_alpha_0.1", "high_ewma_span_20", "high_ewma_hl_10", "high_log_return"]
    cols += [f"high_rolling_std_{n}d" for n in DEFAULT_WINDOWS]
    cols += [f"high_log_return_rolling_std_{n}d" for n in DEFAULT_WINDOWS]
    return cols


def volatility_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariance and correlation among the rolling volatilities of the high's log return, per series."""
    cols = [f"high_log_return_rolling_std_{n}d" for n in DEFAULT_WINDOWS]
    feats = features_from_saved_bars(spark, data_dir).select(KEY, *[col(c) for c in cols])
    return pairwise_matrix(feats, cols, KEY)


def feature_covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariance matrix of the high and its 19 features, per series."""
    cols = _high_features()
    feats = features_from_saved_bars(spark, data_dir).select(KEY, *[col(c) for c in cols])
    return pairwise_matrix(feats, cols, KEY, covariance=True, correlation=False)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the high and its 19 features, per series."""
    cols = _high_features()
    feats = features_from_saved_bars(spark, data_dir).select(KEY, *[col(c) for c in cols])
    return pairwise_matrix(feats, cols, KEY, covariance=False, correlation=True)


def _filled_price(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = read_table(spark, data_dir, "daily_bars").select(KEY, TIME, "price")
    panel = align_to_calendar(bars, KEY, TIME, ["price"])
    return fill_forward(panel, KEY, TIME, ["price"])


def cross_series_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of forward-filled daily prices for every pair of series."""
    return cross_series_correlation(_filled_price(spark, data_dir), "price", KEY, TIME)


def cross_series_return_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariance of daily log returns (of forward-filled prices) for every pair of series."""
    returns = add_log_returns(_filled_price(spark, data_dir), KEY, TIME, ["price"])
    return cross_series_covariance(returns, "price_log_return", KEY, TIME)


# ---------------------------------------------------------------------------
# Order-priority daily price features
# ---------------------------------------------------------------------------


def order_priority_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled daily order price per priority, its 20-day average, log return and 20-day return volatility.

    The day's price is the total price of the order with the lowest key that
    day (even when that price is null).
    """
    orders = read_table(spark, data_dir, "orders")
    daily = (
        orders.select(
            F.col("o_orderpriority").alias(KEY),
            F.to_date("o_orderdate").alias(TIME),
            F.col("o_orderkey"),
            F.col("o_totalprice"),
        )
        .where(F.col(KEY).isNotNull() & F.col(TIME).isNotNull())
        .groupBy(KEY, TIME)
        .agg(F.min_by("o_totalprice", "o_orderkey").alias("price"))
    )
    return feature_pipeline(
        daily,
        KEY,
        TIME,
        ["price"],
        ma_configs=[(20, 1)],
        ewma_configs=[],
        returns_features=["log"],
        rolling_var_features=[{"window_size": 20, "stats": ["std"]}],
    ).select(
        KEY, TIME, "price", "price_was_null", "price_ma_20d", "price_log_return", "price_log_return_rolling_std_20d"
    )
