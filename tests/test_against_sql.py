"""Each job compared with the SQL statement of its result, run by DuckDB."""

from __future__ import annotations

import pytest

from comparing import assert_same_rows, data_dir, run_sql
from tidemark.plans import jobs, oracles

SERIES_DAY = ["series", "trade_date"]
KEYS = {
    "series_date_bounds": ["series"],
    "master_calendar": ["trade_date"],
    "align_daily_panel": SERIES_DAY,
    "missing_value_flags": SERIES_DAY,
    "complete_days_filter": SERIES_DAY,
    "complete_rows_filter": SERIES_DAY,
    "gap_summary_per_series": ["series"],
    "latest_rows_per_series": SERIES_DAY,
    "percent_returns": SERIES_DAY,
    "log_returns": SERIES_DAY,
    "percent_and_log_returns": SERIES_DAY,
    "moving_averages": SERIES_DAY,
    "rolling_std": SERIES_DAY,
    "rolling_variance": SERIES_DAY,
    "moving_average_min_count": SERIES_DAY,
    "rolling_stats_min_count": SERIES_DAY,
    "forward_fill": SERIES_DAY,
    "backward_fill": SERIES_DAY,
    "linear_interpolation": SERIES_DAY,
    "b_spline_fill": SERIES_DAY,
    "rolling_stats_on_returns": SERIES_DAY,
    "order_priority_daily_features": SERIES_DAY,
    "export_folder_listing": ["file_id"],
    "header_consistency_check": ["series"],
    "parse_export_dates": ["date_text"],
    "parse_formatted_numbers": ["raw_text"],
    "first_wins_deduplication": ["series", "parsed_date"],
    "clean_series_exports": SERIES_DAY,
    "ingest_exports_to_parquet": SERIES_DAY,
    "merge_new_exports": SERIES_DAY,
    "export_quality_report": ["series"],
    "conflicting_duplicate_dates": SERIES_DAY,
    "standard_scaling": SERIES_DAY,
    "minmax_scaling": SERIES_DAY,
    "robust_scaling": SERIES_DAY,
    "standard_scaling_train_period": SERIES_DAY,
    "feature_spec_validation": ["spec_id"],
    "feature_name_collisions": ["spec_id", "suffix"],
    "cross_series_price_correlation": ["series_a", "series_b"],
    "cross_series_return_covariance": ["series_a", "series_b"],
}

# Statistics whose one-pass or merged evaluation order differs from the SQL engine's.
TOLERANCE = {
    "cross_series_price_correlation": 1e-7,
    "cross_series_return_covariance": 1e-7,
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    columns, want = run_sql(folder, oracles.ORACLE_SQL[name])
    assert df.columns == columns, f"columns {df.columns} != {columns}"
    rel = TOLERANCE.get(name, 1e-9)
    assert_same_rows(columns, df.collect(), want, KEYS[name], rel=rel, tol=rel)
