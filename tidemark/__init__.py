"""tidemark: daily time-series feature engineering on Spark DataFrames.

The library turns raw daily market exports (or any keyed daily series) into
model-ready features. Every operator is a ``DataFrame -> DataFrame`` function
over a *long* table keyed by ``(series, trade_date)``; windows are partitioned
by series, so series are processed in parallel and never affect each other.

Modules
-------
``sources``    read export folders (CSV) and saved tables (Parquet), write tables
``functions``  column expressions: date and number parsing, IEEE-safe arithmetic
``operators``  alignment, gap flags and fills, returns, rolling statistics,
               exponential averages, scalers, covariance and correlation,
               export cleaning and feature-setting checks
``plans``      end-to-end jobs composed from the operators
``streaming``  incremental ingest of export files with Structured Streaming
"""

from tidemark.columns import DEFAULT_MEASURES

__all__ = ["DEFAULT_MEASURES"]
