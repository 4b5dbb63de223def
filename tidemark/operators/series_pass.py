"""One pass over the rows of each series, in date order, that adds any number of columns.

Spark deals and sorts the rows; each series then comes to NumPy as a stream of Arrow
batches. All columns that are asked for are computed together, one stretch of rows after
the other, so a series of any length needs the memory of one stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.columns import as_list, check_unique_names, col

STRETCH_ROWS = 1 << 16


@dataclass(frozen=True)
class SeriesColumns:
    """New double columns made from one column.

    ``begin`` is called for each series. What it returns is called for each stretch of the
    series in turn: with its values, 0 where there is none, and whether there is one. It
    returns an array for each name, and remembers what later stretches need.
    """

    column: str
    names: tuple[str, ...]
    begin: Callable[[], Callable[[np.ndarray, np.ndarray], Sequence[pa.Array]]]


def stretches(batches: Iterator[pa.RecordBatch], least_rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a series in parts of ``least_rows`` or more (but for the last), checked to be in order by ``nth``."""
    waiting, size, seen = [], 0, 0
    for batch in batches:
        if not len(batch):
            continue
        if batch.column("nth")[0].as_py() != seen + 1:
            raise RuntimeError("the rows of a series came out of order")
        waiting.append(batch)
        size, seen = size + len(batch), seen + len(batch)
        if size >= least_rows:
            yield pa.concat_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.concat_batches(waiting)


def add_series_columns(
    df: DataFrame, wanted: Sequence[SeriesColumns], keys: str | Sequence[str], time: str | Sequence[str], stretch_rows: int = STRETCH_ROWS
) -> DataFrame:
    """Add the wanted columns; ones that the table has under their names are replaced.

    ``time`` names the column, or columns, that order a series; rows without a date come first.
    """
    names = [n for w in wanted for n in w.names]
    if not names:
        return df
    check_unique_names(names)
    kept = [c for c in df.columns if c not in names]
    # Grouped Arrow functions can't take columns with a dot in their name, so columns go by number.
    plain = {c: f"c{i}" for i, c in enumerate(df.columns)}

    def per_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = [w.begin() for w in wanted]
        for rows in stretches(batches, stretch_rows):
            cells, found = {}, []
            for w, step in zip(wanted, steps):
                if w.column not in cells:
                    column = rows.column(plain[w.column])
                    cells[w.column] = np.asarray(column.cast(pa.float64()).fill_null(0.0)), np.asarray(column.is_valid())
                found += step(*cells[w.column])
            yield pa.RecordBatch.from_arrays([*[rows.column(plain[c]) for c in kept], *found], names=schema.names)

    fields = [T.StructField(plain[c], df.schema[c].dataType) for c in kept]
    schema = T.StructType([*fields, *[T.StructField(f"r{i}", T.DoubleType()) for i in range(len(names))]])
    # Numbering the rows makes Spark sort each series; the grouping below keeps that order.
    order = Window.partitionBy(*[col(k) for k in as_list(keys)]).orderBy(*[col(t).asc_nulls_first() for t in as_list(time)])
    rows = df.select(*[col(c).alias(plain[c]) for c in kept], F.row_number().over(order).cast("long").alias("nth"))
    return rows.groupBy(*[plain[k] for k in as_list(keys)]).applyInArrow(per_series, schema).toDF(*kept, *names)
