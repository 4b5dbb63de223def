"""Small helpers shared by the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ensure_checkpoint_dir

SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def text_column(df: DataFrame, name: str) -> Column:
    """The named text column with null read as the empty text."""
    return F.coalesce(df[name].cast("string"), F.lit(""))


def place_of(columns: list[str], name: str) -> int:
    """Place of the column with exactly this name, or else of one that differs in letter case only."""
    for names, wanted in ((columns, name), ([c.lower() for c in columns], name.lower())):
        if wanted in names:
            return names.index(wanted)
    raise ValueError(f"no column {name} among {columns}")


def numbered(df: DataFrame) -> DataFrame:
    """The table with columns c0, c1, ..., which can be named whatever their own names are."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))])


def pick(df: DataFrame, **columns: str) -> DataFrame:
    """The named columns under new names, whatever other columns the table has; names may hold dots."""
    return numbered(df).select(*[F.col(f"c{place_of(df.columns, name)}").alias(new) for new, name in columns.items()])


def with_made_columns(df: DataFrame, text: str, made: str, prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """The table with new columns (given as DDL) that are made of the texts of one column.

    ``prepare`` is called once a task; what it returns turns some texts, null read as
    empty, into one array for each new column. Old columns with a new one's name, in
    any letter case, are left out; all others are kept, whatever their names are.
    """
    fields = T.StructType.fromDDL(made).fields
    replaced = {f.name.lower() for f in fields}
    kept = [i for i, c in enumerate(df.columns) if c.lower() not in replaced]
    body = F.coalesce(F.col(f"c{place_of(df.columns, text)}").cast("string"), F.lit("")).alias("body")
    source = numbered(df).select(*[f"c{i}" for i in kept], body)
    schema = T.StructType([*source.schema.fields[:-1], *[T.StructField(f"m{i}", f.dataType) for i, f in enumerate(fields)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = prepare()
        for batch in batches:
            for part in slices(batch, "body"):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *make(part.column("body"))], names=schema.names)

    return source.mapInArrow(run, schema).toDF(*[df.columns[i] for i in kept], *[f.name for f in fields])


def written(df: DataFrame) -> DataFrame:
    """The same rows, read from a Parquet table written beside the session's shared checkpoints.

    It cuts the lineage as a checkpoint does, in less space, and Spark takes nothing for
    granted about how the rows are dealt to tasks.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 19) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most_bytes`` of the text column, one row at least."""
    sizes = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(batch))
        yield batch.slice(start, end - start)
        start = end


def window_hash(codes: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of the ``width`` codes that end at each position (``width`` a power of two).

    Positions nearer to the start than ``width`` hash the codes there are. The
    window is doubled in each step, so the cost is log2(width) passes.
    """
    h = codes.astype(np.uint64)
    factor, span = np.uint64(0x9E3779B97F4A7C15), 1
    while span < width:
        shifted = h[:-span] * factor
        h = h.copy()
        h[span:] += shifted
        factor = np.uint64((int(factor) * int(factor)) & 0xFFFFFFFFFFFFFFFF)
        span *= 2
    return h
