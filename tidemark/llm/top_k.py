"""Exact top-k inner products, block by block, with blocks skipped by their term maxima."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import numbered, place_of

BLOCK_ROWS = 512
SHARD_ROWS = 8_192
BLOCK = "block long, ids binary, vectors binary, width int"


def as_blocks(vectors: DataFrame) -> DataFrame:
    """Pack vectors, in ranges of their ids, as blocks of up to ``BLOCK_ROWS`` integer rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                rows = [np.asarray(v.values) for v in part.column("vector")]
                width = max(map(len, rows))
                matrix = np.zeros((len(rows), width))
                for row, values in zip(matrix, rows):
                    row[: len(values)] = values
                ids = part.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
                yield pa.RecordBatch.from_pylist(
                    [{"block": number, "ids": ids.tobytes(), "vectors": matrix.tobytes(), "width": width}],
                    pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32())]),
                )
                number += 1

    return vectors.mapInArrow(run, BLOCK)


def unpack(table: pa.Table, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of each block; vectors are widened with zeros."""
    found = []
    for row in table.sort_by("block").to_pylist():
        ids = np.frombuffer(row["ids"], dtype=np.int64)
        matrix = np.zeros((len(ids), width))
        matrix[:, : row["width"]] = np.frombuffer(row["vectors"]).reshape(len(ids), row["width"])
        found.append((ids, matrix))
    return found


def exact_scores(matrix: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact even where doubles would round them."""
    if np.abs(matrix).max(axis=0) @ np.abs(row) < 2**53:
        return (matrix @ row).astype(np.int64)
    used = np.flatnonzero(row)
    scores = [sum(int(a) * int(b) for a, b in zip(values, row[used])) for values in matrix[:, used]]
    if max(map(abs, scores)) >= 2**63:
        raise OverflowError("the score of two of these vectors does not fit into 64 bits")
    return np.array(scores, dtype=np.int64)


def best_of_shard(queries: pa.Table, candidates: pa.Table, k: int) -> list[tuple[int, int, int]]:
    """Query id, candidate id and score of the ``k`` best candidates of a shard for each query.

    The largest score a block can hold is the sum over terms of the query's weight
    times the block's largest (for negative weights: smallest) value of the term.
    Each query goes through the blocks from the largest bound down, and stops when
    a bound, with room for its rounding, is below its kth score.
    """
    width = max(max(t.column("width").to_pylist()) for t in (queries, candidates))
    blocks = unpack(candidates, width)
    highest = np.array([m.max(axis=0) for _, m in blocks])
    lowest = np.array([m.min(axis=0) for _, m in blocks])
    reach = np.maximum(np.abs(highest), np.abs(lowest))
    found = []
    for query_ids, query_rows in unpack(queries, width):
        bounds = np.maximum(query_rows, 0) @ highest.T + np.minimum(query_rows, 0) @ lowest.T
        bounds += np.abs(query_rows) @ reach.T * (width * 2.0**-51)
        for query, row, bound in zip(query_ids, query_rows, bounds):
            ids, scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
            for b in np.argsort(-bound, kind="stable"):
                if len(ids) == k and bound[b] < scores[-1]:
                    break
                others, matrix = blocks[b]
                if query in others:
                    others, matrix = others[others != query], matrix[others != query]
                if not len(others):
                    continue
                value = exact_scores(matrix, row)
                near = (value >= scores[-1]) if len(ids) == k else np.ones(len(others), dtype=bool)
                ids, scores = np.concatenate([ids, others[near]]), np.concatenate([scores, value[near]])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
            found += zip([int(query)] * len(ids), ids.tolist(), scores.tolist())
    return found


def top_inner_products(df: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", scale: int = 256, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the candidate's id and ``score`` of each query's ``k`` best candidates.

    Components become floor(scale * x); the score is their integer inner product,
    and ties go to the smaller id. Every row but the query's own is a candidate.
    Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part; shorter vectors count as ending in zeros. Rows that
    share an id are all the query's own row, and no candidates of it. Only a score
    beyond 64 bits is an error.

    Queries and candidates are dealt to a grid of shards of bounded size; each
    cell returns at most ``k`` rows for each query.
    """
    columns, marked = df.columns, numbered(df.select("*", is_query))
    own = {name: F.col(f"c{place_of(columns, name)}") for name in (key, vector)}
    values = F.transform(own[vector], lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = F.forall(own[vector], lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = marked.filter(own[key].isNotNull() & usable).select(own[key].cast("long").alias("id"), values.alias("vector"), F.col(f"c{len(columns)}").alias("asks"))
    count = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards = [-(-n // SHARD_ROWS) or 1 for n in count]

    def dealt(part: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        blocks = as_blocks(part.select("id", "vector").repartitionByRange("id").sortWithinPartitions("id"))
        return blocks.withColumn(names[0], F.pmod(F.xxhash64("block"), F.lit(own))).withColumn(
            names[1], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long")))
        )

    candidates = dealt(rows, shards[0], shards[1], ("c", "q"))
    queries = dealt(rows.filter("asks"), shards[1], shards[0], ("q", "c"))

    def cell(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = best_of_shard(asked, held, k) if len(asked) and len(held) else []
        columns = zip(*found) if found else ([], [], [])
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "found_id", "score"), columns)})

    best = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(cell, "query_id long, found_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("found_id").alias(key), "score")
