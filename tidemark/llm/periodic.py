"""Periodic runs of words: stretches in which one phrase is repeated over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import pick, slices
from tidemark.llm.suffixes import common_prefixes, equal_numbers, refined_order
from tidemark.llm.words import WordTable

RUN = "array<struct<start: long, length: long, period: long>>"


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each place but the first, the last place before it with a smaller value; the first value is the smallest.

    A pyramid of minima over 1, 2, 4... values is climbed until a part to the left
    holds a smaller value, then descended to it; all places move together.
    """
    rows = [values]
    while len(rows[-1]) > 1:
        row = rows[-1]
        row = np.append(row, row[-1]) if len(row) % 2 else row
        rows.append(row.reshape(-1, 2).min(axis=1))
    found, height = np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=np.int64)
    open_places = np.arange(1, len(values))
    node = open_places.copy()
    for h, row in enumerate(rows):
        hit = (node & 1 == 1) & (row[node - 1] < values[open_places])
        found[open_places[hit]], height[open_places[hit]] = node[hit] - 1, h
        open_places, node = open_places[~hit], node[~hit] >> 1
    for h in range(len(rows) - 1, 0, -1):
        at = np.flatnonzero(height == h)
        right = 2 * found[at] + 1
        right = np.minimum(right, len(rows[h - 1]) - 1)
        found[at] = np.where(rows[h - 1][right] < values[at], right, 2 * found[at])
        height[at] = h - 1
    return found


def branching_squares(order: np.ndarray, rank: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square ``xx`` that the symbol after it does not carry on.

    Such a square begins where two suffixes, its period apart, have exactly the
    period in common. They are in the interval of suffixes that share so many symbols,
    in different children of it. So for each interval, the suffixes of all children but
    the largest are asked whether the suffix a period before or after lies in the
    interval too; each suffix is asked in about log(n) intervals at most.
    """
    n = len(order)
    shared = shared.copy()
    shared[0] = -1
    low = previous_smaller(shared)
    high = n - previous_smaller(np.concatenate([[-1], shared[:0:-1]]))[:0:-1]
    cuts = np.flatnonzero(shared > 0)
    if not len(cuts):
        return cuts, cuts
    low, high = low[cuts], high[cuts - 1]
    sorting = np.argsort(low * (n + 1) + high, kind="stable")
    cuts, low, high = cuts[sorting], low[sorting], high[sorting]
    first = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])
    ends = np.append(cuts[1:], 0)
    last = np.append(first[1:], True)
    ends[last] = high[last]
    interval = np.cumsum(first) - 1
    begins, ends, interval = np.concatenate([low[first], cuts]), np.concatenate([cuts[first], ends]), np.concatenate([interval[first], interval])
    low, high, depth = low[first], high[first], shared[cuts[first]]
    by_size = np.lexsort((ends - begins, interval))
    small = np.append(interval[by_size][1:] == interval[by_size][:-1], False)
    child = by_size[small]
    sizes = ends[child] - begins[child]
    child = np.repeat(child, sizes)
    places = begins[child] + np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    own, period = order[places], depth[interval[child]]
    found = []
    for other in (own + period, own - period):
        at = rank[np.clip(other, 0, n - 1)]
        inside = (other >= 0) & (other < n) & (at >= low[interval[child]]) & (at < high[interval[child]])
        inside &= (at < begins[child]) | (at >= ends[child])
        found.append(np.stack([np.minimum(own, other), period])[:, inside])
    start, period = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, period


def merged_runs(text: np.ndarray, start: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of the runs that end with the given squares.

    A square is moved to the left while the symbols a period apart agree. Of squares
    with one end, the smallest period comes first; longer ones inside its run are
    multiples of it and belong to it. The first number of the text must be unique.
    """
    end = start + 2 * period
    sorting = np.lexsort((period, end))
    start, end, period = start[sorting], end[sorting], period[sorting]
    backwards, last, runs = text[::-1], len(text) - 1, []
    while len(start):
        first = np.concatenate([[True], end[1:] != end[:-1]])
        begin = start[first] - equal_numbers(backwards, last - (start[first] - 1), last - (start[first] + period[first] - 1))
        runs.append((begin, end[first], period[first]))
        rest = ~first & (start < begin[np.cumsum(first) - 1])
        start, end, period = start[rest], end[rest], period[rest]
    return tuple(np.concatenate(parts) for parts in zip(*runs)) if runs else (start, end, period)


def find_runs(table: WordTable, least_times: int, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word, length and period of all runs in a table of words, in this order.

    Every window of up to four words inside a run occurs twice or more in it, so all
    other words are left out before the suffixes are sorted.
    """
    places = np.flatnonzero(table.in_repeated_windows(4))
    if not len(places):
        return places, places, places, places
    text_of = table.text_of[places]
    # Equal words of different texts get different numbers; every stretch stands between numbers that occur once.
    numbers = np.unique(text_of * (table.numbers.max() + 1) + table.numbers[places], return_inverse=True)[1]
    cut = np.flatnonzero((np.diff(places) > 1) | (np.diff(text_of) > 0)) + 1
    cut = np.concatenate([[0], cut, [len(places)]])
    text = np.insert(numbers, cut, numbers.max() + 1 + np.arange(len(cut)))
    origin = np.insert(places, cut, -1)
    order, rank = refined_order(text << 32 | np.append(text[1:], 0), 2)
    start, period = branching_squares(order, rank, common_prefixes(text, order, rank, equal_numbers))
    begin, end, period = merged_runs(text, start, period)
    length = end - begin
    long = length >= np.maximum(least_words, least_times * period)
    begin, length, period = origin[begin[long]], length[long], period[long]
    sorting = np.lexsort((period, begin))
    begin, length, period = begin[sorting], length[sorting], period[sorting]
    return table.text_of[begin], begin - table.bounds[table.text_of[begin]], length, period


def collapse_runs(df: DataFrame, key: str = "doc_id", text: str = "text", least_times: int = 4, least_words: int = 6) -> DataFrame:
    """One row per text: the key, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    A run is a stretch of words with a smallest period q (words q apart are equal)
    that no neighbouring word carries on, of at least ``least_words`` words and
    ``least_times`` periods (4 or more). Runs have their first word (from 0), length
    and period, in the order of first word and period; they may overlap. ``collapsed``
    holds the words that no run has after its first period, joined by one space. A
    null or empty text has no runs and stays empty. Each row is looked at by itself,
    so ids may repeat or be null; other columns are not read.
    """
    if least_times < 4 or least_words < 6:
        raise ValueError("runs have at least 4 periods and 6 words")
    source = pick(df, key=key, text=text).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    fields = T.StructType.fromDDL(f"runs {RUN}, collapsed string").fields
    schema = T.StructType([T.StructField(key, source.schema["key"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                table = WordTable(part.column("text"))
                text_of, start, length, period = find_runs(table, least_times, least_words)
                first = table.bounds[text_of] + start
                edges = np.bincount(first + period, minlength=len(table) + 1) - np.bincount(first + length, minlength=len(table) + 1)
                kept = np.cumsum(edges)[:-1] == 0
                words = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(table.per_text(kept))]).astype(np.int32), table.words.filter(pa.array(kept)))
                spans = pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in (start, length, period)], names=["start", "length", "period"])
                runs = pa.ListArray.from_arrays(np.searchsorted(text_of, np.arange(len(part) + 1)).astype(np.int32), spans)
                yield pa.RecordBatch.from_arrays([part.column("key"), runs, pc.binary_join(words, " ")], names=schema.names)

    return source.mapInArrow(run, schema)


def run_summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of runs of each text, its longest run, and digests of all runs and of the collapsed text.

    Of runs of one length, the first counts, then the one of smaller period; without
    a run, its columns are null. ``exponent_milli`` is 1000 times the number of periods,
    rounded down.
    """
    rows = pick(found, key=key, runs="runs", collapsed="collapsed")
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    best = rows.withColumn("best", F.array_max(ranked))
    return best.select(
        F.col("key").alias(key),
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
