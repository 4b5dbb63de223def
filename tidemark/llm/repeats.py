"""Removal of long byte strings that occur more than once in a collection, by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import pick, window_hash, written
from tidemark.llm.suffixes import common_prefixes, suffix_array

GRAM = 16
PART_BYTES = 1 << 20
#: Bits that hold a place in a part and the string that begins at its end.
PLACE_BITS = np.uint64(21)
SHARD_BYTES = 2 << 20
RANGES = "marker long, digest long, ranges array<struct<start: int, stop: int>>"


def pieces_of(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the starts of all ``length``-byte strings of a text into runs that share a marker.

    The marker of a string is its 16-byte gram of least hash, the first one of equals.
    It depends on the string alone, so equal strings have equal markers wherever
    they stand. Returns the first start, the number of starts and the marker's
    hash of each run.
    """
    codes = np.frombuffer(text, dtype=np.uint8)
    grams = window_hash(codes, GRAM)[GRAM - 1 :]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    least = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    window, span = length - GRAM + 1, 1
    while 2 * span <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (window - span)], least[window - span :])
    marker = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], marker[1:] != marker[:-1]]))
    return first, np.diff(np.append(first, len(marker))), grams[marker[first]].view(np.int64)


def text_pieces(bodies: DataFrame, length: int) -> DataFrame:
    """``text_id, first, starts, marker, digest`` of every run of starts; marker and digest stand for its bytes."""
    schema = T.StructType.fromDDL("text_id long, first long, starts int, marker long, digest long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_digest

        for batch in batches:
            for row, value in enumerate(batch.column("body")):
                body = value.as_py()
                for offset in range(0, len(body) - length + 1, PART_BYTES):
                    part = body[offset : offset + PART_BYTES + length - 1]
                    first, starts, marker = pieces_of(part, length)
                    ends = (first + starts + length - 1).tolist()
                    digest = np.frombuffer(b"".join([xxh64_digest(part[a:b]) for a, b in zip(first.tolist(), ends)]), dtype=">i8")
                    keys = batch.column("text_id").take(pa.array(np.full(len(first), row)))
                    columns = [keys, pa.array(first + offset), pa.array(starts.astype(np.int32)), pa.array(marker), pa.array(digest.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return bodies.mapInArrow(run, schema)


class Shard:
    """Pieces of texts with their suffixes in order; of each piece, only the first ``starts`` places count.

    Equal strings stand side by side, with common prefixes of ``length`` or more, and
    get the same number in ``string``. Pieces overlap where they come from one document,
    so other places are left out.
    """

    def __init__(self, pieces: pa.Table, length: int):
        texts, self.starts = pieces.column("bytes").to_pylist(), pieces.column("starts").to_numpy()
        self.keys = pieces.select(["marker", "digest"])
        self.whole, self.length = np.frombuffer(b"".join(texts), dtype=np.uint8), length
        self.offsets = np.cumsum([0, *map(len, texts)])[:-1]
        self.owned = np.repeat(self.offsets, self.starts) + np.arange(self.starts.sum()) - np.repeat(np.cumsum(self.starts) - self.starts, self.starts)
        order, rank = suffix_array(self.whole)
        self.string = (np.cumsum(common_prefixes(self.whole, order, rank) < length) - 1)[rank[self.owned]]

    def repeated(self) -> np.ndarray:
        """Whether each counted place begins a string that another one begins too."""
        return np.bincount(self.string)[self.string] > 1

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of the string at each counted place, from its first and last bytes by the largest power of two."""
        width = 1 << (self.length.bit_length() - 1)
        ending = window_hash(self.whole, width)
        found = ending[self.owned + width - 1] * np.uint64(0xD6E8FEB86659FD93)
        found ^= found >> np.uint64(32)
        return (found ^ ending[self.owned + self.length - 1]) * np.uint64(0x9E3779B97F4A7C15)

    def ranges(self, flags: np.ndarray) -> pa.Table:
        """The runs of flagged places of each piece that has some."""
        ends = np.cumsum(self.starts)
        found = [as_ranges(flags[a:b]) for a, b in zip((ends - self.starts).tolist(), ends.tolist())]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
        table = self.keys.append_column("ranges", pa.array(found, kind))
        return table.filter(pa.compute.greater(pa.compute.list_value_length(table.column("ranges")), 0))


def as_ranges(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()]


def repeats_across_shards(pieces: DataFrame, length: int, shards: int) -> DataFrame:
    """Ranges of starts whose string another shard holds too, for markers that are spread over shards.

    Each shard sorts the hashes of its different strings and deals them out by value.
    Where two shards send the same one, both are told, and look it up among their own.
    All lists are bounded by the size of a shard, whatever the marker's size.
    """

    def offer(table: pa.Table) -> pa.Table:
        shard = Shard(table, length)
        values = np.unique(shard.hashes()[np.unique(shard.string, return_index=True)[1]])
        part = (values >> np.uint64(32)).astype(np.int64) * shards >> 32
        edges = np.searchsorted(part, np.arange(shards + 1))
        lists = [values[a:b].tobytes() for a, b in zip(edges, edges[1:])]
        return pa.table({"part": pa.array(np.arange(shards)), "shard": pa.array([table.column("shard")[0].as_py()] * shards, pa.int64()), "hashes": pa.array(lists, pa.binary())})

    def match(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(x, dtype=np.uint64) for x in table.column("hashes").to_pylist()]
        values, times = np.unique(np.concatenate(lists), return_counts=True)
        common = values[times > 1]
        shared = [x[common[np.minimum(np.searchsorted(common, x), len(common) - 1)] == x].tobytes() if len(common) else b"" for x in lists]
        return pa.table({"shard": table.column("shard"), "hashes": pa.array(shared, pa.binary())})

    def look_up(own: pa.Table, told: pa.Table) -> pa.Table:
        shard = Shard(own, length)
        known = np.sort(np.frombuffer(b"".join(told.column("hashes").to_pylist()), dtype=np.uint64))
        values = shard.hashes()
        return shard.ranges(known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), dtype=bool))

    offers = pieces.groupBy("shard").applyInArrow(offer, "part long, shard long, hashes binary")
    told = offers.groupBy("part").applyInArrow(match, "shard long, hashes binary").filter("length(hashes) > 0")
    return pieces.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(look_up, RANGES)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Each document without the bytes covered by a ``length``-byte string that also starts elsewhere.

    Returns the key, ``n_bytes``, ``removed`` (maximal runs of removed bytes, as start
    and stop) and ``kept`` (the remaining bytes). Null counts as empty; texts shorter
    than ``length`` stay whole. Strings are compared in the input, overlaps and the
    same document included. Rows are told apart by a 64-bit hash of key and text, so
    keys may repeat or be null; rows equal in both lose the same bytes.

    All starts of a document are cut into short runs by markers that depend on the
    bytes alone, so equal strings meet at one marker. Runs whose marker occurs once
    are unique. Runs with copies repeat as a whole and are represented by one of
    them. What is left, mostly the borders of copied passages, is dealt by marker to
    shards of about ``shard_bytes``, each of which builds a suffix array. A marker with
    more different runs than that has shards of its own, which then tell each other
    the strings they share.
    """
    everything = pick(df, doc_key=key, body=text).withColumn("body", F.coalesce(F.col("body").cast("string"), F.lit("")).cast("binary"))
    # Both joins below read the same columns of all rows, so Spark shuffles the texts once.
    bodies = everything.withColumn("text_id", F.xxhash64("doc_key", "body"))
    pieces = written(text_pieces(bodies.filter(F.length("body") >= length).select("text_id", "body"), length))
    # Written first, so that Spark can split a marker with very many runs in the join.
    shared = written(pieces.groupBy("marker").agg(F.count("*").alias("times")).filter("times > 1").select("marker"))
    pieces = written(pieces.join(shared, "marker"))
    one = F.min(F.struct("text_id", "first", "starts")).alias("one")
    kinds = written(pieces.groupBy("marker", "digest").agg(F.count("*").alias("copies"), one))
    size = F.sum(F.col("one.starts") + length - 1)
    mixed = written(kinds.groupBy("marker").agg(F.count("*").alias("kinds"), size.alias("size")).filter("kinds > 1").select("marker", "size"))
    total, crowded = mixed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("size") > shard_bytes, F.col("size"))), F.lit(0))).first()
    own_shard = F.xxhash64("marker", F.pmod("digest", F.ceil(F.col("size") / shard_bytes)))
    shard = F.when(F.col("size") > shard_bytes, own_shard).otherwise(F.pmod(F.xxhash64("marker"), F.lit(total // shard_bytes + 1)))
    open_kinds = kinds.join(mixed, "marker").select("marker", "digest", "one.*", shard.alias("shard"), (F.col("size") > shard_bytes).alias("crowded"))

    wanted = open_kinds.groupBy("text_id").agg(F.collect_list(F.struct("marker", "digest", "first", "starts", "shard", "crowded")).alias("wanted"))
    cut = bodies.join(wanted, "text_id").dropDuplicates(["text_id", "doc_key"]).select("body", F.explode("wanted").alias("w")).select(
        "w.marker", "w.digest", "w.starts", "w.shard", "w.crowded", F.substring("body", F.col("w.first").cast("int") + 1, F.col("w.starts") + length - 1).alias("bytes")
    )

    def search(table: pa.Table) -> pa.Table:
        shard = Shard(table, length)
        return shard.ranges(shard.repeated())

    found = cut.groupBy("shard").applyInArrow(search, RANGES)
    if crowded:
        found = found.unionByName(repeats_across_shards(cut.filter("crowded"), length, crowded // shard_bytes + 1))
    everywhere = kinds.filter("copies > 1").select("marker", "digest", F.array(F.struct(F.lit(0).alias("start"), F.col("one.starts").alias("stop"))).alias("ranges"))
    covered = pieces.join(everywhere.unionByName(found), ["marker", "digest"]).select("text_id", "first", F.explode("ranges").alias("r"))
    by_document = covered.groupBy("text_id").agg(
        F.collect_set(F.struct((F.col("first") + F.col("r.start")).alias("start"), (F.col("first") + F.col("r.stop") + length - 1).alias("stop"))).alias("covered")
    )
    return cut_documents(bodies.join(by_document, "text_id", "left"), key)


def merged(ranges: list[dict[str, int]]) -> list[dict[str, int]]:
    """Overlapping or touching ranges as one, in order."""
    found: list[dict[str, int]] = []
    for r in sorted(ranges, key=lambda r: r["start"]):
        if found and r["start"] <= found[-1]["stop"]:
            found[-1]["stop"] = max(found[-1]["stop"], r["stop"])
        else:
            found.append(dict(r))
    return found


def cut_documents(covered: DataFrame, key: str) -> DataFrame:
    """Remove the covered ranges of each document from its bytes."""
    fields = T.StructType.fromDDL("n_bytes long, removed array<struct<start: long, stop: long>>, kept binary").fields
    schema = T.StructType([T.StructField(key, covered.schema["doc_key"].dataType), *fields])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed = [merged(r or []) for r in batch.column("covered").to_pylist()]
            kept, sizes = [], []
            for value, ranges in zip(batch.column("body"), removed):
                body = value.as_py()
                edges = [0, *[x for r in ranges for x in (r["start"], r["stop"])], len(body)]
                kept.append(b"".join([body[a:b] for a, b in zip(edges[::2], edges[1::2])]))
                sizes.append(len(body))
            columns = [batch.column("doc_key"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return covered.select("doc_key", "body", "covered").mapInArrow(run, schema)
