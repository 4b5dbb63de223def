"""SimHash near-duplicates found through the anchor points of a covering code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import text_column
from tidemark.llm.components import connected_components
from tidemark.session import cut_lineage


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text: a bit is set if it is set in over half of the shingle hashes."""
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
    line = b" ".join(words)
    hashes = b"".join([xxh64_digest(line[a:b], 42) for a, b in zip(starts, (ends[width - 1 :] - 1).tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    counts = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """The key and the SimHash ``fingerprint`` (a signed 64-bit integer) of every document."""
    source = df.select(df[key].alias("doc_key"), text_column(df, text).cast("binary").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column("body")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_key"), pa.array(values, pa.int64())], names=["doc_key", "fingerprint"])

    kind = source.schema["doc_key"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_key {kind}, fingerprint long")


def anchor_blocks(max_distance: int) -> list[tuple[int, int]]:
    """First bit and length of the fingerprint blocks that are given anchors.

    Two fingerprints within ``max_distance`` bits differ by at most one bit in at
    least one of ``max_distance // 2 + 1`` separate blocks.
    """
    count = max_distance // 2 + 1
    length = 2 ** ((64 // count + 1).bit_length() - 1) - 1
    if length < 7:
        raise ValueError("the distance is too large for blocks of useful length")
    return [(i * length, length) for i in range(count)]


def anchored(nodes: DataFrame, max_distance: int, nearest_only: bool) -> DataFrame:
    """Each fingerprint with its anchors: the nearest one of each block, or all within two bits.

    Anchors are the words of a Hamming code, which covers its space perfectly: each
    block value has exactly one anchor within one bit (the covering radius). A
    value that differs from it by one more bit then lies within two bits of the
    same anchor; each value has 16 such anchors at a length of 31.

    The parity checks of a block value give the position of the bit that leads to
    the nearest anchor, 0 for an anchor itself. Anchors two bits away are reached
    through the pairs of positions whose exclusive or is that same position.
    """
    tables = []
    for number, (first, length) in enumerate(anchor_blocks(max_distance)):
        checks = [sum(1 << (p - 1) for p in range(1, length + 1) if p >> j & 1) for j in range(length.bit_length())]
        position = " + ".join(f"{1 << j} * (bit_count(x & {mask}L) & 1)" for j, mask in enumerate(checks))
        pairs = "array(0)" if nearest_only else f"filter(sequence(0, {length}), i -> i < (i ^ p) or (p = 0 and i = 0))"
        bit = "shiftright(shiftleft(1L, {0}), 1)".format
        tables.append(
            nodes.selectExpr("*", f"shiftrightunsigned(fingerprint, {first}) & {(1 << length) - 1}L as x")
            .selectExpr("*", f"cast({position} as int) as p")
            .selectExpr("node", "fingerprint", f"{number} as block", f"explode(transform({pairs}, i -> x ^ {bit('i')} ^ {bit('(i ^ p)')})) as anchor")
        )
    found = tables[0]
    for table in tables[1:]:
        found = found.union(table)
    return found


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The key, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ by at most
    ``max_distance`` bits; ``component_id`` is the smallest key reachable over
    links. Words are runs without ASCII white space, with A-Z in lower case;
    shorter texts hash as a whole and texts without words have fingerprint zero.
    Keys should be unique and not null: texts that share one may share a component.

    Equal fingerprints are merged first, so copies never multiply. A fingerprint
    has a bounded number of others within a few bits, and therefore of links.
    """
    prints = cut_lineage(fingerprints(df, key, text, shingle_words))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_key").alias("node"))
    homes = anchored(nodes, max_distance, nearest_only=True)
    around = anchored(nodes, max_distance, nearest_only=False).toDF("other", "other_print", "block", "anchor")
    links = (
        homes.join(around, ["block", "anchor"])
        .filter(f"fingerprint < other_print and bit_count(fingerprint ^ other_print) <= {max_distance}")
        .select(F.col("node").alias("a"), F.col("other").alias("b"))
    )
    classes = nodes.join(connected_components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select(F.col("doc_key").alias(key), "fingerprint", "component_id")
