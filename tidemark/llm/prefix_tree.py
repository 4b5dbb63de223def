"""Tree of shared conversation beginnings: what many conversations open with is stored and read once."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import pick
from tidemark.llm.mixing import running_total
from tidemark.session import cut_lineage

STRETCH = 1024
IDS_AT_ONCE = 4096


def turn_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Each conversation cut into blocks of turns, with digests of all its turns before and up to the end of each.

    A turn is digested (two 64-bit hashes of role, text and place) before anything is
    shuffled. The digest of a beginning is the exclusive or over its turns, so blocks
    are digested on their own and then put together. Turns are numbered in
    stretches, so a very long conversation is spread over tasks.
    """
    hashed = turns.select(
        "conv", "turn", F.xxhash64("role", "text").alias("h"), F.xxhash64("text", F.lit(1), "role").alias("g"), F.octet_length("text").cast("long").alias("bytes"), F.lit(1).alias("one")
    ).withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))))
    placed = running_total(hashed, "conv", "stretch", [F.col("turn").asc_nulls_first(), "h", "g"], "one", "place")
    turn = F.struct("place", F.xxhash64("h", "place").alias("a"), F.xxhash64("g", "place").alias("b"), "bytes")
    blocks = placed.groupBy("conv", F.floor(F.col("place") / block_turns).alias("block")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    for lane in "ab":
        blocks = blocks.withColumn(lane, F.aggregate(f"turns.{lane}", F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)))
    order = Window.partitionBy("conv").orderBy("block")
    so_far = {f"to_{lane}": F.bit_xor(lane).over(order) for lane in "ab"}
    blocks = blocks.select("conv", "block", "turns", "a", "b", *[c.alias(n) for n, c in so_far.items()], F.lead("block").over(order).isNull().alias("ends"))
    return blocks.select("conv", "block", "turns", "ends", "to_a", "to_b", *[F.col(f"to_{x}").bitwiseXOR(F.col(x)).alias(f"from_{x}") for x in "ab"])


def strands(blocks: DataFrame) -> DataFrame:
    """The way of each conversation through the tree: whole blocks where all that come this far go on alike, else single turns."""
    later = blocks.filter("block > 0")
    same = [F.min(f"to_{x}") == F.max(f"to_{x}") for x in "ab"]
    parting = later.groupBy("from_a", "from_b").agg((same[0] & same[1]).alias("alike")).filter("not alike")
    marked = blocks.filter("block = 0").withColumn("alike", F.lit(False)).unionByName(
        later.join(parting, ["from_a", "from_b"], "left").withColumn("alike", F.coalesce("alike", F.lit(True)))
    )

    def upto(count: Column, lane: str) -> Column:
        return F.aggregate(F.slice(f"turns.{lane}", F.lit(1), count), F.col(f"from_{lane}"), lambda x, y: x.bitwiseXOR(y))

    def strand(first: Column, count: Column) -> Column:
        upper, lower = first - 1, first - 1 + count
        return F.struct(
            (F.element_at("turns", first)["place"] + 1).alias("depth"), F.slice("turns.bytes", first, count).alias("sizes"),
            *[upto(lower, x).alias(x) for x in "ab"], *[upto(upper, x).alias(f"up_{x}") for x in "ab"],
            (F.col("ends") & (lower == F.size("turns"))).alias("ends"),
        )

    singles = F.transform(F.sequence(F.lit(1), F.size("turns")), lambda i: strand(i, F.lit(1)))
    parts = F.when(F.col("alike"), F.array(strand(F.lit(1), F.size("turns")))).otherwise(singles)
    return marked.select("conv", F.explode(parts).alias("s")).select("conv", "s.*")


def id_digests(ending: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node.

    Ids are sorted and joined in ranges of bounded size first; a node's ranges are
    then hashed one after another, so no list of all its ids is ever held.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string"))
    ranges = ending.groupBy("a", "b", F.floor(F.col("conv") / IDS_AT_ONCE).alias("part")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, sha256()
        done: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if node != (row["a"], row["b"]):
                    if node:
                        done.append({"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()})
                    node, digest = (row["a"], row["b"]), sha256(row["ids"].encode())
                else:
                    digest.update(b"," + row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if node:
            yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return ranges.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInArrow(run, "a long, b long, ends_sha256 string")


def prefix_tree(
    turns: DataFrame, everyone: DataFrame | None = None, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", block_turns: int = 4
) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one down.

    A node at depth d is a sequence of d turns (role and text) that some conversation
    starts with; these conversations are its members. Returns the smallest member
    ``conv_id``, ``depth``, the parent's ``parent_conv_id`` (null at the root),
    ``n_convs`` members, ``n_children``, ``n_leaves`` (childless nodes at or below it),
    ``saved_tokens`` (bytes of text at or below it that need not be stored again: each
    turn's, times its members but one) and ``ends_sha256`` (digest of the ids that end
    here, ascending and joined by commas; of the empty text if none do).

    ``turns`` has one row per turn, with whole numbers as ids. Turns are ordered by
    number, null first; ties by a hash of their content. Repeated rows are turns of
    their own, a null role or text is empty, rows without an id are left out.
    ``everyone`` may list more ids: conversations without a turn, which end at the root.

    Conversations are grouped by digests of blocks of ``block_turns`` turns. Only where
    siblings part are a block's turns looked at one by one. Sums over subtrees need
    no walk: each node belongs to its smallest member, which carries what it owns up
    to every node it passes.
    """
    rows = pick(turns, conv=key, turn=turn, role=role, text=text).filter("conv is not null").select(
        F.col("conv").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    blocks = cut_lineage(turn_blocks(rows, block_turns))
    root = [F.lit(0).cast("long").alias("depth"), F.array(F.lit(0).cast("long")).alias("sizes"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")]
    above = [F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b")]
    speaking = blocks.filter("block = 0").select("conv")
    ways = strands(blocks).unionByName(speaking.select("conv", *root, *above, F.lit(False).alias("ends")))
    if everyone is not None:
        silent = pick(everyone, conv=key).filter("conv is not null").select(F.col("conv").cast("long").alias("conv")).distinct().join(speaking, "conv", "left_anti")
        ways = ways.unionByName(silent.select("conv", *root, *above, F.lit(True).alias("ends")))
    ways = cut_lineage(ways)

    nodes = ways.groupBy("a", "b").agg(
        F.min("conv").alias("first"), F.count("*").alias("members"), F.count_if("ends").alias("ending"),
        *[F.min(c).alias(c) for c in ("depth", "up_a", "up_b", "sizes")],
    )
    saved = (F.col("members") - 1) * F.aggregate("sizes", F.lit(0).cast("long"), lambda x, y: x + y)
    owner = Window.partitionBy("first")
    nodes = cut_lineage(nodes.withColumn("saved", saved).withColumn("owned", F.sum("saved").over(owner)).withColumn("below", F.sum("saved").over(owner.orderBy(F.desc("depth")))))
    owned = nodes.groupBy(F.col("first").alias("conv")).agg(F.max("owned").alias("owned"), F.max((F.col("ending") == F.col("members")).cast("long")).alias("leaf"))
    carried = ways.select("conv", "a", "b").join(owned, "conv").groupBy("a", "b").agg(F.sum("owned").alias("carried"), F.sum("leaf").alias("n_leaves"))
    children = nodes.filter("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("children"))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("first").alias("parent"))
    full = (
        nodes.join(carried, ["a", "b"])
        .join(children, ["a", "b"], "left")
        .join(id_digests(ways.filter("ends").select("conv", "a", "b")), ["a", "b"], "left")
        .join(parents, ["up_a", "up_b"], "left")
        .select("*", F.posexplode("sizes").alias("step", "size"))
    )
    at_end = F.col("step") == F.size("sizes") - 1
    passed = F.aggregate(F.slice("sizes", F.lit(1), F.col("step")), F.lit(0).cast("long"), lambda x, y: x + y)
    return full.select(
        F.col("first").alias("conv_id"),
        (F.col("depth") + F.col("step")).alias("depth"),
        F.when(F.col("step") == 0, F.col("parent")).otherwise(F.col("first")).alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.when(at_end, F.coalesce("children", F.lit(0))).otherwise(F.lit(1)).cast("long").alias("n_children"),
        "n_leaves",
        (F.col("carried") - F.col("owned") + F.col("below") - (F.col("members") - 1) * passed).alias("saved_tokens"),
        F.when(at_end & (F.col("ending") > 0), F.col("ends_sha256")).otherwise(F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
