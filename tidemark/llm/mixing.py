"""Mix sources to target weights by a low-discrepancy schedule of equal-sized blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import WORDS, text_column
from tidemark.session import cut_lineage

GOLDEN = 0.6180339887498949
CELLS = 4096
PART_DOCUMENTS = 2_000


def running_total(df: DataFrame, group: str, part: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the total of ``value`` over a group's earlier rows, by (``part``, ``order``).

    Totals of whole parts are summed first and each part only sorts its own rows,
    so a group of any size is spread over as many tasks as it has parts.
    """
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, 0)
    parts = df.groupBy(group, part).agg(F.sum(value).alias("_all")).withColumn("_before", F.sum("_all").over(earlier) - F.col("_all"))
    rows = df.withColumn("_inside", F.sum(value).over(inside) - F.col(value))
    return rows.join(parts.drop("_all"), [group, part]).withColumn(name, F.col("_before") + F.col("_inside")).drop("_before", "_inside")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: float) -> DataFrame:
    """One row per source: its number, size, document count and target size in the mix.

    Sources take the weights in turn, by code point with null last. Targets share
    ``share`` times the size of everything in proportion to the weights; one that
    would exceed ``most_repeats`` times its source stops there, and the rest is
    shared again. In order of the level at which sources fill up, each prefix of
    full sources gives a level for the others; the highest that leaves these
    below their own limit is the solution. The windows hold one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("source_no", turn).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    )
    most = most_repeats * F.col("source_size")
    everything = Window.partitionBy()
    by_level = Window.orderBy("fills_at", "source_no").rowsBetween(Window.unboundedPreceding, 0)
    sources = sources.withColumn("fills_at", most / F.col("weight"))
    full_before = F.sum(most).over(by_level) - most
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight")
    level = (share * F.sum("source_size").over(everything) - full_before) / open_weight
    sources = sources.withColumn("level", level)
    chosen = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    target = F.least(most.cast("double"), F.col("weight") * F.coalesce(chosen, F.lit(float("inf"))))
    return sources.select("source", "source_no", "source_size", "documents", target.alias("target"))


def block_schedule(sources: DataFrame, slots: int, block_words: int) -> DataFrame:
    """The mix as blocks: ``slot``, ``source_no``, ``block`` and the words ``first`` to ``last`` of the source it takes.

    Point i of the golden-ratio sequence falls into one source's share of the
    unit interval and gives that source slot i, so every stretch of the mix is
    close to the target weights. A source's slots take its blocks in turn, from
    the start again after the last, until its target is reached. Slots that the
    sequence still owes a source at its end (a few at most) follow at the end,
    one of each source in turn.
    """
    upto = F.sum("target").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("target").over(Window.partitionBy())
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("target") / F.col("source_size"))
    sources = (
        sources.filter("target >= 1")
        .withColumn("share_to", upto / total)
        .withColumn("share_from", (upto - F.col("target")) / total)
        .withColumn("blocks", blocks)
        .withColumn("passes", passes)
        .withColumn("rest", F.floor(F.col("target") - passes * F.col("source_size")))
        .withColumn("needed", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
        .drop("source", "documents")
    )
    cells = sources.withColumn("cell", F.explode(F.sequence(F.floor(F.col("share_from") * CELLS), F.floor(F.col("share_to") * CELLS))))
    points = sources.sparkSession.range(slots).select(F.col("id").alias("slot"), F.pmod(F.col("id") * GOLDEN, F.lit(1.0)).alias("point"))
    dealt = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .filter("share_from <= point and point < share_to")
        .select("slot", "source_no", F.lit(1).alias("one"), F.floor(F.col("slot") / 100_000).alias("stretch"))
    )
    ranked = running_total(dealt, "source_no", "stretch", ["slot"], "one", "rank").select("slot", "source_no", "rank")
    given = dealt.groupBy("source_no").agg(F.count("*").alias("given"))
    owed = (
        sources.join(given, "source_no", "left")
        .withColumn("given", F.coalesce("given", F.lit(0)))
        .filter("given < needed")
        .select("source_no", "given", F.explode(F.sequence("given", F.col("needed") - 1)).alias("rank"))
        .select((slots + (F.col("rank") - F.col("given")) * sources.count() + F.col("source_no")).alias("slot"), "source_no", "rank")
    )
    first = F.col("block") * block_words
    last = F.least(first + block_words, F.when(F.col("rank") < F.col("passes") * F.col("blocks"), F.col("source_size")).otherwise(F.col("rest")))
    return (
        ranked.union(owed)
        .join(sources, "source_no")
        .filter("rank < needed")
        .withColumn("block", F.col("rank") % F.col("blocks"))
        .select("slot", "source_no", "block", first.alias("first"), last.alias("last"))
    )


def laid_documents(
    df: DataFrame, key: str, text: str, source: str, row: str | None, weights: tuple[float, ...], share: float, most_repeats: int
) -> tuple[DataFrame, DataFrame]:
    """The documents laid end to end by source, with their first word's place ``start``, and the written sources.

    Each row counts for itself: its written number, or the column ``row``, tells it
    from others with the same key or none.
    """
    number = F.monotonically_increasing_id() if row is None else df[row]
    size = F.regexp_count(text_column(df, text), F.lit(WORDS)).cast("long")
    sizes = cut_lineage(df.select(number.alias("row"), df[key].alias("doc_key"), df[source].alias("source"), size.alias("size")))
    sources = cut_lineage(source_targets(sizes, weights, share, most_repeats))

    named = sizes.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).drop("source")
    place = F.when(F.col("doc_key").isNull(), F.xxhash64("row", F.lit("order"))).otherwise(F.xxhash64("doc_key", F.lit("order")))
    part = F.pmod(F.shiftrightunsigned(place, 20), F.ceil(F.col("documents") / PART_DOCUMENTS))
    placed = named.withColumn("place", place).withColumn("part", part)
    return running_total(placed, "source_no", "part", ["place", "doc_key", "row"], "size", "start"), sources


def passages(documents: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """The mix of laid documents: ``slot``, ``offset``, ``row``, ``doc_key``, ``size``, ``first`` and ``last``."""
    slots = int(sources.agg(F.coalesce(F.ceil(F.sum("target") / block_words), F.lit(0))).first()[0])
    pieces = documents.filter("size > 0").select(
        "row", "doc_key", "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"),
    )
    begin, end = F.greatest("first", "start"), F.least("last", F.col("start") + F.col("size"))
    return (
        pieces.join(block_schedule(sources, slots, block_words), ["source_no", "block"])
        .filter(begin < end)
        .select(
            "slot", (begin - F.col("first")).alias("offset"), "row", "doc_key", "size",
            (begin - F.col("start")).alias("first"), (end - F.col("start")).alias("last"),
        )
    )


def mixed_passages(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    row: str | None = None,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 256,
) -> DataFrame:
    """The mix itself: which words of which document stand at each place of it.

    In the order of ``slot`` and ``offset``, the mix holds the words ``first`` up to
    ``last`` (counted from 0, the last one left out) of the document with the key.
    ``row`` tells rows apart and ``size`` is the document's word count. The documents
    of a source are laid end to end in the order of a hash of their keys and cut
    into blocks of ``block_words`` words; ``block_schedule`` gives each slot a block.
    Only a document at the end of a source's last pass is taken in part.
    """
    documents, sources = laid_documents(df, key, text, source, row, weights, share, most_repeats)
    return passages(documents, sources, block_words).withColumnRenamed("doc_key", key)


def mix_sources(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: int = 2,
    block_words: int = 256,
) -> DataFrame:
    """How many words the mix of ``mixed_passages`` takes of each document, repeats counted.

    Returns the key, ``size`` (words of the text, null: 0), ``source_size``,
    ``target`` (of its source) and ``taken`` for every row. Empty documents are
    taken zero times. Reruns give the same mix.
    """
    documents, sources = laid_documents(df, key, text, source, None, weights, share, most_repeats)
    taken = passages(documents, sources, block_words).groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return documents.join(taken, "row", "left").select(
        F.col("doc_key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
