"""Quality rules: fixed limits on statistics of a text, and boosted trees over the same statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.batches import pick, slices
from tidemark.llm.boosting import BoostedTrees
from tidemark.llm.words import WordTable

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What the trees see of a text, and how it may influence the verdict: -1 can only speak against the text.
DIRECTIONS = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "capitals": 0, "digits": 0, "marks": 0, "lines_per_word": 0,
}
SYMBOLS, CAPITALS, DIGITS = b"#*$%&|<>", bytes(range(65, 91)), bytes(range(48, 58))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in SYMBOLS)


def characters_of(texts: pa.Array, kinds: tuple[bytes, ...]) -> list[np.ndarray]:
    """Per kind of ASCII characters, how many each text has."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    codes = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    found = []
    for kind in kinds:
        places = np.flatnonzero(np.isin(np.arange(256), list(kind))[codes])
        found.append(np.diff(np.searchsorted(places, offsets - offsets[0])))
    return found


def repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines that hold a word, and how many of them equal an earlier one."""
    lines = pc.split_pattern(texts, "\n")
    names = lines.flatten().dictionary_encode()
    text_of = pc.list_parent_indices(lines).to_numpy().astype(np.int64)
    worded = pc.match_substring_regex(names.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    numbers = names.indices.to_numpy().astype(np.int64)
    keep = worded[numbers] if len(worded) else np.zeros(len(numbers), dtype=bool)
    keys = text_of[keep] * (len(worded) + 1) + numbers[keep]
    all_lines = np.bincount(text_of[keep], minlength=len(texts))
    return all_lines, all_lines - np.bincount(np.unique(keys) // (len(worded) + 1), minlength=len(texts))


def statistics_of(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text, and what the trees see of it (columns as in ``DIRECTIONS``)."""
    table = WordTable(texts)
    n_words = np.diff(table.bounds)
    chars = table.per_text(pc.utf8_length(table.words).to_numpy())
    symbols, capitals, digits, marks = characters_of(texts, (SYMBOLS, CAPITALS, DIGITS, MARKS))
    lines, again = repeated_lines(texts)
    in_windows = table.per_text(table.in_repeated_windows(8))
    kinds = np.unique(table.text_of * (len(table) + 1) + table.numbers) // (len(table) + 1)
    distinct = np.bincount(kinds, minlength=len(texts))
    words, letters = np.maximum(n_words, 1), np.maximum(chars, 1)
    seen = [np.log1p(n_words), chars / words, symbols / words, again / np.maximum(lines, 1), in_windows / words]
    seen += [distinct / words, capitals / letters, digits / letters, marks / letters, lines / words]
    return dict(zip(COUNTS, (n_words, chars, symbols, again, in_windows))), np.stack(seen, axis=1)


def train_quality_model(labelled: DataFrame, text: str = "text", good: str = "quality") -> BoostedTrees:
    """Fit trees to texts labelled 1 (good) or 0; other labels are left out.

    Statistics are taken where the texts are, and all of them come to the driver:
    ten numbers a text. Bound the number of rows, for instance by :func:`some_labels`.
    With labels of one kind only, the model has no trees and calls every text good.
    """
    rows = pick(labelled, text=text, good=good).select(F.coalesce("text", F.lit("")).alias("text"), F.col("good").cast("int").alias("good"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                _, seen = statistics_of(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("good"), pa.array(list(seen), pa.list_(pa.float64()))], names=["good", "seen"])

    sample = rows.filter("good in (0, 1)").mapInArrow(run, "good int, seen array<double>").orderBy("good", "seen").collect()
    model = BoostedTrees()
    if len({r.good for r in sample}) < 2:
        model.prior = 30.0
        return model
    return model.fit(np.array([r.seen for r in sample]), np.array([r.good for r in sample], dtype=float), list(DIRECTIONS.values()))


def some_labels(labels: DataFrame, key: str = "doc_id", most_rows: int = 20_000) -> DataFrame:
    """At most about ``most_rows`` rows of a table of labels: those whose key has a small hash."""
    share = most_rows / max(1, labels.count())
    place = F.shiftrightunsigned(F.xxhash64(labels[key]), 11) / float(1 << 53)
    return labels.filter(place <= share) if share < 1 else labels


def judge_quality(df: DataFrame, model: BoostedTrees, key: str = "doc_id", text: str = "text", least_words: int = 20, most_repeated: int = 30, least_score: float = 0.5) -> DataFrame:
    """One row per text: the key, its counts, ``base_failed``, ``score`` and ``kept``.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier
    one, ``n_repeat_words`` words in windows of eight that the text holds twice or
    more. A text fails the fixed rules (``base_failed``) with fewer than
    ``least_words`` words, or with over ``most_repeated`` percent in such windows;
    others are kept if the model's probability of a good text is ``least_score`` or
    more. A null text has no words. Each row is judged by itself, so ids may repeat
    or be null; other columns are not read.
    """
    source = pick(df, key=key, text=text).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    fields = T.StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double, kept boolean").fields
    schema = T.StructType([T.StructField(key, source.schema["key"].dataType), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, seen = statistics_of(part.column("text"))
                failed = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > most_repeated * counts["n_words"])
                score = model.probability(seen)
                columns = [pa.array(c.astype(np.int64)) for c in counts.values()]
                columns += [pa.array(failed), pa.array(score), pa.array(~failed & (score >= least_score))]
                yield pa.RecordBatch.from_arrays([part.column("key"), *columns], names=schema.names)

    return source.mapInArrow(run, schema)
