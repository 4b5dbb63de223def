"""Language of texts by a linear-chain conditional random field over their words."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import text_column, with_made_columns

TABLE_BITS = 18
UNDETERMINED = "und"


@functools.cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.frombuffer(bytes(map(str.isalpha, map(chr, range(0x110000)))), dtype=bool)


class Words:
    """The words (runs of letters) of a list of texts, with the hashed features of each.

    A word has one feature per letter, the three letters around it with word
    boundaries as letters, so that the first and last ones are affixes; its first
    and last three letters; and the word itself, an entry of the lexicon.
    """

    def __init__(self, texts: list[str]):
        lowered = [t.lower() for t in texts]
        codes = np.frombuffer("\n".join([*lowered, "\n"]).encode("utf-32-le"), dtype=np.uint32)
        letter = letters()[codes]
        codes = np.where(letter, codes, 0).astype(np.uint32)
        edges = np.diff(letter.view(np.int8), prepend=np.int8(0))
        self.starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        lengths = ends - self.starts
        self.first_feature = np.cumsum(lengths) - lengths
        #: The first word of each text, and the number of all words at the end.
        self.of_text = np.searchsorted(self.starts, np.cumsum([0, *[len(t) + 1 for t in lowered]]))

        at = np.flatnonzero(letter)
        mixed = codes * np.uint32(0x9E3779B1)
        grams = hashed(np.where(at > 0, mixed[at - 1], 0) * np.uint32(31) + mixed[at] * np.uint32(1009) + mixed[at + 1], 1)
        self.grams = grams
        offset = np.arange(len(at)) - np.repeat(self.first_feature, lengths)
        power = np.cumprod(np.full(64, 0x01000193, dtype=np.uint32), dtype=np.uint32)
        weighted = mixed[at] * power[np.minimum(offset, 63)]
        whole = np.add.reduceat(weighted, self.first_feature, dtype=np.uint32) if len(at) else weighted
        head = sum((mixed[self.starts + k] * power[k] * (lengths > k) for k in range(3)), np.uint32(0))
        tail = sum((mixed[ends - 1 - k] * power[k] * (lengths > k) for k in range(3)), np.uint32(0)) if len(ends) else head
        self.single = [hashed(h.astype(np.uint32), kind) for kind, h in ((2, head), (3, tail), (4, whole))]

    def __len__(self) -> int:
        return len(self.starts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the feature weights of each word, by label."""
        if not len(self):
            return np.zeros((0, weights.shape[1]), dtype=np.float32)
        return np.add.reduceat(weights[self.grams], self.first_feature, axis=0) + sum(weights[s] for s in self.single)

    def spread(self, by_word: np.ndarray) -> np.ndarray:
        """Sum per feature of one number per word: the transpose of ``scores``."""
        lengths = np.diff(np.append(self.first_feature, len(self.grams)))
        total = np.bincount(self.grams, np.repeat(by_word, lengths), 1 << TABLE_BITS)
        return total + sum(np.bincount(s, by_word, 1 << TABLE_BITS) for s in self.single)


def hashed(values: np.ndarray, kind: int) -> np.ndarray:
    return ((values ^ np.uint32(kind * 0x05EBCA6B)) * np.uint32(0xC2B2AE35) >> np.uint32(32 - TABLE_BITS)).astype(np.int32)


def forward_backward(scores: np.ndarray, moves: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of a chain, each normalised per word.

    ``fresh`` marks words that begin a text, which no transition reaches. The chain
    is folded into about sqrt(n) blocks that advance side by side: the product of
    each block's transfer matrices gives the message that enters the next one, and
    a second pass fills in the words. This is exact, as matrix products associate.
    """
    n, labels = scores.shape
    width = max(1, int(np.ceil(np.sqrt(n))))
    rows = -(-n // width)
    emit = np.ones((rows * width, labels), dtype=np.float32)
    emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit += np.float32(1e-12)
    starts = np.ones(rows * width, dtype=bool)
    starts[:n] = fresh
    emit, starts = emit.reshape(rows, width, labels), starts.reshape(rows, width)
    moves = np.exp(moves - moves.max()).astype(np.float32)

    def messages(back: bool) -> np.ndarray:
        """Messages into each word from before it, or from after it."""

        def advance(state: np.ndarray, k: int) -> np.ndarray:
            """From the message into word k to that into the next word on the way."""
            held = state * (emit[:, k] if state.ndim == 2 else emit[:, k, None])
            moved = held @ (moves.T if back else moves)
            cut = starts[:, k] if back else np.append(starts.ravel()[1:], True).reshape(starts.shape)[:, k]
            cut = cut.reshape(-1, *[1] * (state.ndim - 1))
            moved = np.where(cut, held.sum(axis=-1, keepdims=True), moved)
            return moved / (moved.sum(axis=(-1, -2) if state.ndim == 3 else -1, keepdims=True))

        order = range(width - 1, -1, -1) if back else range(width)
        product = np.broadcast_to(np.eye(labels, dtype=np.float32), (rows, labels, labels))
        for k in order:
            product = advance(product, k)
        into = np.full((rows, labels), 1 / labels, dtype=np.float32)
        way = range(rows - 1, 0, -1) if back else range(rows - 1)
        for r in way:
            following = into[r] @ product[r]
            into[r + (-1 if back else 1)] = following / following.sum()
        found = np.empty_like(emit)
        for k in order:
            found[:, k] = into
            into = advance(into, k)
        return found.reshape(-1, labels)[:n]

    before, after = messages(False), messages(True)
    return before * emit.reshape(-1, labels)[:n], after


def marginals(scores: np.ndarray, moves: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """Probability of each label for each word."""
    if not len(scores):
        return scores
    forward, backward = forward_backward(scores, moves, fresh)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True)


class LanguageModel:
    """Feature weights and transitions of a chain model whose labels are languages."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        self.weights = np.zeros((1 << TABLE_BITS, len(labels)), dtype=np.float32)
        self.moves = np.zeros((len(labels), len(labels)), dtype=np.float32)

    def fit(self, texts: list[str], languages: list[str], rounds: int = 15, rate: float = 0.25, decay: float = 1e-3) -> LanguageModel:
        """Climb the likelihood of the word labels by scaled gradient steps.

        All words of a text carry its language. The texts form one chain in the
        given order, so the joints between them teach how languages change.
        """
        words = Words(texts)
        if not len(words) or len(self.labels) < 2:
            return self
        counts = np.diff(words.of_text)
        truth = np.repeat([self.labels.index(x) for x in languages], counts)
        fresh = np.zeros(len(words), dtype=bool)
        fresh[0] = True
        wanted = np.eye(len(self.labels), dtype=np.float32)[truth]
        steps = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(rounds):
            forward, backward = forward_backward(words.scores(self.weights), self.moves, fresh)
            held = forward / forward.sum(axis=1, keepdims=True)
            both = forward * backward
            both /= both.sum(axis=1, keepdims=True)
            emitted = np.exp(words.scores(self.weights) - words.scores(self.weights).max(axis=1, keepdims=True)) * backward
            pairs = held[:-1, :, None] * np.exp(self.moves - self.moves.max()) * emitted[1:, None, :]
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            seen = np.zeros_like(self.moves)
            np.add.at(seen, (truth[:-1], truth[1:]), 1)
            miss = wanted - both
            up = np.stack([words.spread(miss[:, k]) for k in range(len(self.labels))], axis=1).astype(np.float32)
            for value, gradient, step in (
                (self.weights, up - decay * self.weights, steps[0]),
                (self.moves, seen - pairs.sum(axis=0) - decay * self.moves, steps[1]),
            ):
                step += gradient * gradient
                value += rate * gradient / np.sqrt(step)
        return self

    def shares(self, texts: list[str]) -> np.ndarray:
        """Expected share of each language among the words of each text; zeros without words."""
        words = Words(texts)
        fresh = np.zeros(len(words) + 1, dtype=bool)
        fresh[words.of_text[:-1]] = True
        each = marginals(words.scores(self.weights), self.moves, fresh[:-1])
        total = np.vstack([np.zeros((1, len(self.labels))), np.cumsum(each, axis=0, dtype=np.float64)])
        counts = np.diff(words.of_text)[:, None]
        return (total[words.of_text[1:]] - total[words.of_text[:-1]]) / np.maximum(counts, 1)


def train_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 200, most_chars: int = 20_000) -> LanguageModel:
    """Fit a model on up to ``per_language`` labelled texts of each language.

    The sample is bounded: it takes texts of at most ``most_chars`` characters, those
    with the smallest hash of their key, and is all that comes to the driver. Where a
    language has too few of them, the beginnings of longer texts make up for it.
    Without any label, the model has the one label ``und``.
    """
    place = F.shiftrightunsigned(F.xxhash64(labelled[key]), 11) / float(1 << 53)
    rows = labelled.select(labelled[lang].alias("lang"), text_column(labelled, text).alias("text"), place.alias("place"))
    rows = rows.filter(F.col("lang").isNotNull()).withColumn("long", F.length("text") > most_chars)
    counts = {(r["lang"], r["long"]): r["count"] for r in rows.groupBy("lang", "long").count().collect()}
    if not counts:
        return LanguageModel([UNDETERMINED])
    near = F.lit(False)
    for (name, long), count in counts.items():
        if not long or counts.get((name, False), 0) < per_language:
            near |= (F.col("lang") == name) & (F.col("long") == long) & (F.col("place") <= 2.0 * per_language / count + 1e-9)
    rows = rows.filter(near).withColumn("text", F.substring("text", 1, most_chars))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("long", "place", "text"))
    sample = rows.withColumn("rank", rank).filter(F.col("rank") <= per_language).orderBy("place", "text").collect()
    return LanguageModel(sorted({name for name, _ in counts})).fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the language that most words of each text belong to, and their expected share.

    A null text, or one without a letter, is ``und`` with score 0; every other text has
    a score above 0. Only the text is looked at. All other columns are kept; ones with
    the new names, in any letter case, are replaced.
    """

    def identify(texts: pa.Array) -> list[pa.Array]:
        shares = model.shares(texts.to_pylist()) if model.labels else np.zeros((len(texts), 1))
        best, most = shares.argmax(axis=1), np.clip(shares.max(axis=1), 0, 1)
        return [pa.array([model.labels[b] if m > 0 else UNDETERMINED for b, m in zip(best, most)], pa.string()), pa.array(most)]

    return with_made_columns(df, text, f"`{lang}` string, `{score}` double", lambda: identify)


def is_held_out(key: Column) -> Column:
    """Whether a document is kept out of training: a fourth of all, by the checksum of its key."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2
