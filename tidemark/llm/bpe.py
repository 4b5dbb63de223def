"""BPE encoding and decoding that reuses the encodings of chunks shared by many texts.

Texts are cut into content-defined chunks: a rolling hash of the last few
characters decides where a chunk ends, so a passage that occurs in many texts is
cut alike in all of them. A worker encodes each distinct chunk it holds once. A
cut may fall inside a word, where the chunk's own tokens would differ from those
of the whole text; each join is therefore repaired by encoding the text around it
anew, from the nearest white space before the cut to the nearest one after it.
Tokens never reach across white space in the vocabularies accepted here, so at
these two places the repaired tokens agree with both neighbours and the result
equals the encoding of the whole text.

The memory for chunks and words is bounded; when it is full it is emptied, which
costs time and never changes a result. Nothing is shuffled: every task encodes
the rows it reads.
"""

from __future__ import annotations

import functools
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import window_hash, with_made_columns

CHUNK_BITS = 8
HASH_WIDTH = 16
WORD_MEMORY_BYTES = 112 << 20
CHUNK_MEMORY_BYTES = 16 << 20


class ChunkEncoder:
    """Encodes lists of texts with one tokenizer, keeping the encodings of chunks and words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [
            i for word in "ab" for i in self.tokenizer.encode(word, add_special_tokens=False).ids
        ]:
            raise ValueError("this vocabulary has tokens that depend on white space; chunks can't be joined exactly")
        if self.tokenizer.decoder is not None:
            raise ValueError("this vocabulary joins decoded tokens by a rule of its own")
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[str, bytes] = {"": b""}
        self.chunks: dict[str, tuple[str, bytes, str] | None] = {}
        self.word_bytes = self.chunk_bytes = 0

    def keep_bounded(self) -> None:
        """Empty the memory that has reached its bound."""
        if self.word_bytes > WORD_MEMORY_BYTES:
            self.words, self.word_bytes = {"": b""}, 0
        if self.chunk_bytes > CHUNK_MEMORY_BYTES:
            self.chunks, self.chunk_bytes = {}, 0

    def learn(self, wanted: set[str]) -> None:
        """Encode the words that are not in memory yet, in one call of the tokenizer."""
        new = [w for w in wanted if w not in self.words]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.words[word] = ids = array("i", found.ids).tobytes()
            self.word_bytes += 180 + 2 * len(word) + len(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, packed as 32-bit integers."""
        self.keep_bounded()
        documents = cut_into_chunks(texts)
        split = {}
        wanted: set[str] = set()
        for chunk in {c for chunks in documents for c in chunks if c not in self.chunks}:
            split[chunk] = parts = chunk.replace("\n", " ").replace("\t", " ").split(" ")
            wanted.update(parts[1:-1])
        self.learn(wanted)
        words = self.words
        for chunk, parts in split.items():
            known = None
            if len(parts) > 1:
                known = parts[0], b"".join([words[w] for w in parts[1:-1]]), parts[-1]
                self.chunk_bytes += 300 + len(known[1])
            self.chunks[chunk] = known
            self.chunk_bytes += 200 + 2 * len(chunk)

        joined = [self.repair(chunks) for chunks in documents]
        self.learn({word for joins, _ in joined for word in joins})
        packed = []
        for joins, inner in joined:
            parts = [b""] * (2 * len(joins) - 1)
            parts[::2] = [words[w] for w in joins]
            parts[1::2] = inner
            packed.append(b"".join(parts))
        return packed

    def decode(self, packed: bytes) -> str:
        """The text that packed ids decode to: this vocabulary's tokens, joined by one space."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in memoryview(packed).cast("i")])

    def repair(self, chunks: list[str]) -> tuple[list[str], list[bytes]]:
        """The words around the joins, and the ids of what stands between them.

        A chunk without white space belongs to a word as a whole, which then
        reaches on into the next chunk.
        """
        joins, inner, open_word = [], [], []
        for chunk in chunks:
            known = self.chunks[chunk]
            if known is None:
                open_word.append(chunk)
            else:
                joins.append("".join([*open_word, known[0]]))
                inner.append(known[1])
                open_word = [known[2]]
        joins.append("".join(open_word))
        return joins, inner


def cut_into_chunks(texts: list[str]) -> list[list[str]]:
    """Cut each text where the rolling hash of its last characters has ``CHUNK_BITS`` leading zeros."""
    whole = "".join(texts)
    codes = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
    cuts = np.flatnonzero(window_hash(codes, HASH_WIDTH) >> np.uint64(64 - CHUNK_BITS) == 0) + 1
    ends = np.cumsum([len(t) for t in texts])
    marks = np.unique(np.concatenate([[0], cuts, ends])).tolist()
    chunks = [whole[a:b] for a, b in zip(marks, marks[1:])]
    upto = np.searchsorted(marks, ends).tolist()
    return [chunks[a:b] for a, b in zip([0, *upto], upto)]


@functools.cache
def shared_encoder(path: str) -> ChunkEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return ChunkEncoder(path)


def encode_texts(df: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids", decoded: str | None = "decoded") -> DataFrame:
    """Add the token ids of each text and, unless ``decoded`` is None, the text that decoding these ids gives.

    Ids equal those of the ``tokenizers`` library without added special tokens,
    truncation or padding; the decoded text equals its ``decode`` with special
    tokens kept. A null or empty text has no ids and decodes to the empty text.
    All other columns are kept; ones named as the new ones, in any letter case, are
    replaced. To spare the way back from the tasks, a new column may take the name of
    the text column and so its place.
    """

    def prepare():
        encoder = shared_encoder(tokenizer_path)

        def encode(texts: pa.Array) -> list[pa.Array]:
            packed = encoder.encode(texts.to_pylist())
            offsets = np.cumsum([0, *[len(p) // 4 for p in packed]]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), dtype=np.int32))
            made = [pa.ListArray.from_arrays(pa.array(offsets), values)]
            return made if decoded is None else [*made, pa.array([encoder.decode(p) for p in packed], pa.string())]

        return encode

    made = f"`{ids}` array<int>" + (f", `{decoded}` string" if decoded is not None else "")
    return with_made_columns(df, text, made, prepare)


def decode_ids(df: DataFrame, tokenizer_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that a column of token ids decodes to; null ids decode to null."""

    @F.pandas_udf("string")
    def decode(column):
        tokenizer = shared_encoder(tokenizer_path).tokenizer
        return column.map(lambda x: None if x is None else tokenizer.decode(list(x), skip_special_tokens=False))

    return df.withColumn(decoded, decode(df[ids]))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Count and SHA-256 digests of the ids (decimal, joined by one space) and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
