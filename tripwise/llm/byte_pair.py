"""Byte-level BPE encoding and decoding by tree reduction.

A text is split in halves down to leaves, each leaf is encoded on its own, and neighbours are
joined on the way up. Joining re-encodes only a window around the boundary. The window starts
and ends where a letter is followed by a character that is not a letter: no piece of the split
pattern can span such a place and none looks past it, so the tokens outside the window are those
of the joined text. The window grows until it finds such places, at worst over both halves.
Decoding concatenates the bytes of the halves up the same tree.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
LEAF_CHARS = 32_768
FIRST_WINDOW = 64
#: Texts whose ids and bytes are held at a time.
ROWS = 256


def read_ranks(path: str) -> bytes:
    """The rank file, a table of bounded size (one line for each token of the vocabulary)."""
    with open(path, "rb") as f:
        return f.read()


def make_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in rank_lines.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={})


class TreeCodec:
    """Encodes and decodes one text at a time as a reduction over its halves."""

    def __init__(self, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS):
        self.encoding = encoding
        self.leaf_chars = max(2, leaf_chars)
        self.lengths: dict[int, int] = {}

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.encoding.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        left = self._encode(text, start, middle)
        right = self._encode(text, middle, end)
        return self._join(text, start, middle, end, left, right)

    def _join(self, text, start, middle, end, left, right) -> list[int]:
        low, high = _cut_before(text, start, middle), _cut_after(text, middle, end)
        keep = self._tokens_before(left, len(text[low:middle].encode("utf-8")))
        skip = self._tokens_after(right, len(text[middle:high].encode("utf-8")))
        return left[:keep] + self.encoding.encode_ordinary(text[low:high]) + right[skip:]

    def _length(self, token: int) -> int:
        n = self.lengths.get(token)
        if n is None:
            n = self.lengths[token] = len(self.encoding.decode_single_token_bytes(token))
        return n

    def _tokens_before(self, tokens: list[int], tail_bytes: int) -> int:
        k = len(tokens)
        while tail_bytes > 0:
            k -= 1
            tail_bytes -= self._length(tokens[k])
        return k

    def _tokens_after(self, tokens: list[int], head_bytes: int) -> int:
        k = 0
        while head_bytes > 0:
            head_bytes -= self._length(tokens[k])
            k += 1
        return k

    def decode(self, tokens: list[int]) -> bytes:
        if len(tokens) <= self.leaf_chars:
            return self.encoding.decode_bytes(tokens)
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


def _cut_before(text: str, start: int, middle: int) -> int:
    """Last place of ``text[start:middle]`` between a letter and another character, or start."""
    window = FIRST_WINDOW
    while True:
        low = max(start, middle - window)
        for p in range(middle - 1, low, -1):
            if _is_letter(text[p - 1]) and _ends_letters(text[p]):
                return p
        if low == start:
            return start
        window *= 2


def _cut_after(text: str, middle: int, end: int) -> int:
    """First such place of ``text[middle:end]``, or end."""
    window = FIRST_WINDOW
    while True:
        high = min(end, middle + window)
        for p in range(middle + 1, high):
            if _is_letter(text[p - 1]) and _ends_letters(text[p]):
                return p
        if high == end:
            return end
        window *= 2


def _is_letter(c: str) -> bool:
    """Letters up to the common ideographs, on which all versions of Unicode agree."""
    return c < "\u9fa6" and c.isalpha()


def _ends_letters(c: str) -> bool:
    return c.isascii() and not c.isalpha()


def _codec(shared) -> TreeCodec:
    return TreeCodec(make_encoding(shared.value))


def _compact(ids: list[int]) -> np.ndarray:
    """Four bytes for each id, so that the ids of a whole batch of texts stay small."""
    return np.array(ids, np.int32)


def encoder(spark: SparkSession, rank_path: str):
    """``column -> array<int>``: the token ids of a text; null and empty texts give none."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        for texts in batches:
            yield pd.Series([_compact(codec.encode(t or "")) for t in texts], dtype=object)

    return encode


def decoder(spark: SparkSession, rank_path: str):
    """``column -> binary``: the bytes that token ids stand for."""
    shared = spark.sparkContext.broadcast(read_ranks(rank_path))

    @F.pandas_udf(BinaryType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(shared)
        for ids in batches:
            yield pd.Series([b"" if x is None else codec.decode(x.tolist()) for x in ids],
                            dtype=object)

    return decode


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text",
                 tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """``docs`` with the column ``tokens`` (and ``decoded``, the bytes decoded from it).

    Null and empty texts have no tokens. Existing columns of those names are replaced.
    """
    if decoded is None:
        return docs.withColumn(tokens, encoder(docs.sparkSession, rank_path)(F.col(text)))
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    kept = docs.drop(tokens, decoded)
    place = kept.columns.index(text)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = [_compact(codec.encode(t or "")) for t in part.column(place).to_pylist()]
                back = [codec.decode(x.tolist()) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.list_(pa.int32())),
                     pa.array(back, pa.binary())], names=[*batch.schema.names, tokens, decoded])

    schema = T.StructType([*kept.schema.fields, T.StructField(tokens, ArrayType(IntegerType())),
                           T.StructField(decoded, BinaryType())])
    return kept.mapInArrow(both, schema)


def default_rank_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def ids_digest(tokens: Column) -> Column:
    """SHA-256 of the decimal ids joined by commas, as lower-case hex."""
    return F.sha2(F.concat_ws(",", tokens.cast("array<string>")), 256)
