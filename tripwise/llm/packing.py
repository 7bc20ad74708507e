"""Pack documents into training sequences of a fixed number of tokens.

Documents are cut into pieces of at most one sequence. Pieces are placed one after another, each
into the open sequence where it leaves the least room. A fixed number of sequences is open at a
time; when a piece fits none of them and no more may be opened, the fullest is closed. Open
sequences are found in a bit set with one bit for each size of free space.

Each task packs a share of about ``TASK_TOKENS`` tokens, whatever the layout of the input, so the
sequences left half full at the end of a share do not count. Long pieces come first, and short ones
fill what they leave. Pieces are numbered and stored before they are shuffled, so that a recovered
task packs in the same order as the lost one did.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tripwise.llm.storage import stored
from tripwise.llm.text import unused_name

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 65_536
TASK_TOKENS = 2 ** 28
END_OF_TEXT = 1
#: Texts whose ids are held at a time, and words whose ids a worker remembers.
ROWS = 256
KNOWN_WORDS = 400_000
LONGEST_KNOWN = 64


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, each word encoded once.

    The tokenizer splits at white space and drops it, so a text's ids are those of its words.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(".,;:!?")
        if stem != word and _ends_with_letter(stem):
            # Marks after a letter are tokens of their own, so most words are met without them.
            ids = self[stem] + self[word[len(stem):]]
        elif word.isascii() and word.isalpha():
            ids = _packed([t.id for t in self.tokenizer.model.tokenize(word.lower())])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(word) <= LONGEST_KNOWN:
            self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def _ends_with_letter(word: str) -> bool:
    """Letters up to the common ideographs, on which all versions of Unicode agree."""
    return word[-1:].isalpha() and word[-1] < "\u9fa6"


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> WordIds:
    """Words known to this worker, kept from one task to the next."""
    return WordIds(Tokenizer.from_str(tokenizer))


def token_pieces(docs: DataFrame, tokenizer_path: str, text: str = "text",
                 most: int = SEQUENCE_TOKENS, end: int = END_OF_TEXT) -> DataFrame:
    """``docs`` without its text, one row for each piece of at most ``most`` tokens.

    ``piece`` counts from 0, ``start`` is the place of its first token in the document, ``length``
    its number of tokens and ``ids`` the tokens as little-endian 32-bit numbers. Every document
    ends with the token ``end``; null and empty texts have no other. Existing columns of those
    names are replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    added = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField(
        "start", T.LongType()), T.StructField("length", T.LongType()), T.StructField(
        "ids", T.BinaryType())])
    others = [c for c in docs.columns if c != text and c not in added.names]
    kept = docs.select(*others, text)
    ending = _packed([end])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                rows, piece, start, length, ids = [], [], [], [], []
                for row, value in enumerate(part.column(len(others)).to_pylist()):
                    tokens = words.of_text(value or "") + ending
                    for i, first in enumerate(range(0, len(tokens), 4 * most)):
                        chunk = tokens[first:first + 4 * most]
                        rows.append(row)
                        piece.append(i)
                        start.append(first // 4)
                        length.append(len(chunk) // 4)
                        ids.append(chunk)
                index = pa.array(rows, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [c.take(index) for c in part.columns[:-1]]
                    + [pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                    names=[*others, *added.names])

    return kept.mapInArrow(cut, T.StructType([*kept.drop(text).schema.fields, *added.fields]))


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, room: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.room, self.most_open = room, most_open
        self.by_free: list[list[int]] = [[] for _ in range(room + 1)]
        self.free_sizes = 0
        self.n_open = self.n_started = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free_sizes ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of this length, and the piece's place in it."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.room, self.n_started
            self.n_started += 1
        left = free - length
        if left:
            if self.n_open == self.most_open:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.n_open += 1
        return sequence, self.room - free


def pack(pieces: DataFrame, room: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES,
         task_tokens: int = TASK_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` that each belongs to and its ``offset`` there.

    ``length`` holds numbers from 1 to ``room``. Existing columns of those names are replaced.
    """
    kept = pieces.drop("sequence_id", "offset")
    row = unused_name(kept, "_row")
    numbered = stored(kept.withColumn(row, F.monotonically_increasing_id()), "token-pieces")
    tokens = numbered.agg(F.sum("length")).first()[0] or 0
    names = kept.columns
    place = names.index("length")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(room, most_open)
        task = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(n) for n in batch.column(place).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([task + s for s, _ in placed], pa.int64()),
                 pa.array([o for _, o in placed], pa.int64())],
                names=[*names, "sequence_id", "offset"])

    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return numbered.repartition(1 + tokens // task_tokens, row).sortWithinPartitions(
        F.desc("length"), row).mapInArrow(fit, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the tokens of every sequence, from packed pieces with their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(
        parts, F.lit(b""), lambda whole, part: F.concat(whole, part["ids"])).alias("ids"))


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
