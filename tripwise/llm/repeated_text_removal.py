"""Remove bytes that long repeated strings cover, with a logarithmic family of suffix indexes.

Every string of ``LENGTH`` bytes has an anchor: the place in its middle part where the hash of the
next bytes is least. Equal strings have equal anchors, so a suffix array need hold only the
suffixes at anchors, about one in 75. An index sorts them by the hash of the bytes around the
anchor. A new batch of texts gets such an index, is merged in one scan with the existing levels to
find equal stretches, and levels of the same size are joined into one, so that their number grows
with the logarithm of the batches.

The scan settles an anchor at once if the whole stretch that its strings cover occurs twice.
Where only the surroundings agree, as at the ends of a repeated passage, a second pass compares
the hashes of the strings themselves. Results are exact up to 64-bit hashes.

A passage can occur in a large share of all texts. Two occurrences are enough to show that it
repeats, so each chunk of texts passes on two and settles the others at once, and the second pass
deals strings by their own hashes. No task has to hold all texts that share a passage.

Null and empty texts have no bytes. Repeated rows are repeats of each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.llm.shingles import mixed
from tripwise.llm.storage import stored

LENGTH = 200
MARGIN = 20
GRAM = 8
PIECE = 1 << 20
#: Texts whose bytes and runs are held as Python objects at a time.
ROWS = 256
#: Strings whose hashes are held and sorted at a time.
STRINGS = 1 << 18
BATCHES = 2
_PLACE_BITS = 24
_ENTRY = "node long, around long, stretch long, low int, high int, found int"
#: What is known of an entry: its whole stretch repeats; its strings must be compared.
SETTLED, OPEN = 1, 2
_DEALT = "bucket long, settled boolean, nodes binary, lows binary, last binary"
_RUN = "node long, low int, high int"


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(),
                "binary": pa.binary()}


def _few_at_a_time(work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str):
    """``work`` for ``mapInArrow``, given only ``ROWS`` rows of each batch as pandas objects.

    ``columns`` names what it returns, as in a table definition.
    """
    schema = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (
        column.split() for column in columns.split(","))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = (batch.slice(at, ROWS).to_pandas() for batch in batches
               for at in range(0, batch.num_rows, ROWS))
        for found in work(few):
            if len(found):
                yield pa.RecordBatch.from_pandas(found, schema, preserve_index=False)

    return run


_BASE = 0x5851F42D4C957F2F
_LETTER = np.random.RandomState(7).randint(1, 2**63, 256, dtype=np.int64).astype(np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, kept for the longest text so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def first(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
        return cls.up[:n], cls.down[:n]


class _Hashes:
    """Polynomial hashes of any stretch of some bytes."""

    def __init__(self, data: bytes):
        letters = np.frombuffer(data, np.uint8)
        up, self.down = _Powers.first(len(letters) + 1)
        self.sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(_LETTER[letters] * up[:-1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * self.down[start])


def _anchors(hashes: _Hashes, size: int) -> np.ndarray:
    """The anchor of the string at each start."""
    value = hashes(np.arange(size - GRAM + 1), GRAM)
    value = (value >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(
        len(value), dtype=np.uint64)
    width, step = LENGTH - 2 * MARGIN - GRAM + 1, 1
    value = value[MARGIN:]
    while 2 * step <= width:
        value = np.minimum(value[:-step], value[step:])
        step *= 2
    if width > step:
        value = np.minimum(value[:step - width], value[width - step:])
    return (value[:size - LENGTH + 1] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)


def _entries(parts: list[tuple[int, int, bytes]]) -> pd.DataFrame:
    """Index entries of pieces of texts given as ``node, offset, bytes``."""
    data = b"".join(p[2] for p in parts)
    ends = np.cumsum([len(p[2]) for p in parts])
    starts = np.arange(max(0, len(data) - LENGTH + 1))
    owner = np.searchsorted(ends, starts, "right")
    inside = starts + LENGTH <= ends[owner]
    if not inside.any():
        return pd.DataFrame()
    hashes = _Hashes(data)
    anchor, starts, owner = _anchors(hashes, len(data))[inside], starts[inside], owner[inside]
    first = np.flatnonzero(np.concatenate(
        [[True], (np.diff(anchor) != 0) | (np.diff(owner) != 0)]))
    last = np.append(first[1:], len(starts)) - 1
    low, high, at, owner = starts[first], starts[last], anchor[first], owner[first]
    shape = ((at - low) * LENGTH + high - low).astype(np.uint64)
    base = np.array([p[1] for p in parts]) - np.concatenate([[0], ends[:-1]])
    return _thinned(pd.DataFrame({
        "node": np.array([p[0] for p in parts], np.int64)[owner],
        "around": hashes(at - MARGIN, 2 * MARGIN + GRAM).view(np.int64),
        "stretch": mixed(hashes(low, high - low + LENGTH) + shape).view(np.int64),
        "low": low + base[owner], "high": high + base[owner]}))


def _nth(new: np.ndarray) -> np.ndarray:
    """The place of each row in its run, from 0; ``new`` marks where runs start."""
    at = np.arange(len(new))
    return at - np.maximum.accumulate(np.where(new, at, 0))


def _in_kinds(entries: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Entries in order, where new surroundings start, and where new stretches start."""
    entries = entries.iloc[np.lexsort((entries["stretch"], entries["around"]))]
    around, stretch = entries["around"].to_numpy(), entries["stretch"].to_numpy()
    new_group, new_kind = np.ones((2, len(entries)), bool)
    new_group[1:] = around[1:] != around[:-1]
    new_kind[1:] = new_group[1:] | (stretch[1:] != stretch[:-1])
    return entries, new_group, new_kind


def _thinned(entries: pd.DataFrame) -> pd.DataFrame:
    """``entries`` with ``found``, 0 for at most two of a stretch and two stretches of a place."""
    entries, new_group, new_kind = _in_kinds(entries)
    kind = np.cumsum(new_kind) - 1
    nth_kind = _nth(new_group[new_kind])[kind]
    known = (nth_kind > 1) | (_nth(new_kind) > 1)
    found = SETTLED * (np.bincount(kind)[kind] > 1) + OPEN * (new_kind & (nth_kind > 1))
    return entries.assign(found=np.where(known, found, 0))


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index entries; of equal texts in one task two are enough to show that they repeat."""
    parts, size, seen = [], 0, Counter()
    for batch in batches:
        for node, text in zip(batch["node"], batch["text"]):
            seen[node] += 1
            data = (text or "").encode("utf-8") if seen[node] < 3 else b""
            for at in range(0, max(0, len(data) - LENGTH + 1), PIECE):
                parts.append((node, at, data[at:at + PIECE + LENGTH - 1]))
                size += len(parts[-1][2])
                if size >= PIECE:
                    yield _entries(parts)
                    parts, size = [], 0
    if parts:
        yield _entries(parts)


def _scan(group: pd.DataFrame) -> pd.DataFrame:
    """Entries whose surroundings occur twice: ``settled`` if their whole stretch does too.

    Of those settled, one of each kind stays open beside entries that only share surroundings.
    """
    known = group[group["found"] > 0]
    group, new_group, new_kind = _in_kinds(group[group["found"] == 0])
    if len(group):
        kind = np.cumsum(new_kind) - 1
        of_group = np.cumsum(new_group) - 1
        several = np.bincount(of_group, new_kind)[of_group] > 1
        group = group.assign(found=SETTLED * (np.bincount(kind)[kind] > 1)
                             + OPEN * (several & new_kind))
    found = pd.concat([known, group[group["found"] > 0]])
    return found.assign(settled=found["found"] & SETTLED > 0, open=found["found"] & OPEN > 0)[
        ["node", "around", "low", "high", "settled", "open"]]


class SuffixIndexes:
    """Levels of index entries; ``insert`` scans a batch against them and returns what it finds."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.levels: list[tuple[int, DataFrame]] = []

    def insert(self, texts: DataFrame, last: bool = False) -> DataFrame:
        """``texts`` has ``node, text``. Finds concern the batch and all texts before it.

        The index of the last batch is read once only, by this scan, and is not written out.
        """
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, newer), (_, older) = self.levels.pop(), self.levels.pop()
            self.levels.append((2 * size, stored(older.union(newer), "suffix-level")))
        entries = texts.mapInArrow(_few_at_a_time(_index, _ENTRY), _ENTRY)
        self.levels.append((1, entries if last else stored(entries, "suffix-level")))
        together = reduce(DataFrame.union, [level for _, level in self.levels])
        self.levels[-1] = (1, self.levels[-1][1].where("found = 0"))
        bucket = F.pmod(F.when(F.col("found") > 0, F.col("node")).otherwise(F.col("around")),
                        F.lit(self.buckets)).alias("bucket")
        return together.groupBy(bucket).applyInPandas(
            _scan, "node long, around long, low int, high int, settled boolean, open boolean")


def _runs(nodes: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """Places in texts as runs of places next to each other."""
    order = np.lexsort((starts, nodes))
    nodes, starts = nodes[order], starts[order]
    new = np.ones(len(nodes), bool)
    new[1:] = (np.diff(nodes) != 0) | (np.diff(starts) > 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(nodes))[:len(first)] - 1
    return pd.DataFrame({"node": nodes[first], "low": starts[first], "high": starts[last]})


def _dealt(strings: list[tuple], buckets: int) -> pd.DataFrame:
    """Strings given as ``node, first start, hashes``, packed by the bucket of their hash.

    Of equal strings two are passed on; the runs of the others are settled, in buckets by node.
    """
    sizes = [len(x[2]) for x in strings]
    nodes = np.repeat(np.array([x[0] for x in strings], np.int64), sizes)
    starts = np.concatenate([np.arange(x[1], x[1] + len(x[2])) for x in strings])
    hashes = np.concatenate([x[2] for x in strings])
    order = np.argsort(hashes, kind="stable")
    nodes, starts, hashes = nodes[order], starts[order], hashes[order]
    more = _nth(np.concatenate([[True], hashes[1:] != hashes[:-1]])) > 1
    settled = _runs(nodes[more], starts[more])
    rows = []
    for bucket, columns in (
            (hashes[~more] % np.uint64(buckets), (nodes[~more], starts[~more], hashes[~more])),
            (settled["node"].to_numpy() % buckets, [settled[c].to_numpy() for c in settled])):
        order = np.argsort(bucket, kind="stable")
        first = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
        for part in np.split(order, first[1:]) if len(order) else ():
            node, low, last = (c[part] for c in columns)
            rows.append((int(bucket[part[0]]), columns[2].dtype != np.uint64, node.tobytes(),
                         low.astype(np.int32).tobytes(), last.astype(np.int64).tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "settled", "nodes", "lows", "last"])


def _string_hashes(buckets: int, column: str):
    """The hashes of the strings at the open places of each text."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strings, size = [], 0
        for batch in batches:
            for node, text, places in zip(batch["_node"], batch[column], batch["_places"]):
                data = text.encode("utf-8")
                table = np.array([(p["low"], p["high"]) for p in places], np.int64)
                table = table[np.argsort(table[:, 0])]
                for piece in np.unique(table[:, 0] // PIECE):
                    part = table[table[:, 0] // PIECE == piece]
                    base = int(part[0, 0])
                    hashes = _Hashes(data[base:int(part[:, 1].max()) + LENGTH])
                    for low, high in part.tolist():
                        strings.append((node, low, hashes(
                            np.arange(low - base, high - base + 1), LENGTH)))
                        size += high - low + 1
                if size >= STRINGS:
                    yield _dealt(strings, buckets)
                    strings, size = [], 0
        if strings:
            yield _dealt(strings, buckets)

    return deal


def _equal_strings(group: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts whose strings occur at two places or more."""
    def joined(rows):
        return (np.frombuffer(b"".join(rows[c]), kind) for c, kind in (
            ("nodes", np.int64), ("lows", np.int32), ("last", np.int64)))

    nodes, starts, hashes = joined(group[~group["settled"]])
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    twice = np.zeros(len(hashes), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    settled = pd.DataFrame(dict(zip(("node", "low", "high"), joined(group[group["settled"]]))))
    return pd.concat([settled, _runs(nodes[twice], starts[twice])])


def repeated_runs(keyed: DataFrame, text: str, batches: int = BATCHES) -> DataFrame:
    """``node, low, high``: runs of byte places where a string starts that occurs elsewhere.

    ``keyed`` has the texts' hashes in ``_node``. All its columns go through the second pass, so that
    a caller who joins the runs to ``keyed`` by ``_node`` shares that shuffle of the texts.
    """
    texts = keyed.select(F.col("_node").alias("node"), F.coalesce(text, F.lit("")).alias("text"))
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index, found = SuffixIndexes(buckets), []
    for i in range(batches):
        found.append(stored(index.insert(texts.where(
            F.pmod("node", F.lit(batches)) == i), i == batches - 1), "suffix-scan"))
    found = reduce(DataFrame.union, found)
    settled = found.where("settled").select("node", "low", "high")
    places = found.where("open").groupBy(F.col("node").alias("_node")).agg(
        F.collect_set(F.struct("low", "high")).alias("_places"))
    strings = keyed.join(places, "_node").mapInArrow(
        _few_at_a_time(_string_hashes(buckets, text), _DEALT), _DEALT)
    return settled.union(strings.groupBy("bucket").applyInPandas(_equal_strings, _RUN))


def without_runs(text: str | None, runs) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed spans and the bytes left when strings at ``runs`` go."""
    data = (text or "").encode("utf-8")
    kept, at, removed, spans = [], 0, 0, 0
    end = -1
    for low, high in sorted((r["low"], r["high"] + LENGTH) for r in runs) if runs is not None else ():
        if low > end:
            kept.append(data[at:low])
            spans += 1
            removed += high - low
            at = end = high
        elif high > end:
            removed += high - end
            at = end = high
    kept.append(data[at:])
    return len(data), removed, spans, b"".join(kept)


def remove_repeated(docs: DataFrame, text: str = "text", batches: int = BATCHES) -> DataFrame:
    """``docs`` with the struct ``rest``: ``n_bytes, n_removed, n_spans, kept`` (bytes)."""
    keyed = docs.withColumn("_node", F.xxhash64(F.coalesce(text, F.lit(""))))
    runs = repeated_runs(keyed, text, batches).groupBy(F.col("node").alias("_node")).agg(
        F.collect_set(F.struct("low", "high")).alias("_runs"))

    kept = docs.drop("rest")
    joined = keyed.join(runs, "_node", "left").select(*kept.columns, "_runs")
    place, names = kept.columns.index(text), [*kept.columns, "rest"]
    rest = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                      ("n_spans", pa.int64()), ("kept", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                left = [dict(zip(rest.names, without_runs(t, r))) for t, r in zip(
                    part.column(place).to_pylist(), part.column(len(names) - 1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(left, rest)], names=names)

    return joined.mapInArrow(cut, T.StructType([*kept.schema.fields, T.StructField(
        "rest", T.StructType([T.StructField(n, T.LongType()) for n in rest.names[:3]] + [
            T.StructField("kept", T.BinaryType())]))]))
