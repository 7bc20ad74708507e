"""The trie of conversation openings, with totals over every subtree.

A node stands for one distinct sequence of first turns. Long conversations make a deep trie, so it
is cut in halves: sequences of up to ``2 h`` turns are cut after ``h``, the prefix above each cut
is named, and the trie above the cuts and the forest below them are cut again in the same way
until every piece is one turn high. All pieces of one height are handled together, so the number
of steps grows with the logarithm of the longest conversation.

Totals travel the other way. At each height, what hangs below a cut is grafted onto the node that
the cut names and added up there, so that a node with many descendants hears of them through few
rows, which are added up before they are shuffled. No step needs a conversation or the members of
a node in memory.

Names are 128-bit digests of the sequence. Turns of a conversation are ordered by ``turn``, null
first; equal numbers by a digest of role and text, so that any order of the rows gives the same
trie. Null roles and texts count as empty. Rows without a conversation id take no part. A table
without conversations gives no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.storage import stored

NAME = ["name_a", "name_b"]


def _cut_columns(level: int) -> list[str]:
    """Name of the nearest ancestor whose place is a multiple of ``2 ** level``."""
    return [f"{name}_{level}" for name in NAME]


def named_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and number of first turns, stored.

    ``turns`` holds ``conv_id, turn, role, text``. ``conversations`` lists the ids, with those of
    conversations without turns, where ``turns`` alone does not name them all. A row has the
    conversation, its ``place`` (1 for no turns), the name of the prefix, whether the conversation
    ends there, and the names at the cuts above it.
    """
    digests = [F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c), F.lit("")) for c in (
        "role", "text")]).alias(name) for seed, name in enumerate(NAME)]
    said = turns.where("conv_id is not null").select(
        "conv_id", F.lit(True).alias("said"), F.col("turn").cast("long").alias("turn"), *digests,
        F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"))
    starts = (turns if conversations is None else conversations).where(
        "conv_id is not null").select("conv_id").distinct().select(
        "conv_id", F.lit(False).alias("said"), F.lit(None).cast("long").alias("turn"),
        *[F.lit(0).cast("long").alias(name) for name in NAME],
        F.lit(0).cast("long").alias("chars"))
    longest = said.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0

    order = Window.partitionBy("conv_id").orderBy("said", F.asc_nulls_first("turn"), *NAME)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = starts.unionByName(said).withColumn("place", F.row_number().over(order))
    terms = placed.select("*", *[F.when(F.col("said"), F.xxhash64(
        F.lit(seed), "place", *NAME)).otherwise(0).alias(f"term_{seed}") for seed in range(2)])
    named = terms.select(
        "conv_id", "said", "turn", *NAME, "chars", "place",
        *[F.bit_xor(f"term_{seed}").over(so_far).alias(f"prefix_{seed}") for seed in range(2)],
        F.lead("place").over(order).isNull().alias("ends"))
    cuts = [F.last(F.when(F.col("place") % 2 ** level == 0, F.col(f"prefix_{seed}")),
                   ignorenulls=True).over(above).alias(column)
            for level in range(longest.bit_length()) for seed, column in enumerate(
                _cut_columns(level))]
    return stored(named.select(
        "conv_id", "place", "chars", "ends", F.col("prefix_0").alias(NAME[0]),
        F.col("prefix_1").alias(NAME[1]), *cuts), "conversation-prefixes")


def _levels(df: DataFrame) -> int:
    return sum(c.startswith(f"{NAME[0]}_") for c in df.columns)


TOTALS = ["n_children", "n_leaves", "saved"]


def _graft(state: DataFrame, level: int) -> DataFrame:
    """Add what lies in the lower half of each piece to the node that the cut above it names."""
    half = 2 ** (level - 1)
    kept = [c for lower in range(level - 1) for c in _cut_columns(lower)]

    def row(names: list[str], own: bool, totals: list[Column]) -> Column:
        rest = [F.col(c) if own else F.lit(None).cast("long") for c in ["place", *kept]]
        return F.struct(*[F.col(c).alias(name) for c, name in zip(names, NAME)],
                        *[c.alias(name) for c, name in zip(rest, ["place", *kept])],
                        *[c.cast("long").alias(name) for c, name in zip(totals, TOTALS)])

    own = row(NAME, True, [F.col(c) for c in TOTALS])
    hanging = row(_cut_columns(level - 1), False, [F.lit(0), F.col("n_leaves"), F.col("saved")])
    rows = [F.array(own), F.when((F.col("place") - 1).bitwiseAND(half) != 0, F.array(hanging))]
    if level == 1:
        child = row(_cut_columns(0), False, [F.lit(1), F.lit(0), F.lit(0)])
        rows.append(F.when(F.col("place") > 1, F.array(child)))
    nothing = F.array().cast(state.select(rows[0]).schema[0].dataType)
    return state.select(F.inline(F.concat(*[F.coalesce(r, nothing) for r in rows]))).groupBy(
        *NAME).agg(*[F.max(c).alias(c) for c in ["place", *kept]],
                   *[F.sum(c).alias(c) for c in TOTALS])


def prefix_trie(prefixes: DataFrame) -> DataFrame:
    """The nodes of the trie over ``named_prefixes``.

    ``name_a, name_b`` name a node, ``conv_id`` is its smallest member, ``depth`` its number of
    turns and ``parent_conv_id`` the smallest member of its parent (null for the root). ``n_convs``
    counts members, ``n_children`` children, ``n_leaves`` the childless nodes of its subtree;
    ``saved`` adds up, over the subtree, the characters of each node's last text that members
    after the first need not store or compute again.
    """
    levels = _levels(prefixes)
    cuts = [c for level in range(levels) for c in _cut_columns(level)]
    nodes = stored(prefixes.groupBy(*NAME).agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.count_if("ends").alias("n_ends"),
        *[F.max(c).alias(c) for c in ["place", "chars", *cuts]]), "prefix-nodes")
    state = None
    values = nodes.select(
        *NAME, F.col("place").cast("long").alias("place"), *cuts, F.lit(0).cast("long").alias(
            "n_children"), (F.col("n_ends") == F.col("n_convs")).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    for level in range(levels, 0, -1):
        # Nodes above the first cut of this height are neither cut nor grafted onto yet.
        half = 2 ** (level - 1)
        band = values.where(F.col("place").between(half, 2 * half - 1)).drop(
            *[c for upper in range(level, levels) for c in _cut_columns(upper)])
        state = _graft(band if state is None else state.unionByName(band), level)
    totals = (values if state is None else state).select(*NAME, *TOTALS)
    parent = nodes.select(F.col("conv_id").alias("parent_conv_id"), *[
        F.col(name).alias(f"parent_{name}") for name in NAME])
    own = nodes.select(*NAME, "conv_id", F.col("place").alias("_place"), "n_convs", *[
        (F.col(c) if levels else F.lit(None).cast("long")).alias(f"parent_{name}")
        for c, name in zip(_cut_columns(0), NAME)])
    return own.join(parent, [f"parent_{name}" for name in NAME], "left").join(
        totals, NAME).select(*NAME, "conv_id", (F.col("_place") - 1).cast("long").alias("depth"),
                             "parent_conv_id", "n_convs", *TOTALS)


def end_digests(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end: the SHA-256 of their ids, ascending, comma-joined.

    A digest is one pass over the ids in order, so the ids of a node stream through one task in
    sorted order; none are held.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for key, ids in batch.groupby(NAME, sort=False)["conv_id"]:
                listed = ",".join(map(str, ids.tolist())).encode()
                if key == node:
                    running.update(b"," + listed)
                    continue
                if node is not None:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256(listed)
            yield pd.DataFrame(done, columns=[*NAME, "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*NAME, "ends_sha256"])

    ends = prefixes.where("ends").select(*NAME, "conv_id")
    return ends.repartition(*NAME).sortWithinPartitions(*NAME, "conv_id").mapInPandas(
        digest, "name_a long, name_b long, ends_sha256 string")
