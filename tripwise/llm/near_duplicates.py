"""Near duplicates: an exact join of texts whose shingle sets have a Jaccard similarity of 0.8.

The join goes by the size of the sets.

1. Inverted lists over all shingles show which shingles two or more sets share. A set of which
   more than a fifth is its own has no partner and leaves.
2. In the order from rare to common shingles, two similar sets share one of their first
   ``n - t + 1`` shingles and two of their first ``n - t + 2``, where t is the least overlap. Small
   sets enumerate the pairs (fixed-size subsets) among the latter, large sets are found through
   the inverted lists of the former. The boundary is where the sum of both costs is least; sets
   just above it do both, so that no pair across it is lost.
3. Sets that meet under a key form families. Within a family the exact similarity decides: from
   each set the search goes on to all similar sets not yet reached. Large families are dealt
   over several tasks, each with two blocks of bounded size.

Sets are equal if their 64-bit digests are, shingles if 48 bits of their hashes are. Null and empty
texts have no shingles and link with nothing. Repeated rows and ids are documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.components import connected_components
from tripwise.llm.shingles import mixed, shingle_sets
from tripwise.llm.storage import stored

PERCENT = 80
SMALL_SIZES = 48
BLOCK_SETS = 2048
PACKED_SHINGLES = 500_000
_TOKEN_BITS = np.uint64(16)


def _digest(hashes: np.ndarray) -> int:
    """A digest of a set of hashes that depends on all of them, as a signed number."""
    total = (hashes * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64)
    other = np.bitwise_xor.reduce(mixed(hashes))
    return int(mixed(np.array([total ^ (other + np.uint64(len(hashes)))])).view(np.int64)[0])


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [(len(s), _digest(s)) for s in shingle_sets(batch["text"])]
        yield pd.DataFrame({"row": batch["row"], "n": [n for n, _ in sets],
                            "node": [d for _, d in sets]})


def _postings(buckets: int):
    """Every set's shingles dealt to buckets by hash, packed for each group of texts."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held: dict[int, np.ndarray] = {}
            size = 0
            for s in shingle_sets(batch["text"]):
                if len(s) > 1 and (node := _digest(s)) not in held:
                    held[node] = s >> _TOKEN_BITS
                    size += len(s)
                if size > PACKED_SHINGLES:
                    yield _packed(held, buckets)
                    held, size = {}, 0
            if held:
                yield _packed(held, buckets)

    return deal


def _packed(held: dict[int, np.ndarray], buckets: int) -> pd.DataFrame:
    sizes = np.array([len(s) for s in held.values()], np.int32)
    tokens = np.concatenate(list(held.values()))
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    bucket = (tokens % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    tokens, owner = tokens[order], owner[order]
    limits = np.searchsorted(bucket[order], np.arange(buckets + 1))
    nodes = np.array(list(held), np.int64)
    rows = []
    for b in np.flatnonzero(np.diff(limits)).tolist():
        part = slice(limits[b], limits[b + 1])
        who, count = np.unique(owner[part], return_counts=True)
        t = tokens[part]
        rows.append((b, nodes[who].tobytes(), sizes[who].tobytes(),
                     count.astype(np.int32).tobytes(), (t >> np.uint64(32)).astype(
                         np.uint16).tobytes(), t.astype(np.uint32).tobytes()))
    return pd.DataFrame(rows, columns=["bucket", "nodes", "sizes", "counts", "high", "low"])


def _shared(group: pd.DataFrame) -> pd.DataFrame:
    """The inverted lists of one bucket that have two sets or more, as ``node, n, df, token``."""
    whole = {c: np.frombuffer(b"".join(group[c]), kind) for c, kind in (
        ("nodes", np.int64), ("sizes", np.int32), ("counts", np.int32), ("high", np.uint16),
        ("low", np.uint32))}
    token = (whole["high"].astype(np.int64) << 32) | whole["low"]
    which = np.repeat(np.arange(len(whole["nodes"]), dtype=np.int32), whole["counts"])
    order = np.argsort(token, kind="stable")
    token, which = token[order], which[order]
    several = np.zeros(len(token), bool)
    same = token[1:] == token[:-1]
    several[1:] |= same
    several[:-1] |= same
    token, node = token[several], whole["nodes"][which[several]]
    found = pd.DataFrame({"node": node, "n": whole["sizes"][which[several]],
                          "token": token}).drop_duplicates(["token", "node"])
    found["df"] = found.groupby("token")["node"].transform("size").astype(np.int32)
    return found.loc[found["df"] > 1, ["node", "n", "df", "token"]]


def _first(extra: int) -> Column:
    """The shared shingles among the first ``n - t + extra``; a set's own come before them."""
    room = F.col("n") - F.col("t") + extra - (F.col("n") - F.size("shared"))
    return F.slice("shared", 1, F.greatest(room, F.lit(0)))


def _boundary(candidates: DataFrame) -> int:
    """The set size up to which enumerating pairs costs less than scanning the lists."""
    pairs = F.size("two") * (F.size("two") - 1) / 2
    scans = F.aggregate("one", F.lit(0.0), lambda a, x: a + x["df"])
    costs = {r["n"]: (r["pairs"], r["scans"]) for r in candidates.where(
        F.col("n") <= SMALL_SIZES * 5 // 4).groupBy("n").agg(
        F.sum(pairs).alias("pairs"), F.sum(scans).alias("scans")).collect()}
    return min(range(SMALL_SIZES + 1), key=lambda s: (
        sum(p for n, (p, _) in costs.items() if n * 4 <= s * 5)
        + sum(x for n, (_, x) in costs.items() if n > s), s))


def _keys(boundary: int) -> Column:
    two = F.col("two")
    pairs = F.flatten(F.transform(two, lambda x, i: F.transform(
        F.slice(two, i + 2, F.size(two)), lambda y: F.xxhash64(x["token"], y["token"]))))
    none = F.array().cast("array<bigint>")
    return F.concat(
        F.when(F.col("n") * 4 <= boundary * 5, pairs).otherwise(none),
        F.when(F.col("n") > boundary, F.transform("one", lambda x: x["token"])).otherwise(none))


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Links from the first set of each class of similar sets to the others, in one group."""
    nodes, sizes = group["node"].to_numpy(), group["n"].to_numpy(np.int64)
    tokens = np.concatenate(group["tokens"].to_numpy())
    lengths = np.array([len(t) for t in group["tokens"]])
    names, tokens = np.unique(tokens, return_inverse=True)
    own = np.split(tokens, np.cumsum(lengths)[:-1])
    left, mark = np.arange(len(nodes)), np.zeros(len(names), np.int32)
    out = []
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        flat, starts = _flat(own, left)
        while queue and len(left):
            i = queue.pop()
            mark[own[i]] = 1
            both = np.add.reduceat(mark[flat], starts)
            mark[own[i]] = 0
            near = 100 * both >= PERCENT * (sizes[i] + sizes[left] - both)
            if near.any():
                queue += left[near].tolist()
                out += [(nodes[root], nodes[j]) for j in left[near]]
                left = left[~near]
                flat, starts = _flat(own, left)
    return pd.DataFrame(out, columns=["a", "b"], dtype=np.int64)


def _flat(own: list, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(which):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    parts = [own[i] for i in which]
    return np.concatenate(parts), np.cumsum([0] + [len(p) for p in parts[:-1]])


def similar_sets(texts: DataFrame) -> DataFrame:
    """``node, root`` for every set of shingles with a similar other; ``texts`` has ``text``."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = texts.select("text").mapInPandas(
        _postings(buckets), "bucket int, nodes binary, sizes binary, counts binary, high binary, "
        "low binary").groupBy("bucket").applyInPandas(
        _shared, "node long, n int, df int, token long")
    least = F.ceil(F.col("n") * PERCENT / 100).cast("int")
    candidates = lists.groupBy("node").agg(F.first("n").alias("n"), F.sort_array(
        F.collect_list(F.struct("df", "token"))).alias("shared")).withColumn("t", least).where(
        F.size("shared") >= F.col("t"))
    candidates = stored(candidates.select(
        "node", "n", _first(1).alias("one"), _first(2).alias("two"),
        F.transform("shared", lambda x: x["token"]).alias("tokens")), "similar-candidates")
    keys = candidates.select("node", F.explode(_keys(_boundary(candidates))).alias("key"))
    heads = keys.groupBy("key").agg(F.min("node").alias("head"))
    met = keys.join(heads, "key").where("node <> head").select(
        F.col("node").alias("a"), F.col("head").alias("b")).distinct()
    families = connected_components(met)
    blocks = families.groupBy("root").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = families.join(blocks, "root").select(
        "node", "root", mine.alias("i"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
    links = candidates.select("node", "n", "tokens").join(dealt, "node").groupBy(
        "root", F.least("i", "j").alias("low"), F.greatest("i", "j").alias("high")).applyInPandas(
        lambda g: _links(g), "a long, b long")
    return connected_components(links)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row for each document.

    The component is the smallest id that links lead to, the document's own included.
    """
    texts = docs.select(F.col(doc_id).alias("row"), F.col(text).alias("text"))
    members = stored(texts.mapInPandas(_members, f"row {docs.schema[doc_id].dataType.simpleString()}"
                                       ", n long, node long"), "shingle-sets")
    roots = similar_sets(texts)
    placed = members.where("n > 0").join(roots, "node", "left").select(
        "row", "n", F.coalesce("root", "node").alias("root"))
    least = placed.groupBy("root").agg(F.min("row").alias("component_id"))
    alone = members.where("n = 0").select("row", "n", F.col("row").alias("component_id"))
    return placed.join(least, "root").select("row", "n", "component_id").union(alone).select(
        F.col("row").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id, once if repeated."""
    first = near_duplicate_groups(docs, doc_id, text).where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_first")).distinct()
    again = Window.partitionBy(doc_id, text).orderBy(F.lit(1))
    return docs.join(first, docs[doc_id].eqNullSafe(first["_first"]), "left_semi").withColumn(
        "_again", F.row_number().over(again)).where("_again = 1").drop("_again")
