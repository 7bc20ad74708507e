"""Exact top-k inner-product search with paged metric trees.

Vectors are packed into trees of at most ``TREE_ROWS`` rows. A tree's pages hold a routing vector,
the radius that covers their members, and each member's distance to the routing vector. A query
visits pages best first. For a page with routing vector c and radius r no score exceeds
``q.c + |q| r``, and for a member at distance d none exceeds ``q.c + |q| d``; pages and members
below the k-th best score so far are left out without computing their scores. Results are exact.

Queries travel in blocks to the shards that hold the trees. Every shard gets a copy of each block,
so the shards are a few for each core, however many vectors there are. Vectors that are null or hold null or
non-finite components take no part. Vectors meet only vectors of the same length. Equal scores go
to the smaller id. Repeated rows count as rows of their own, but no query meets its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.storage import stored

TREE_ROWS = 2048
PAGE_ROWS = 128
QUERY_ROWS = 512
SHARDS_PER_CORE = 4
SCALE = 256


def whole_components(embedding: str = "embedding") -> Column:
    """``floor(256 x)`` of every component, as doubles; null for vectors that take no part."""
    x = F.col(embedding)
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast(
        "double")))


def _packed(rows: int):
    """Pack streams of ``id, vector`` into rows of at most ``rows`` vectors of one length."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(part), rows):
                    piece = part.iloc[at:at + rows]
                    yield pd.DataFrame({
                        "length": [length],
                        "ids": [piece["id"].to_numpy(np.int64).tobytes()],
                        "vectors": [np.stack(piece["vector"]).astype(np.float64).tobytes()]})

    return pack


class MetricTree:
    """Pages of vectors around routing vectors, members in order of falling distance."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_rows: int = PAGE_ROWS):
        pivots = vectors[:: page_rows]
        square = (pivots ** 2).sum(axis=1)
        nearest = np.argmin(square - 2.0 * (vectors @ pivots.T), axis=1)
        distance = np.sqrt(((vectors - pivots[nearest]) ** 2).sum(axis=1))
        order = np.lexsort((ids, -distance, nearest))
        self.ids, self.vectors, self.distance = ids[order], vectors[order], distance[order]
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        ends = np.append(starts[1:], len(ids))
        self.routing = pivots[nearest[order][starts]]
        self.pages = list(zip(starts.tolist(), ends.tolist()))
        self.radius = self.distance[starts]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best members, best first."""
        norm = float(np.sqrt(query @ query))
        centre = self.routing @ query
        bound = centre + norm * self.radius + 0.01
        ids, scores, least = np.empty(0, np.int64), np.empty(0), -np.inf
        for page in np.argsort(-bound):
            if bound[page] < least:
                break
            start, end = self.pages[page]
            if norm > 0 and np.isfinite(least):
                needed = (least - centre[page] - 0.01) / norm
                end = start + int(np.searchsorted(-self.distance[start:end], -needed, "right"))
            found = self.vectors[start:end] @ query
            keep = (found >= least) & (self.ids[start:end] != query_id)
            if keep.any():
                ids = np.concatenate([ids, self.ids[start:end][keep]])
                scores = np.concatenate([scores, found[keep]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                least = scores[-1] if len(scores) == k else -np.inf
        return ids, scores


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, tree = None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if last != row.ids:
                    ids = np.frombuffer(row.ids, np.int64)
                    vectors = np.frombuffer(row.vectors).reshape(len(ids), row.length)
                    last, tree = row.ids, MetricTree(ids, vectors)
                query_ids = np.frombuffer(row.query_ids, np.int64)
                queries = np.frombuffer(row.queries).reshape(len(query_ids), row.length)
                found = [tree.search(i, q, k) for i, q in zip(query_ids.tolist(), queries)]
                sizes = [len(ids) for ids, _ in found]
                yield pd.DataFrame({
                    "block": row.block, "place": np.repeat(np.arange(len(found)), sizes),
                    "query_id": np.repeat(query_ids, sizes),
                    "vec_id": np.concatenate([ids for ids, _ in found]),
                    "score": np.concatenate([s for _, s in found]).astype(np.int64)})

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
          embedding: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best other rows for each query row."""
    spark = vectors.sparkSession
    shards = min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 SHARDS_PER_CORE * spark.sparkContext.defaultParallelism)
    usable = vectors.select(F.col(vec_id).alias("id"), whole_components(embedding).alias("vector"),
                            is_query.alias("asks")).where("id is not null and size(vector) > 0")
    schema = "length int, ids binary, vectors binary"
    trees = usable.select("id", "vector").mapInPandas(_packed(TREE_ROWS), schema).withColumn(
        "shard", F.pmod(F.xxhash64("ids"), F.lit(shards)))
    # Two blocks can hold the same ids, so each has a random name, which is fixed once stored.
    packed = stored(usable.where("asks").select("id", "vector").mapInPandas(
        _packed(QUERY_ROWS), schema).withColumn("block", F.expr("uuid()")), "query-vectors")
    blocks = packed.select(
        "length", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        "block",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias(
            "shard"))
    # The stored blocks look small, but their copies for all shards are not: never broadcast them.
    found = trees.join(blocks.hint("merge"), ["shard", "length"]).mapInPandas(
        _search(k), "block string, place int, query_id long, vec_id long, score long")
    best = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
