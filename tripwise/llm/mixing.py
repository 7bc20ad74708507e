"""Mix sources to target weights by systematic sampling.

The mix is as large as the corpus, in words. Sources in code-point order (null last) weigh
1, 2, 3, 1, 2, 3, ...; a source's target stops at three times its size and the rest is shared
again by weight. Within a source every document has the same expected number of copies, at most
three. The running sum of expected copies plus one random offset for each source gives a document
one copy for each integer boundary that its step crosses. Documents are taken in order of size,
so the words taken differ from the target by about one document.

Null texts have no words. Repeated rows are documents of their own. Results depend on the rows
and the seed only, not on their partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.text import text_of, word_count

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
BUCKETS = 64


def source_targets(sizes: DataFrame, source: str = "source", size: str = "_size") -> DataFrame:
    """One row for each source: ``source, source_size, target``.

    A source is full if its limit is reached before the common level L of words per weight; the
    others get L times their weight. L follows from the running sums over the sources in order
    of limit per weight, at the first source that is not full. The windows run over one row for
    each source.
    """
    table = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in WEIGHTS]),
                          (F.row_number().over(in_order) - 1) % len(WEIGHTS) + 1)
    limit = F.col("source_size") * float(MOST_COPIES)
    table = table.withColumn("w", weight).withColumn("per_weight", limit / F.col("w"))
    everything = Window.partitionBy()
    filling = Window.orderBy("per_weight", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / (
        F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0)))
    table = table.withColumn("level", level).withColumn("place", F.row_number().over(filling))
    reached = F.min(F.when(F.col("level") <= F.col("per_weight"), F.struct(
        "place", "level"))).over(everything)["level"]
    return table.select("source", "source_size",
                        F.least(limit, reached * F.col("w")).alias("target"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source",
                doc_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """``docs`` with ``_size, _source_size, _target, _copies``; one row for each input row.

    The rank within a source comes from counts of small groups (source, band of sizes, hash of
    the id), so that no task has to sort a whole source.
    """
    sized = docs.withColumn("_size", word_count(text_of(text)))
    targets = source_targets(sized, source)
    group = [F.col(source).alias("_source"),
             F.floor(F.log2(F.col("_size") + 1) * 8).alias("_band"),
             F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(BUCKETS)).alias("_bucket")]
    keys = ["_source", "_band", "_bucket"]
    counts = sized.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("_source").orderBy("_band", "_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    plan = starts.join(targets, starts["_source"].eqNullSafe(targets["source"])).select(
        F.col("_source").alias("_s"), F.col("_band").alias("_b"), F.col("_bucket").alias("_k"),
        "_start", F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    within = Window.partitionBy(*keys).orderBy("_size", doc_id)
    ranked = sized.select("*", *group).withColumn("_rank", F.row_number().over(within))
    rate = F.when(F.col("_source_size") > 0, F.least(
        F.lit(float(MOST_COPIES)), F.col("_target") / F.col("_source_size"))).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.col("_s"), F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    place = F.col("_start") + F.col("_rank")
    copies = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return ranked.join(plan, ranked["_source"].eqNullSafe(plan["_s"])
                       & (ranked["_band"] == plan["_b"]) & (ranked["_bucket"] == plan["_k"])
                       ).withColumn("_copies", F.least(copies, F.lit(MOST_COPIES)).cast("int")
                                    ).select(*[F.col(f"`{c}`") for c in docs.columns], "_size",
                                             "_source_size", "_target", "_copies")
