"""How much a model relies on each input: its error when that input is exchanged among rows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.sources.sinks import read_back, write_parquet


def _numbered(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, stored at ``path``, with ``place`` counting them from 0 without gaps.

    Spark numbers the rows of each partition by itself; the partitions' row counts, one for each
    task of the write, say where each one's numbers begin.
    """
    write_parquet(rows.withColumn("mark", F.monotonically_increasing_id()), path)
    stored = read_back(rows.sparkSession, path).withColumn("part", F.shiftright("mark", 33))
    counts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))
    begins = counts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows"))
                           .alias("begins"))
    return stored.join(F.broadcast(begins), "part").withColumn(
        "place", F.col("begins") + F.col("mark").bitwiseAND(2 ** 33 - 1)).drop(
        "part", "begins", "mark")


def exchanged(rows: DataFrame, columns: list[str], workspace: str, seed: int = 42) -> DataFrame:
    """``rows`` with ``donor``: the ``columns`` of a row drawn at random, each row drawn once.

    The rows are numbered twice, as they lie and in random order, and joined on the two numbers.
    Random order comes from hashed row numbers, dealt to partitions and sorted within each, so no
    task sorts them all.
    """
    given = _numbered(rows, f"{workspace}/rows")
    draw = [F.xxhash64(F.lit(seed + i), "place") for i in range(2)]
    mixed = given.select("place", F.struct(*columns).alias("donor")).repartition(
        draw[0]).sortWithinPartitions(draw[1]).select("donor")
    return given.join(_numbered(mixed, f"{workspace}/mixed"), "place").drop("place")


def input_importance(model: PipelineModel, test: DataFrame, inputs: list[str], label: str,
                     workspace: str, seed: int = 42) -> DataFrame:
    """``column_name, scrambled_rmse, rmse_increase, importance_rank`` for each model input.

    All inputs share one exchange; in each prediction only one of them comes from the donor. Test
    rows are written under ``workspace``. Without test rows there is no result.
    """
    plain = model.transform(test.select(*inputs, label))
    error = F.col("prediction") - F.col(label)
    rows = plain.select(*inputs, label, (error * error).alias("plain_error"))
    variants = F.array(*[F.struct(F.lit(changed).alias("column_name"), *[
        F.col(f"donor.{c}" if c == changed else c).alias(c) for c in inputs]) for changed in inputs])
    scrambled = model.transform(exchanged(rows, inputs, workspace, seed).select(
        label, "plain_error", F.inline(variants)))
    # The mean difference is exactly 0 for an input that has one value throughout.
    errors = scrambled.groupBy("column_name").agg(
        F.avg("plain_error").alias("plain"),
        F.avg(error * error - F.col("plain_error")).alias("more"))
    found = errors.withColumn("scrambled_rmse", F.sqrt(F.col("plain") + F.col("more"))).withColumn(
        "rmse_increase", F.col("scrambled_rmse") - F.sqrt("plain"))
    order = Window.orderBy(F.desc("rmse_increase"), "column_name")
    return found.select("column_name", "scrambled_rmse", "rmse_increase",
                        F.row_number().over(order).alias("importance_rank"))
