"""Model inputs: a repeatable train/test split, category indexes and feature vectors."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.schemas import (CATEGORY_FEATURES, DROPOFF, LABEL, MODEL_INPUTS, NUMERIC_FEATURES,
                              PICKUP)

SPLIT_BUCKETS = 10_000


def split_bucket(columns: list[str], seed: int = 42) -> Column:
    """A bucket in [0, 10000) that depends only on the row's values and the seed.

    The 64-bit xxHash of every listed column is computed inside generated code; equal rows land
    in the same bucket whatever the partitioning, so reruns and retried tasks agree.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in columns]),
                  F.lit(SPLIT_BUCKETS))


def with_split(df: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Add ``split``: 'test' for about ``test_fraction`` of rows, 'train' for the rest."""
    cut = int(round(test_fraction * SPLIT_BUCKETS))
    return df.withColumn(
        "split", F.when(split_bucket(df.columns, seed) < cut, F.lit("test")).otherwise(F.lit("train")))


def train_test(df: DataFrame, seed: int = 42,
               test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """The training and test rows of ``with_split``, without the split column."""
    marked = with_split(df, seed, test_fraction)
    keep = df.columns
    return (marked.where(F.col("split") == "train").select(*keep),
            marked.where(F.col("split") == "test").select(*keep))


def train_test_by_time(df: DataFrame, test_fraction: float = 0.2
                       ) -> tuple[DataFrame, DataFrame]:
    """Trips that ended before a cut in time for training, trips that began after it for the test.

    The cut leaves about ``test_fraction`` of the pickups after it. Trips under way at the cut
    belong to neither side: their durations are not known yet, and they began before it.
    """
    cut = df.agg(F.percentile_approx(PICKUP, 1 - test_fraction, 10_000)).scalar()
    return df.where(F.col(DROPOFF) < cut), df.where(F.col(PICKUP) >= cut)


def category_index_mapping(df: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """Index of each category value by falling count (ties in text order), plus index k.

    Values are taken as decimal text. Each category gets one extra row, value null and rows 0,
    holding index k: the index of values unseen in ``df`` or null. The ranking window runs
    over the aggregated (category, value) counts, never over trips.
    """
    categories = categories or CATEGORY_FEATURES
    entries = [F.struct(F.lit(c).alias("category"), F.col(c).cast("string").alias("value"))
               for c in categories]
    counts = (df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
              .groupBy("category", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy("category").orderBy(F.col("rows").desc(), F.col("value").asc())
    indexed = counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))
    unseen = counts.groupBy("category").agg(F.count(F.lit(1)).cast("int").alias("category_index"))
    unseen = unseen.select("category", F.lit(None).cast("string").alias("value"),
                           F.lit(0).cast("bigint").alias("rows"), "category_index")
    return indexed.select("category", "value", "rows", "category_index").unionByName(unseen)


def feature_stages(numeric: list[str] | None = None,
                   categories: list[str] | None = None,
                   output: str = "features") -> list:
    """Indexer, one-hot encoder and assembler: numbers unscaled, then one block per category.

    Categories are indexed by falling frequency with ties in text order; unseen and null
    values take the extra last index, which the encoder drops, so their block is all zeros.
    """
    numeric = NUMERIC_FEATURES if numeric is None else numeric
    categories = categories or CATEGORY_FEATURES
    idx = [f"{c}_idx" for c in categories]
    ohe = [f"{c}_ohe" for c in categories]
    return [
        StringIndexer(inputCols=categories, outputCols=idx, handleInvalid="keep",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=ohe),
        VectorAssembler(inputCols=numeric + ohe, outputCol=output),
    ]


def fit_features(df: DataFrame, numeric: list[str] | None = None,
                 categories: list[str] | None = None) -> PipelineModel:
    return Pipeline(stages=feature_stages(numeric, categories)).fit(df)


def feature_vectors(silver: DataFrame) -> DataFrame:
    """The nine model inputs, the label, and the feature vector as an array of doubles."""
    model = fit_features(silver)
    out = model.transform(silver)
    inputs = [F.col(c).cast("int").alias(c) if c in CATEGORY_FEATURES else F.col(c)
              for c in MODEL_INPUTS]
    return out.select(*inputs, LABEL, vector_to_array("features").alias("features"))
