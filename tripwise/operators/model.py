"""The trip-duration model: gradient-boosted trees over the feature stages, with metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators.boosting import fit_trees
from tripwise.operators.features import feature_stages
from tripwise.schemas import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES


TASK_ROWS = 250_000
#: The boosting rounds keep a row in less than 30 bytes and read it in small blocks. They start so
#: many short tasks that larger ones pay.
BOOSTING_TASK_ROWS = 8_000_000


@dataclass(frozen=True)
class ModelSettings:
    """Boosted-tree settings: 50 rounds of depth-5 trees, squared loss, step 0.1.

    ``partitions`` is the number of tasks that share the training rows in each pass. When it is
    not given, there is one for each core, or more so that none has over ``BOOSTING_TASK_ROWS``
    rows.
    """

    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    categories: tuple[str, ...] = tuple(CATEGORY_FEATURES)
    label: str = LABEL
    rounds: int = 50
    depth: int = 5
    step: float = 0.1
    seed: int = 42
    partitions: int | None = None


DEFAULT_SETTINGS = ModelSettings()


def fit_partitions(rows: int, cores: int, most: int = TASK_ROWS) -> int:
    """The least multiple of ``cores`` that leaves no partition more than ``most`` rows."""
    return cores * max(1, -(-rows // (cores * most)))


def fit_model(train: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS,
              prediction: str = "prediction") -> PipelineModel:
    """Fit encoders and trees on the training rows only.

    The training projection is persisted (memory, spilling to disk) while the encoders and the
    candidate splits are found. The boosting rounds then pass over a far smaller form of it, spread
    evenly over partitions whose size does not grow with the table.
    """
    cols = [*settings.numeric, *settings.categories, settings.label]
    rows = train.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        encoders = Pipeline(stages=feature_stages(
            list(settings.numeric), list(settings.categories))).fit(rows)
        return PipelineModel([*encoders.stages, fit_boosted(
            rows, encoders, settings, prediction)])
    finally:
        rows.unpersist()


def fit_boosted(rows: DataFrame, encoders: PipelineModel, settings: ModelSettings,
                prediction: str = "prediction") -> GBTRegressionModel:
    """The trees alone, over features from encoders that were fitted before."""
    partitions = settings.partitions or fit_partitions(
        rows.count(), rows.sparkSession.sparkContext.defaultParallelism, BOOSTING_TASK_ROWS)
    return fit_trees(rows, encoders, list(settings.numeric), list(settings.categories),
                     settings.label, partitions, settings.rounds, settings.depth, settings.step,
                     settings.seed, prediction)


def predict(model: PipelineModel, df: DataFrame, column: str = "prediction") -> DataFrame:
    """``df`` with one more column: the model's prediction (encoder columns dropped)."""
    scored = model.transform(df)
    return scored.select(*df.columns, F.col("prediction").alias(column))


REQUEST_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), False) for c in NUMERIC_FEATURES]
    + [T.StructField(c, T.IntegerType(), False) for c in CATEGORY_FEATURES])


def score_record(spark: SparkSession, model: PipelineModel, record: dict) -> float:
    """Predicted duration for one request given as a dict of the nine model inputs.

    The record is typed by an explicit schema (six doubles, three integers), so a missing or
    mistyped field fails before scoring instead of being re-inferred. For many requests, score
    a DataFrame with ``predict`` instead: this call runs one small Spark job per record.
    """
    missing = [c for c in REQUEST_SCHEMA.names if record.get(c) is None]
    if missing:
        raise ValueError(f"missing request fields: {', '.join(missing)}")
    row = tuple(float(record[c]) if c in NUMERIC_FEATURES else int(record[c])
                for c in REQUEST_SCHEMA.names)
    if any(c in CATEGORY_FEATURES and float(record[c]) != int(record[c])
           for c in REQUEST_SCHEMA.names):
        raise ValueError("RatecodeID, pickuphour and dayof_week must be whole numbers")
    df = spark.createDataFrame([row], REQUEST_SCHEMA)
    return float(model.transform(df).select("prediction").first()[0])


def regression_metrics(scored: DataFrame, label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """One row: rows, rmse, mae and r2 of ``prediction`` against ``label``, in one pass."""
    e = F.col(prediction) - F.col(label)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(F.col(label)))).alias("r2"),
    )
