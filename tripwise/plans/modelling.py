"""Model jobs: split, category indexes, feature vectors, training, evaluation and backfill."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import features, traffic
from tripwise.operators.model import (
    DEFAULT_SETTINGS,
    ModelSettings,
    fit_model,
    predict,
    regression_metrics,
)
from tripwise.plans.inputs import silver
from tripwise.schemas import (CATEGORY_FEATURES, DEFAULT_MODEL_VERSION, DROPOFF, LABEL, PICKUP,
                              PRETRIP_NUMERIC_FEATURES)
from tripwise.sources.sinks import read_back, write_parquet
from tripwise.sources.snapshots import ModelStore
from tripwise.workspace import ensure_checkpoint_dir, output_path

PRETRIP_SETTINGS = ModelSettings(numeric=tuple(PRETRIP_NUMERIC_FEATURES))


def model_path(spark: SparkSession, data_dir: str, name: str = "duration") -> str:
    return output_path(spark, data_dir, f"models/{name}")


def train_and_save(
    silver_rows: DataFrame,
    path: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    version: str = DEFAULT_MODEL_VERSION,
    seed: int = 42,
) -> tuple[PipelineModel, dict]:
    """Split, fit on the training rows, save (replacing), and evaluate on the test rows."""
    return fit_and_save(*features.train_test(silver_rows, seed=seed), path, settings, version)


def fit_and_save(train: DataFrame, test: DataFrame, path: str, settings: ModelSettings,
                 version: str = DEFAULT_MODEL_VERSION) -> tuple[PipelineModel, dict]:
    """Fit on ``train``, save (replacing), and evaluate on ``test``.

    Returns the fitted model and a dict with train_rows, test_rows, rmse, mae, r2 and
    model_version.
    """
    spark = train.sparkSession
    ensure_checkpoint_dir(spark)
    model = fit_model(train, settings)
    ModelStore(spark, path).save(model, version)
    m = regression_metrics(predict(model, test), settings.label).first()
    return model, {
        "train_rows": train.count(), "test_rows": m["rows"], "rmse": m["rmse"],
        "mae": m["mae"], "r2": m["r2"], "model_version": version,
    }


def saved_model(spark: SparkSession, data_dir: str, settings: ModelSettings = DEFAULT_SETTINGS,
                name: str = "duration") -> tuple[PipelineModel, str]:
    """The model saved last for this folder, by any application, with its version.

    Without a saved one, a model is fitted on the folder's training rows and saved.
    """
    path = model_path(spark, data_dir, name)
    store = ModelStore(spark, path)
    if not store.current().number:
        train_and_save(silver(spark, data_dir), path, settings)
    return store.load()


def _metrics_frame(spark: SparkSession, row: dict, columns: list[str], schema: str) -> DataFrame:
    return spark.createDataFrame([tuple(row[c] for c in columns)], schema)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every silver row with ``split`` 'train' or 'test' (about 20% test), repeatably."""
    return features.with_split(silver(spark, data_dir), seed=seed)


def category_index_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category value indexes by falling frequency, plus the unseen-value index."""
    return features.category_index_mapping(silver(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model inputs and the 43-wide feature vector of every silver row."""
    return features.feature_vectors(silver(spark, data_dir))


def baseline_hour_mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row error of predicting the training mean duration of the pickup hour."""
    m = regression_metrics(hour_mean_predictions(*features.train_test(silver(spark, data_dir))))
    return m.select(F.col("rows").alias("test_rows"), "rmse", "mae", "r2")


def hour_mean_predictions(train: DataFrame, test: DataFrame) -> DataFrame:
    """``test`` with the training mean duration of each trip's pickup hour as ``prediction``.

    The per-hour means are at most 24 rows (hours come from ``hour()``), so they are
    broadcast to the test rows; an hour absent from training falls back to the overall
    training mean, computed once as a scalar subquery.
    """
    by_hour = train.groupBy("pickuphour").agg(F.avg(LABEL).alias("hour_mean"))
    overall = train.agg(F.avg(LABEL))
    return test.join(F.broadcast(by_hour), "pickuphour", "left").withColumn(
        "prediction", F.coalesce(F.col("hour_mean"), overall.scalar()))


def train_duration_model(spark: SparkSession, data_dir: str,
                         version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Fit the duration model on about 80% of silver, save it, and report test metrics."""
    path = model_path(spark, data_dir)
    _, row = train_and_save(silver(spark, data_dir), path, DEFAULT_SETTINGS, version)
    cols = ["train_rows", "test_rows", "rmse", "mae", "r2", "model_version"]
    return _metrics_frame(spark, row, cols, "train_rows bigint, test_rows bigint, rmse double, "
                                            "mae double, r2 double, model_version string")


def pretrip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and evaluate the model on inputs known before a trip, saved apart from the default.

    Features: distance, then the rate-code, hour and weekday blocks.
    """
    path = model_path(spark, data_dir, "pretrip_duration")
    _, row = train_and_save(silver(spark, data_dir), path, PRETRIP_SETTINGS)
    cols = ["train_rows", "test_rows", "rmse", "mae", "r2"]
    return _metrics_frame(spark, row, cols, "train_rows bigint, test_rows bigint, rmse double, "
                                            "mae double, r2 double")


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model, save it, load it back, and count test rows whose predictions differ."""
    ensure_checkpoint_dir(spark)
    train, test = features.train_test(silver(spark, data_dir))
    model = fit_model(train)
    store = ModelStore(spark, model_path(spark, data_dir, "round_trip"))
    store.save(model, DEFAULT_MODEL_VERSION)
    loaded, _ = store.load()
    both = predict(loaded, predict(model, test, "fitted"), "loaded")
    return both.agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.count_if(~F.col("fitted").eqNullSafe(F.col("loaded"))).alias("mismatches"),
    )


def residuals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour of the test rows: count, mean error, rmse and mae of the model."""
    model, _ = saved_model(spark, data_dir)
    _, test = features.train_test(silver(spark, data_dir))
    e = F.col("prediction") - F.col(LABEL)
    return predict(model, test).groupBy("pickuphour").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(e).alias("mean_error"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    )


def score_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver trip with the saved model's prediction, written as a scored table."""
    model, _ = saved_model(spark, data_dir)
    path = output_path(spark, data_dir, "scored_silver")
    write_parquet(predict(model, silver(spark, data_dir)), path)
    return read_back(spark, path)


def sequence_duration_model(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Duration model on pre-trip inputs plus recent traffic in the pickup zone.

    Traffic features (counts and mean durations of the trips that ended in the previous windows
    and a week earlier) come from ``operators.traffic``. The model learns from trips that ended
    before a cut in time and is tested on those that began after it. The inputs are written out
    once, since the fit and the evaluation both read them. The model is saved apart from the
    others.
    """
    trips = silver(spark, data_dir).select(
        PICKUP, DROPOFF, "PULocationID", *PRETRIP_NUMERIC_FEATURES, *CATEGORY_FEATURES, LABEL)
    inputs = output_path(spark, data_dir, "sequence_inputs")
    write_parquet(traffic.with_traffic(trips, minutes), inputs)
    train, test = features.train_test_by_time(read_back(spark, inputs))
    settings = ModelSettings(
        numeric=tuple(PRETRIP_NUMERIC_FEATURES + traffic.feature_columns(minutes)))
    _, row = fit_and_save(train, test, model_path(spark, data_dir, "sequence_duration"), settings)
    cols = ["train_rows", "test_rows", "rmse", "mae", "r2"]
    return _metrics_frame(spark, row, cols, "train_rows bigint, test_rows bigint, rmse double, "
                                            "mae double, r2 double")


def zone_traffic_features(spark: SparkSession, data_dir: str, minutes: int = 15) -> DataFrame:
    """Per pickup zone and 15-minute window: trips, mean duration and recent-traffic lags."""
    return traffic.zone_traffic(silver(spark, data_dir), minutes)
