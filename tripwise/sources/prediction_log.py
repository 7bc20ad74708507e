"""An append-only prediction log to which each batch is written once.

Readers see a batch whole or not at all, and appending a batch id that was written before changes
nothing, so a retried or repeated run writes nothing twice. Earlier batches are never rewritten,
except by ``merge``, which puts small ones together without changing an entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.schemas import PREDICTION_LOG_SCHEMA
from tripwise.sources.snapshots import BatchTable

INITIAL_BATCH = "initial"


class PredictionLog(BatchTable):
    """The prediction log at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PREDICTION_LOG_SCHEMA)

    def append_entries(self, entries: DataFrame, batch_id: str) -> bool:
        """Append entries that have ids already; False if the batch was written before.

        Values are stored as they are, ``model_version`` as text.
        """
        return self.append_rows(entries.select(
            *[F.col(f.name).cast(f.dataType) for f in PREDICTION_LOG_SCHEMA.fields]), batch_id)

    def start_from(self, existing: DataFrame) -> None:
        """Seed an empty log with earlier entries, once."""
        self.append_entries(existing, INITIAL_BATCH)

    def append(self, batch: DataFrame, batch_id: str) -> bool:
        """Append ``batch`` (request_id, predicted_trip_duration, model_version, created_at).

        New ids start above the largest id in the log; they are unique, though not dense, and
        are assigned inside each partition without a shuffle. Returns False, writing nothing,
        when ``batch_id`` was already written.
        """
        if self.has_batch(batch_id):
            return False
        max_id = self.read().agg(F.max("id")).first()[0] or 0
        return self.append_entries(batch.withColumn(
            "id", F.lit(max_id + 1) + F.monotonically_increasing_id()), batch_id)
