"""Bronze ingestion from a live feed of trip messages.

A message is identified by its topic partition and offset and carries one trip as JSON text. Feeds
deliver a message again when an acknowledgement is lost, so the stream remembers which identities
it has seen. That state holds one small row per message; it lies on disk, spread over the shuffle
partitions, since it outgrows the memory of any cluster in time. Readable messages go to the bronze table. Unreadable ones go, as received,
to a dead-letter table and never stop the stream. Both tables take each micro-batch once
(``sources.snapshots.BatchTable``), so a restart repeats and loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripwise.schemas import RAW_TRIP_NAMES, RAW_TRIP_SCHEMA
from tripwise.sources.snapshots import BatchTable
from tripwise.streaming.jobs import stream_batch_id

IDENTITY = [T.StructField("topic_partition", T.IntegerType()),
            T.StructField("offset", T.LongType())]
MESSAGE_SCHEMA = T.StructType([*IDENTITY, T.StructField("value", T.StringType())])
BRONZE_SCHEMA = T.StructType([*RAW_TRIP_SCHEMA.fields, *IDENTITY])

#: Times carry microseconds, numbers that JSON lacks are words such as "NaN".
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "allowNonNumericNumbers": "true", "mode": "PERMISSIVE",
                "columnNameOfCorruptRecord": "unreadable"}
_PARSED = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("unreadable", T.StringType())])

#: Seen identities are kept in RocksDB, in at most 500 MB of memory for each executor. A batch
#: saves only what it adds.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.maxMemoryUsageMB": "500",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start within it keep their state on disk; a stream keeps its settings."""
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    for key, value in STATE_ON_DISK.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def bronze_messages(spark: SparkSession, path: str) -> BatchTable:
    """The bronze table at ``path``: the trip columns and the identity of each message."""
    return BatchTable(spark, path, BRONZE_SCHEMA)


def dead_letters(spark: SparkSession, path: str) -> BatchTable:
    """The table of unreadable messages at ``path``."""
    return BatchTable(spark, path, MESSAGE_SCHEMA)


def parse_messages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``trip``: the typed columns, or null where the text cannot be read.

    A text is unreadable when it is not a whole JSON object or a field does not fit its column's
    type. Fields that are absent or null are null; fields without a column are ignored.
    """
    # One pattern for the whole text would take ten times as long as reading the JSON.
    whole = F.col("value").rlike(r"^\s*\{") & F.col("value").rlike(r"\}\s*$")
    parsed = messages.withColumn("parsed", F.when(whole, F.from_json(
        "value", _PARSED, JSON_OPTIONS)))
    good = F.col("parsed").isNotNull() & F.col("parsed.unreadable").isNull()
    return parsed.withColumn("trip", F.when(good, F.struct(*[
        F.col(f"parsed.{c}").alias(c) for c in RAW_TRIP_NAMES]))).drop("parsed")


def start_message_ingest(source: DataFrame, bronze: BatchTable, rejected: BatchTable,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each message of the stream ``source`` once, to ``bronze`` or to ``rejected``.

    ``source`` has the columns ``topic_partition, offset, value``.
    """
    spark = source.sparkSession
    identity = [f.name for f in IDENTITY]
    once = source.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields]
                         ).dropDuplicates(identity)

    def write(batch: DataFrame, number: int) -> None:
        name = stream_batch_id(spark, checkpoint, number)
        # The stream's state is updated by computing the batch: once, whether both writes read it
        # or, after a restart, neither does.
        parsed = parse_messages(batch).persist()
        try:
            parsed.count()
            bronze.append_rows(parsed.where("trip is not null").select("trip.*", *identity), name)
            rejected.append_rows(parsed.where("trip is null"), name)
        finally:
            parsed.unpersist()

    writer = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _state_on_disk(spark):
        return writer.start()
