"""Structured Streaming jobs: ingestion, cleaning, scoring and running reports.

Every job reads a folder of Parquet files as a file stream, keeps its progress (and any
aggregation state) in a checkpoint folder, and writes through an exactly-once sink: the Parquet
file sink's commit log, or ``foreachBatch`` writes keyed by the micro-batch id. A job stopped at
any point and restarted from its checkpoint neither loses nor repeats rows.
"""
