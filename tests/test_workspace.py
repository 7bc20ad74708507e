"""Workspace helpers and the command line's job discovery."""

from __future__ import annotations

import os
from tripwise.workspace import dataset_key, input_files, list_data_files


def test_fingerprint_follows_input_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "t")
    spark.range(10).write.parquet(folder)
    first = input_files(spark, folder)
    assert first == input_files(spark, folder)
    spark.range(5).write.mode("append").parquet(folder)
    assert input_files(spark, folder) != first
    assert len(list_data_files(spark, folder)) >= 2


def test_dataset_key_is_stable_and_distinct():
    assert dataset_key("/data/a/sf1") == dataset_key("/data/a/sf1/")
    assert dataset_key("/data/a/sf1") != dataset_key("/data/b/sf1")
