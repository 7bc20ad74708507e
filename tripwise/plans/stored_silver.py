"""Silver tables that are kept up to date in part: by input file, or by pickup month.

Either way only the parts concerned are cleaned and written; the others stay as they are stored,
and readers see the table before the change or after it (``sources.snapshots``).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.cleaning import clean_trips
from tripwise.schemas import LABEL, PICKUP
from tripwise.sources.snapshots import PartTable, Version
from tripwise.sources.trips import conform
from tripwise.workspace import input_files


def _file_key(file: str) -> str:
    return hashlib.sha1(file.encode("utf-8")).hexdigest()


def refresh_from_files(table: PartTable, input_path: str,
                       clean: Callable[[DataFrame], DataFrame] = clean_trips) -> DataFrame:
    """Bring ``table`` in line with the trip files under ``input_path`` and return its rows.

    The table has one part for each file and remembers the size and time of the file it was made
    from. Files that are new or differ are cleaned, all in one job; parts of files that are gone or
    replaced are left out of the new version. Nothing is written while no file has changed. A run
    that fails leaves the table as it was, and the next run does its work.
    """
    spark = table.spark

    def update(version: Version) -> dict | None:
        files = input_files(spark, input_path)
        known = table.parts(version)
        kept = {key: part for key, part in known.items()
                if files.get(part["file"]) == part["state"]}
        due = {file: state for file, state in files.items() if _file_key(file) not in kept}
        if not due and len(kept) == len(known) and version.number:
            return None
        schema = clean(conform(spark.read.parquet(input_path))).schema
        folders = {}
        if due:
            source = F.sha1(F.col("_metadata.file_path")).alias("source")
            folders = table.write_parts(clean(conform(spark.read.parquet(
                *map(_readable, due)), extra=[source])), "source")
        parts = {_file_key(file): {"file": file, "state": state,
                                   "folder": folders.get(_file_key(file))}
                 for file, state in due.items()}
        return {"schema": schema.jsonValue(), "parts": {**kept, **parts}}

    return table.read(table.change(update))


def _readable(file: str) -> str:
    """A file's metadata name as a path: spaces and the like are escaped in the former."""
    return unquote(file)


def _month() -> Column:
    return F.date_format(PICKUP, "yyyy-MM")


def _totals(silver: DataFrame, *by: str) -> DataFrame:
    """Trips and summed duration for each pickup hour and each payment type, split ``by``."""
    groups = F.array(*[F.struct(F.lit(report).alias("report"),
                                F.col(column).cast("bigint").alias("group_value"))
                       for report, column in (("hour", "pickuphour"), ("payment", "payment_type"))])
    return silver.select(*by, LABEL, F.inline(groups)).groupBy(*by, "report", "group_value").agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum(LABEL).alias("minutes"))


def _with_months(table: PartTable, version: Version, silver: DataFrame,
                 months: list[str] | None = None) -> dict:
    """The content of ``version`` with the months of ``silver`` replaced, reports included.

    ``months`` names those that are replaced even when ``silver`` has no row of them. Every month
    keeps its own totals, so the reports are made without reading the other months' trips.
    """
    schema = version.content.get("schema", silver.schema.jsonValue())
    dated = silver.withColumn("pickup_month", _month())
    folders = table.write_parts(dated, "pickup_month")
    written = sorted({folder.rsplit("/", 1)[0] for folder in folders.values()})
    totals = table.write_parts(_totals(table.read_folders(written, dated.schema), "pickup_month"),
                               "pickup_month")
    parts = {m: p for m, p in table.parts(version).items() if m not in (months or folders)}
    parts |= {m: {"folder": folder, "totals": totals[m]} for m, folder in folders.items()}
    reports = table.new_folder()
    stored = table.read_folders([p["totals"] for p in parts.values()], _totals(silver).schema)
    stored.groupBy("report", "group_value").agg(
        F.sum("total_trips").alias("total_trips"),
        (F.sum("minutes") / F.sum("total_trips")).alias("avg_duration")).coalesce(
        1).write.parquet(table.location(reports))
    return {"schema": schema, "parts": parts, "reports": reports}


def store_by_month(table: PartTable, trips: DataFrame) -> None:
    """Clean ``trips`` into ``table``, one part for each pickup month, replacing what it held."""
    silver = clean_trips(conform(trips))
    table.change(lambda version: _with_months(table, Version(version.number), silver))


def replace_month(table: PartTable, delivery: DataFrame, month: dt.date) -> None:
    """Put a corrected delivery of raw trips in the place of one pickup month's stored rows.

    Rows of the delivery that were picked up in another month or year are left aside. The stored
    reports change together with the table.
    """
    name = month.strftime("%Y-%m")
    silver = clean_trips(conform(delivery).where(_month() == name))
    table.change(lambda version: _with_months(table, version, silver, [name]))


def stored_reports(table: PartTable) -> DataFrame:
    """``report, group_value, total_trips, avg_duration``, as stored with the current version."""
    content = table.current().content
    return table.spark.read.parquet(table.location(content["reports"]))
