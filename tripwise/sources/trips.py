"""Reading trip tables: required-column check and conformance to the declared raw schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.schemas import RAW_TRIP_COLUMNS

# Lossless widenings accepted when a column's stored type differs from the declared one.
_WIDENS_TO: dict[str, set[str]] = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float", "tinyint", "smallint", "int"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaMismatch(ValueError):
    """Raised when an input lacks a required column or holds it in an unusable type."""


def type_accepted(found: T.DataType, expected: T.DataType) -> bool:
    """True when ``found`` is ``expected`` or widens to it without loss."""
    f, e = found.simpleString(), expected.simpleString()
    return f == e or f in _WIDENS_TO.get(e, set())


def check_columns(
    schema: T.StructType, required: list[tuple[str, T.DataType]] = RAW_TRIP_COLUMNS
) -> list[dict]:
    """One entry per required column: what was found under a case-insensitive name match.

    Each entry holds column_name, found_name, found_type, expected_type and ok. The list is
    built from the schema only, so it costs no scan.
    """
    by_lower = {}
    for field in schema.fields:
        by_lower.setdefault(field.name.lower(), field)
    out = []
    for name, expected in required:
        field = by_lower.get(name.lower())
        out.append({
            "column_name": name,
            "found_name": field.name if field else None,
            "found_type": field.dataType.simpleString() if field else None,
            "expected_type": expected.simpleString(),
            "ok": bool(field) and type_accepted(field.dataType, expected),
        })
    return out


def conform(
    df: DataFrame,
    required: list[tuple[str, T.DataType]] = RAW_TRIP_COLUMNS,
    extra: list = (),
) -> DataFrame:
    """Select the required columns in declared order, spelling and type.

    Names match without regard to case. A missing column or one whose type does not widen to
    the declared type raises ``SchemaMismatch`` before any data is read or written. ``extra``
    columns (such as lineage expressions) are appended after the required ones.
    """
    problems = [c for c in check_columns(df.schema, required) if not c["ok"]]
    if problems:
        detail = ", ".join(
            f"{p['column_name']} (found {p['found_name']}: {p['found_type']}, "
            f"expected {p['expected_type']})" for p in problems
        )
        raise SchemaMismatch(f"unusable trip columns: {detail}")
    checks = {c["column_name"]: c for c in check_columns(df.schema, required)}
    cols = []
    for name, expected in required:
        found = checks[name]
        col = F.col(f"`{found['found_name']}`")
        if found["found_type"] != expected.simpleString():
            col = col.cast(expected)
        cols.append(col.alias(name))
    return df.select(*cols, *extra)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Raw or bronze trip Parquet conformed to the 20 declared columns."""
    return conform(read_parquet(spark, path))


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
