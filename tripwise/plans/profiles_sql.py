"""The exact profiles stated in DuckDB SQL, each named for what it computes.

Approximate profiles (quartile summaries, medians) have no SQL statement here; their tests check
the rank-error bound against exact ranks instead.
"""

from __future__ import annotations

from tripwise.plans.silver_sql import SILVER_CTE_SQL
from tripwise.schemas import (
    CORRELATION_COLUMNS,
    DISTINCT_VALUE_COLUMNS,
    DROPOFF,
    LABEL,
    PICKUP,
    RAW_TRIP_NAMES,
    SILVER_NAMES,
    numeric_silver_columns,
)

_W = f"WITH {SILVER_CTE_SQL}"

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END "
    f"AS null_pct FROM trip_records"
    for i, c in enumerate(RAW_TRIP_NAMES)
)

TABLE_SHAPE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM trip_records) AS row_count,
       CAST(count(*) OVER () AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'trip_records'
"""

DESCRIBE_COLUMNS_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM silver"
    for c in numeric_silver_columns()
)


def _pair_corr(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
    return (f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
            f"THEN corr({a}, {b}) END")


CORRELATION_MATRIX_SQL = f"{_W}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({_pair_corr(a, b)} AS DOUBLE) AS corr "
    f"FROM profiled"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)

LABEL_CORRELATION_RANK_SQL = f"""{_W},
scored AS (
{chr(10).join(
    ("UNION ALL " if i else "") +
    f"SELECT '{c}' AS column_name, CAST({_pair_corr(c, LABEL)} AS DOUBLE) AS corr FROM profiled"
    for i, c in enumerate([c for c in CORRELATION_COLUMNS if c != LABEL]))}
)
SELECT CAST(row_number() OVER (ORDER BY corr IS NULL, abs(corr) DESC, column_name) AS INTEGER)
         AS feature_rank, column_name, corr
FROM scored
"""

DISTINCT_CATEGORY_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM trip_records GROUP BY {c}"
    for c in DISTINCT_VALUE_COLUMNS
)

_OTHERS = [c for c in SILVER_NAMES if c not in (PICKUP, DROPOFF)]

SILVER_PREVIEW_SQL = f"""{_W}
SELECT CAST(row_number() OVER (ORDER BY {PICKUP}, {DROPOFF}, {', '.join(_OTHERS)}) AS INTEGER)
         AS preview_rank, *
FROM silver
ORDER BY preview_rank
LIMIT 20
"""
