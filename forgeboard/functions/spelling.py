"""Strict parsing of the integer, boolean and timestamp string formats used in the exports.

Spark's casts are too lenient for validation (they trim whitespace and accept ``yes`` as true) and
drop the UTC offset when casting to TIMESTAMP_NTZ, so each cast is guarded by a strict regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_BOOLEAN_PATTERN = r"(?i)^(true|false)\z"
_INTEGER_PATTERN = r"^-?\d+(\.0)?\z"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d[T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def parse(column: str, sql_type: str) -> Column:
    """Parse a string column as ``sql_type``, returning null for invalid values.

    Integers may end in ``.0``, booleans are case-insensitive, and timestamps are converted to UTC.
    """
    if sql_type == "string":
        return expr(column)
    if sql_type in ("int", "bigint"):
        integer_part = f"try_cast(substring_index({column}, '.', 1) AS {sql_type})"
        return expr(
            f"CASE WHEN {column} RLIKE r'{_INTEGER_PATTERN}' THEN {integer_part} END"
        )
    if sql_type == "boolean":
        return expr(
            f"CASE WHEN {column} RLIKE r'{_BOOLEAN_PATTERN}' THEN boolean({column}) END"
        )
    if sql_type == "timestamp_ntz":
        local_ts = f"try_cast(left({column}, 19) AS timestamp_ntz)"
        offset = f"CAST(substr({column}, 20) AS INTERVAL HOUR TO MINUTE)"
        utc_ts = f"if(octet_length({column}) > 20, {local_ts} - {offset}, {local_ts})"
        return expr(
            f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {utc_ts} END"
        )
    raise ValueError(f"no spelling is defined for type {sql_type!r}")
