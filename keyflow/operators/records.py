"""Per-record operators: codecs, value mapping, validation, console lines, replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.codecs import byte_length, long_from_be_bytes, text_or_null_word, upper_text, utf8_text, utf8_valid
from keyflow.sources.tables import RECORD_COORDINATES, distinct_records

DEFAULT_MAX_BYTES = 1_048_576


def decode_records(records: DataFrame) -> DataFrame:
    """Keys and values of every distinct record as text, with UTF-8 validity flags."""
    slim = distinct_records(records.select(*RECORD_COORDINATES, "key", "value"))
    return slim.select(
        *RECORD_COORDINATES,
        utf8_text("key").alias("key_text"),
        utf8_text("value").alias("value_text"),
        utf8_valid("key").alias("key_valid"),
        utf8_valid("value").alias("value_valid"),
    )


def decode_long_keys(records: DataFrame) -> DataFrame:
    """Keys of broker-timestamped producer topics read as 8-byte big-endian longs."""
    slim = distinct_records(
        records.where((F.col("timestamp_type") == 1) & F.col("key").isNotNull()).select(*RECORD_COORDINATES, "key")
    )
    key_long = long_from_be_bytes("key")
    return slim.select(
        *RECORD_COORDINATES,
        "key",
        key_long.alias("key_long"),
        F.when(F.octet_length("key") == 8, F.lit("ok")).otherwise(F.lit("bad_length")).alias("status"),
    )


def map_values_upper(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Upper-case the value by full Unicode case mapping (``ß`` -> ``SS``); nulls pass through."""
    return df.withColumn(value_col, upper_text(F.col(value_col)))


def map_values(df: DataFrame, fn: Callable[[Column], Column], value_col: str = "value") -> DataFrame:
    """Apply the caller's column function to the value, keeping every other column.

    ``fn`` maps a Column to a Column, so it can be a built-in expression
    (which stays in generated code) or a ``pandas_udf`` (Arrow batches).
    """
    return df.withColumn(value_col, fn(F.col(value_col)))


def validate_records(records: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """Every landed row with a quarantine ``reason``, or null when it is clean.

    Of rows equal in (topic, partition, offset) one keeps its own reason and
    the others are ``duplicate_row``.  Copies of a record are few, so the
    window over its coordinates stays small.
    """
    copy_rank = F.row_number().over(Window.partitionBy(*RECORD_COORDINATES).orderBy(F.lit(1)))
    size = byte_length("key") + byte_length("value")
    valid = F.coalesce(utf8_valid("key"), F.lit(True)) & F.coalesce(utf8_valid("value"), F.lit(True))
    reason = (
        F.when(F.col("_copy") > 1, F.lit("duplicate_row"))
        .when(F.col("key").isNull(), F.lit("null_key"))
        .when(~valid, F.lit("invalid_utf8"))
        .when(size > F.lit(max_bytes), F.lit("oversized"))
    )
    return records.withColumn("_copy", copy_rank).withColumn("reason", reason).drop("_copy")


def replay_lines(records: DataFrame, print_key: bool = False) -> DataFrame:
    """A topic as console text: the value, or key, tab, value; null prints as ``null``."""
    slim = distinct_records(records.select(*RECORD_COORDINATES, "key", "value"))
    value = text_or_null_word(utf8_text("value"))
    line = F.concat(text_or_null_word(utf8_text("key")), F.lit("\t"), value) if print_key else value
    return slim.select("partition", "offset", line.alias("line"))


def split_console_lines(lines: DataFrame, separator: str = ":") -> DataFrame:
    """``key<sep>value`` lines split at the first separator; ``key`` is null when there is none; lines may lack a time."""
    pos = F.instr(F.col("line"), separator)
    has = pos > 0
    key = F.when(has, F.substring(F.col("line"), F.lit(1), pos - 1))
    value = F.when(has, F.expr(f"substring(line, instr(line, '{_sql_quote(separator)}') + {len(separator)})"))
    kept = [c for c in ("line_id", "topic", "entered_at") if c in lines.columns]
    return lines.select(*kept, key.alias("key"), value.alias("value"), has.alias("_parsed"))


def _sql_quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
