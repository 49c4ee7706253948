"""Landed tables: one Parquet file or folder per table inside a tables folder."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

RECORD_COORDINATES = ["topic", "partition", "offset"]

# the landed record envelope of a topic dump
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField(
            "headers",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])),
        ),
    ]
)
FIXED_SCHEMAS = {"topic_records": TOPIC_RECORD_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a table by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Streaming read of a table by name.

    The file source watches the tables folder and picks only the files of
    this table, so new files landed there are read incrementally.  Topic
    records use the fixed envelope schema; other tables take the schema of
    their current files.  Streams never infer it.
    """
    schema = FIXED_SCHEMAS.get(name) or read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    path = table_path(tables_dir, name)
    local = Path(path.removeprefix("file:"))
    if "://" not in path and local.is_file():
        reader = reader.option("pathGlobFilter", local.name)
        path = str(local.parent)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def distinct_records(df: DataFrame, coordinates: list[str] | None = None) -> DataFrame:
    """One row per record: rows equal in topic, partition and offset are copies.

    Project the columns a query needs *before* calling this, so the shuffle
    carries only those.
    """
    return df.dropDuplicates(coordinates or RECORD_COORDINATES)


def topic_records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "topic_records")
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df
