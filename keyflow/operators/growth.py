"""How topics grow from day to day, from one small stored summary for each topic and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.codecs import byte_length
from keyflow.functions.timebuckets import day_of
from keyflow.sources.tables import RECORD_COORDINATES, distinct_records

SUMMARY = "topic string, day date, records long, bytes long, keys binary, run long"
# Sketches of 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def within_days(records: DataFrame, since: dt.date | None, until: dt.date | None) -> DataFrame:
    """Records from the UTC day ``since`` on and before the day ``until``; the scan skips files of other days."""
    def start(day: dt.date):
        return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86_400))

    if since is not None:
        records = records.where(F.col("timestamp") >= start(since))
    if until is not None:
        records = records.where(F.col("timestamp") < start(until))
    return records


def daily_summaries(records: DataFrame) -> DataFrame:
    """Records, bytes and a mergeable sketch of the distinct keys, for each topic and day of the records.

    Copies of a record count once, null lengths count 0, and null keys are no keys.
    """
    # Sketches skip empty binaries, so keys are hashed first; an empty key counts as well.
    slim = distinct_records(
        records.select(
            *RECORD_COORDINATES, day_of(F.col("timestamp")).alias("day"),
            F.when(F.col("key").isNotNull(), F.xxhash64("key")).alias("key"),
            (byte_length("key") + byte_length("value")).cast("long").alias("size"),
        )
    )
    return slim.groupBy("topic", "day").agg(
        F.count("*").alias("records"), F.sum("size").alias("bytes"), F.hll_sketch_agg("key", SKETCH_BITS).alias("keys")
    )


def read_summaries(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The newest stored summary of each topic and day; ``run`` numbers the runs that stored them."""
    if not paths:
        return spark.createDataFrame([], SUMMARY)
    newest = F.max_by(F.struct("records", "bytes", "keys", "run"), "run").alias("newest")
    return spark.read.schema(SUMMARY).parquet(*paths).groupBy("topic", "day").agg(newest).select("topic", "day", "newest.*")


def growth_by_day(summaries: DataFrame) -> DataFrame:
    """For each topic and day: records, bytes, distinct keys of the day, and distinct keys up to that day."""
    to_date = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.select(
        "topic", "day", "records", "bytes", F.hll_sketch_estimate("keys").alias("keys"),
        F.hll_sketch_estimate(F.hll_union_agg("keys").over(to_date)).alias("keys_to_date"),
    )
