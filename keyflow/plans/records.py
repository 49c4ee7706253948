"""Queries over landed topic records: codecs, validation, monitoring and export."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.timebuckets import parse_interval_seconds
from keyflow.operators import consumption as C
from keyflow.operators import growth
from keyflow.operators import monitoring as M
from keyflow.operators import records as R
from keyflow.session import run_folder
from keyflow.sources.tables import RECORD_COORDINATES, distinct_records, read_table, topic_records
from keyflow.sources.topics import ENVELOPE, repartitioned, topic_sink
from keyflow.sources.versioned import complete_versions, publish


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def string_codec(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_records(_records(spark, tables_dir))


def long_key_codec(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_long_keys(_records(spark, tables_dir))


def record_validation(spark: SparkSession, tables_dir: str, max_bytes: int = R.DEFAULT_MAX_BYTES,
                      out_dir: str | None = None) -> DataFrame:
    """Split every landed row into a validated table and a quarantine with one reason each."""
    checked = R.validate_records(_records(spark, tables_dir), max_bytes)
    out = out_dir or run_folder(spark, "record_validation")
    path = publish(checked, f"{out}/checked")
    done = spark.read.parquet(path)
    publish(done.where(F.col("reason").isNull()).drop("reason"), f"{out}/validated")
    publish(done.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    return done.select("topic", "partition", "offset", "reason")


def topic_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.topic_metrics(_records(spark, tables_dir))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.duplicate_records(_records(spark, tables_dir))


def late_records(spark: SparkSession, tables_dir: str, threshold: str | float = "5 minutes") -> DataFrame:
    return M.late_records(_records(spark, tables_dir), parse_interval_seconds(threshold))


def key_skew_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return M.key_skew(_records(spark, tables_dir), k)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_distinct_keys(_records(spark, tables_dir))


def heavy_keys_approx(spark: SparkSession, tables_dir: str, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    return M.heavy_keys(_records(spark, tables_dir), phi, epsilon)


def value_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.value_size_quantiles(_records(spark, tables_dir))


def topic_replay_job(spark: SparkSession, tables_dir: str, topic: str = "source-topic", print_key: bool = False,
                     out_dir: str | None = None) -> DataFrame:
    """Export a topic from the beginning as text files ordered by partition, then offset.

    Range partitioning on (partition, offset) keeps the files balanced even
    when one partition is hot, and file order follows record order.
    """
    lines = R.replay_lines(topic_records(spark, tables_dir, topic), print_key)
    out = out_dir or run_folder(spark, "topic_replay_job")
    ordered = lines.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    ordered.select("line").write.mode("errorifexists").text(f"{out}/text")
    return lines


def console_ingest_job(spark: SparkSession, tables_dir: str, separator: str = ":", partitions: int = 12,
                       out_dir: str | None = None) -> DataFrame:
    """Parse typed ``key:value`` lines, quarantine those without a separator, append the records."""
    lines = read_table(spark, tables_dir, "console_lines")
    parsed = R.split_console_lines(lines, separator)
    out = out_dir or run_folder(spark, "console_ingest_job")
    staged = publish(parsed, f"{out}/parsed")
    done = spark.read.parquet(staged)
    publish(done.where(~F.col("_parsed")).select("line_id", F.lit("no_separator").alias("reason")), f"{out}/quarantine")
    records = done.where("_parsed").select(
        "topic", F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.col("entered_at").alias("timestamp"), "line_id",
    )
    topic_sink(records, f"{out}/topics", partitions, order="line_id")
    return done.where("_parsed").select("line_id", "topic", "key", "value")


def map_values_udf(spark: SparkSession, tables_dir: str, fn: Callable[[Column], Column] | None = None) -> DataFrame:
    """Apply a caller's function to every record value, keeping keys and coordinates.

    The default function is a vectorised pandas UDF that folds each value
    to NFKC-normalised, case-folded text, a common key for comparing
    free-text payloads.
    """
    from keyflow.functions.codecs import utf8_text

    slim = distinct_records(_records(spark, tables_dir).select(*RECORD_COORDINATES, "key", "value"))
    decoded = slim.select(*RECORD_COORDINATES, "key", utf8_text("value").alias("value"))
    return R.map_values(decoded, fn or normalized_text)


def normalized_text(c: Column) -> Column:
    from keyflow.functions.udfs import normalized_text as udf

    return udf(c)


def produce_rate_batch(spark: SparkSession, tables_dir: str, interval: str | float = "1 hour") -> DataFrame:
    """The windowed produce rates computed in batch over the whole table."""
    return M.produce_rate(_records(spark, tables_dir), parse_interval_seconds(interval))



def topic_repartition_job(spark: SparkSession, tables_dir: str, partitions: int = 3, out_dir: str | None = None) -> DataFrame:
    """Rewrite all topics with another number of partitions; return where each record went.

    The new topics stand in ``out_dir/topics`` as record envelopes, with the old
    coordinates beside them.  All topics share the folders of the partitions:
    with folders of their own, thousands of small topics would be as many tiny files.
    """
    path = f"{out_dir or run_folder(spark, 'topic_repartition_job')}/topics"
    old = [F.col(c).alias(f"old_{c}") for c in ("partition", "offset")]
    new = [F.col(f"new_{c}").alias(c) for c in ("partition", "offset")]
    kept = [c for c in ENVELOPE.fieldNames() if c not in ("partition", "offset")]
    moved = repartitioned(_records(spark, tables_dir), partitions).select(*kept, *old, *new)
    moved.sortWithinPartitions("partition", "topic", "offset").write.partitionBy("partition").parquet(path)
    written = spark.read.schema(moved.schema).parquet(path)
    return written.select(
        "topic", F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"), "key", "timestamp",
    )


def consume_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long records waited until each consumer group had read them, by topic and hour."""
    return C.consume_delays(_records(spark, tables_dir), read_table(spark, tables_dir, "group_reads"))


def consumer_lag_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each consumer group lies behind the newest record of each partition it reads."""
    return C.consumer_lag(_records(spark, tables_dir), read_table(spark, tables_dir, "group_reads"))


def topic_growth_job(spark: SparkSession, tables_dir: str, since: dt.date | None = None, until: dt.date | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Summarise new days of all topics, store the summaries, and return how the topics have grown.

    ``since`` and ``until`` (exclusive) bound the days to summarise.  Without
    ``since``, these are the days after the last one stored, so a daily run
    reads only its own records; leave out a day still in progress with
    ``until``.  Pass an earlier ``since`` to count records that came late: the
    newest summary of a day replaces the older ones.
    """
    store = f"{out_dir or run_folder(spark, 'topic_growth_job')}/summaries"
    stored = growth.read_summaries(spark, complete_versions(spark, store))
    last = stored.agg(F.max("day").alias("day"), F.max("run").alias("run")).first()
    if since is None and last.day is not None:
        since = last.day + dt.timedelta(days=1)
    summaries = growth.daily_summaries(growth.within_days(_records(spark, tables_dir), since, until))
    publish(summaries.withColumn("run", F.lit((last.run or 0) + 1).cast("long")), store)
    return growth.growth_by_day(growth.read_summaries(spark, complete_versions(spark, store)))
