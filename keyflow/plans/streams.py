"""Streaming jobs run over a tables folder as catch-up (available-now) runs.

Each function starts the job's streaming queries on the landed tables with
fresh checkpoints, waits for them to consume everything available, and
returns the table the job maintains.  Run again with the same ``work_dir``
and a job resumes from its checkpoints, reading only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.timebuckets import parse_interval_seconds
from keyflow.plans.access import Rules
from keyflow.session import run_folder
from keyflow.sources.tables import stream_table
from keyflow.streaming import console, folds
from keyflow.streaming import jobs as J

SOURCE_TOPIC = "source-topic"


def _source_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_records").where(F.col("topic") == SOURCE_TOPIC)


def upper_copy_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Copy source-topic to an upper-cased target topic; return the target's rows."""
    work = work_dir or run_folder(spark, "upper_copy_job")
    J.await_job(J.upper_copy(_source_stream(spark, tables_dir), f"{work}/target-topic", f"{work}/checkpoint"))
    return J.read_upper_copy(spark, f"{work}/target-topic")


def tag_reduce_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Tag, reduce per key and publish updates; return the keyed table after the run."""
    work = work_dir or run_folder(spark, "tag_reduce_job")
    J.run_tag_reduce(_source_stream(spark, tables_dir), work)
    return J.read_keyed_table(spark, f"{work}/target-topic")


def console_reduce_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Feed console lines into source-topic while it is tagged and reduced; return the table read back from target-topic."""
    work = work_dir or run_folder(spark, "console_reduce_job")
    lines = stream_table(spark, tables_dir, "console_lines").where(F.col("topic") == SOURCE_TOPIC)
    console.console_reduce(lines, work)
    return console.newest_values(console.read_topic(spark, f"{work}/topics", console.TARGET))


def stream_fold_job(spark: SparkSession, tables_dir: str, fold: folds.Fold = folds.value_changes, schema: str = folds.CHANGES,
                    work_dir: str | None = None) -> DataFrame:
    """Fold each source-topic key's records with ``fold``: by default its value, since when it holds, and its changes."""
    work = work_dir or run_folder(spark, "stream_fold_job")
    J.await_job(folds.fold_topic(_source_stream(spark, tables_dir), f"{work}/states", f"{work}/checkpoint", fold, schema))
    return folds.read_folds(spark, f"{work}/states", schema)


def compact_table_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep the compacted keyed tables of the changelog topics up to date."""
    work = work_dir or run_folder(spark, "compact_table_stream")
    source = stream_table(spark, tables_dir, "store_changelog")
    J.await_job(J.compact_into(source, f"{work}/tables", f"{work}/checkpoint"))
    return J.read_compacted(spark, f"{work}/tables")


def stream_enforce(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Route attempted writes to accepted and rejected outputs by ACL grants and super users."""
    work = work_dir or run_folder(spark, "stream_enforce")
    rules = Rules(spark, tables_dir)
    source = stream_table(spark, tables_dir, "access_requests")
    J.await_job(J.enforce_writes(source, rules.acl, rules.super_users, f"{work}/routes", f"{work}/checkpoint"))
    return J.read_routes(spark, f"{work}/routes")


def stream_log_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Parse broker authorizer log lines into the decisions table as they land."""
    work = work_dir or run_folder(spark, "stream_log_ingest")
    source = stream_table(spark, tables_dir, "authorizer_log")
    J.await_job(J.ingest_log(source, f"{work}/decisions", f"{work}/checkpoint"))
    return J.read_ingested_log(spark, f"{work}/decisions")


def produce_rate_windows(spark: SparkSession, tables_dir: str, interval: str | float = "1 hour",
                         delay: str = J.DEFAULT_DELAY, work_dir: str | None = None) -> DataFrame:
    """Records and bytes per producer client, topic and partition in tumbling windows.

    Returns the windows that are closed: those that ended ``delay`` before the
    newest record.  Later runs with the same ``work_dir`` add the others.
    """
    work = work_dir or run_folder(spark, "produce_rate_windows")
    records = stream_table(spark, tables_dir, "topic_records")
    return produce_rates(records, work, interval, delay)


def produce_rates(records: DataFrame, work_dir: str, interval: str | float = "1 hour", delay: str = J.DEFAULT_DELAY) -> DataFrame:
    """``produce_rate_windows`` over a stream of records."""
    seconds = parse_interval_seconds(interval)
    J.await_job(J.produce_rate_windows(records, f"{work_dir}/windows", f"{work_dir}/checkpoint", seconds, delay))
    return records.sparkSession.read.schema(J.RATE_SCHEMA).parquet(f"{work_dir}/windows")


def stream_denial_alerts(spark: SparkSession, tables_dir: str, threshold: int = 5, window: str = "1 hour",
                         delay: str = J.DEFAULT_DELAY, work_dir: str | None = None) -> DataFrame:
    """Alerts for principals whose denied requests in an hour reach the threshold.

    Returns the alerts of closed windows, as ``produce_rate_windows`` does.
    """
    work = work_dir or run_folder(spark, "stream_denial_alerts")
    return denial_alerts(decided_requests(spark, tables_dir, work), work, threshold, window, delay)


def decided_requests(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """Decide the requests that are new, and return the stream of all decisions."""
    rules = Rules(spark, tables_dir)
    requests = stream_table(spark, tables_dir, "access_requests")
    decisions = f"{work_dir}/decisions"
    J.await_job(J.decide_stream(requests, rules.all_grants, rules.super_users, decisions, f"{work_dir}/checkpoints/decide"))
    return spark.readStream.schema(J.DECISION_SCHEMA).parquet(decisions)


def denial_alerts(decisions: DataFrame, work_dir: str, threshold: int = 5, window: str = "1 hour",
                  delay: str = J.DEFAULT_DELAY) -> DataFrame:
    """``stream_denial_alerts`` over a stream of decisions."""
    seconds = parse_interval_seconds(window)
    J.await_job(J.denial_alerts(decisions, f"{work_dir}/alerts", f"{work_dir}/checkpoints/alerts", threshold, seconds, delay))
    return decisions.sparkSession.read.schema(J.ALERT_SCHEMA).parquet(f"{work_dir}/alerts")
