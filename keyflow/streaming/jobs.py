"""Structured Streaming jobs with checkpoints.

Every job takes its input stream, an output folder and a checkpoint folder.
Run it with ``trigger(availableNow=True)`` for an incremental catch-up, or
with a processing-time trigger to keep it running; after a stop, a restart
with the same checkpoint reads only new input.  Errors are not swallowed:
``await_job`` re-raises a failed query's exception.

Sinks are written per micro-batch into ``batch=<id>`` folders (or with
Spark's exactly-once file sink).  A folder appears there only when it is whole,
so a batch replayed after a crash finds either all of its rows or none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.functions.codecs import byte_length, upper_text, utf8_text
from keyflow.functions.timebuckets import interval_text
from keyflow.operators import access as A
from keyflow.operators import keyed as K
from keyflow.operators import logs as L
from keyflow.operators.monitoring import client_id
from keyflow.operators.sequence import gapless_sequence
from keyflow.sources.tables import RECORD_COORDINATES
from keyflow.sources.topics import assign_partitions
from keyflow.sources.versioned import exists, folder_sizes, make_folder, move, remove

DEFAULT_DELAY = "1 day"
# Trigger of a query that reads what another one writes.
FOLLOW = {"processingTime": "0 seconds"}

DECISION_SCHEMA = (
    "request_id long, timestamp timestamp, scope string, principal string, host string, "
    "resource_type string, resource_name string, operation string, reason string, allowed boolean"
)
RATE_SCHEMA = (
    "window_start timestamp, window_end timestamp, client string, topic string, partition int, records long, bytes long"
)
ALERT_SCHEMA = (
    "principal string, window_start timestamp, window_end timestamp, denied long, resources long, "
    "first_at timestamp, last_at timestamp"
)


def await_job(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now run to finish; raise if the query failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_together(feeding: StreamingQuery, following: StreamingQuery) -> None:
    """Run two queries at once, of which the second reads what the first writes.

    When the first ends, the second catches up and stops.  If either fails, the
    other is stopped and the error is raised.
    """
    try:
        while feeding.isActive and following.isActive:
            feeding.awaitTermination(1)
        for query in (feeding, following):
            if query.exception() is not None:
                raise query.exception()
        following.processAllAvailable()
    finally:
        feeding.stop()
        following.stop()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so it need not fit into memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def triggered(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's output unless an earlier attempt already published it.

    Each attempt writes to a folder of its own, whose name readers skip, and
    then moves it into place in one step.  An attempt that dies leaves nothing
    that a reader or a replay could see.  A published batch still runs through
    the no-op sink, so stateful operators upstream commit their state for it.
    """
    spark = df.sparkSession
    if exists(spark, f"{path}/_SUCCESS"):
        df.write.format("noop").mode("overwrite").save()
        return
    root, name = path.rsplit("/", 1)
    attempt = f"{root}/_attempts/{name}-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    move(spark, attempt, path)


def published(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Rows of all published batches; none if there are no files yet."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root)


# ---------------------------------------------------------------------------
# Upper-case copy


def upper_copy(source: DataFrame, target: str, checkpoint: str, partitions: int = 12,
               trigger: dict | None = None) -> StreamingQuery:
    """Copy a record stream with values upper-cased and keys kept.

    Each micro-batch is written once under its batch id, with equal keys in
    one target partition.  Copies of a record (equal coordinates) are
    written once: within the batch they collapse, and a copy landed again
    later is dropped by an anti-join against the target, which reads only
    files within the batch's offset range.
    """
    spark = source.sparkSession

    def copy(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(RECORD_COORDINATES).select(
            "key",
            F.encode(upper_text(utf8_text("value")), "UTF-8").alias("value"),
            F.col("partition").alias("source_partition"),
            F.col("offset").alias("source_offset"),
            "timestamp",
        )
        if exists(spark, target):
            lo, hi = rows.agg(F.min("source_offset"), F.max("source_offset")).first()
            if lo is not None:
                seen = published(spark, target, COPY_SCHEMA).where(
                    (F.col("batch") != batch_id) & F.col("source_offset").between(lo, hi)
                ).select("source_partition", "source_offset")
                rows = rows.join(seen, ["source_partition", "source_offset"], "left_anti")
        placed = assign_partitions(rows, partitions).sortWithinPartitions("source_offset")
        write_once(placed, batch_path(target, batch_id), ["partition"])

    writer = source.writeStream.foreachBatch(copy).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


COPY_SCHEMA = (
    "key binary, value binary, source_partition int, source_offset long, timestamp timestamp, batch long, partition int"
)


def read_upper_copy(spark: SparkSession, target: str) -> DataFrame:
    t = published(spark, target, COPY_SCHEMA)
    return t.select(
        utf8_text("key").alias("key"), utf8_text("value").alias("value"), "source_partition", "source_offset", "timestamp"
    )


# ---------------------------------------------------------------------------
# Tag and reduce


def _ledger_last_tag(spark: SparkSession, ledger: str, batch_id: int, first: int) -> int:
    rows = published(spark, ledger, "batch long, last_tag long").where(F.col("batch") < batch_id).agg(F.max("last_tag")).first()
    return first - 1 if rows[0] is None else int(rows[0])


def tag_batches(source: DataFrame, state_dir: str, checkpoint: str, first: int = K.FIRST_TAG,
                trigger: dict | None = None) -> StreamingQuery:
    """Tag each micro-batch from one counter continued across batches and restarts.

    The batch's records get tags after the last tag of earlier batches, in
    (offset, partition) order.  Tagged rows and the batch's last tag are
    written under the batch id; a batch id already in the ledger is skipped,
    so a replay changes nothing.  Copies of a record tagged by an earlier
    batch are dropped by an anti-join that reads only tagged files within
    the batch's offset range.  Tags equal a single run's as long as
    micro-batches arrive in offset order.
    """
    spark = source.sparkSession
    tagged_root = f"{state_dir}/tagged"
    ledger = f"{state_dir}/ledger"

    def tag(batch: DataFrame, batch_id: int) -> None:
        if exists(spark, f"{batch_path(ledger, batch_id)}/_SUCCESS"):
            return
        start = _ledger_last_tag(spark, ledger, batch_id, first) + 1
        slim = batch.select("partition", "offset", F.col("key").alias("key_bytes"), "value").dropDuplicates(
            ["partition", "offset"]
        )
        if exists(spark, tagged_root):
            lo, hi = slim.agg(F.min("offset"), F.max("offset")).first()
            if lo is not None:
                seen = spark.read.schema(TAGGED_SCHEMA).parquet(tagged_root).where(
                    (F.col("batch") != batch_id) & F.col("offset").between(lo, hi)
                ).select("partition", "offset")
                slim = slim.join(seen, ["partition", "offset"], "left_anti")
        numbered = gapless_sequence(slim, ["offset", "partition"], first=start)
        payload = K.text_or_null_word(utf8_text("value"))
        rows = numbered.select("partition", "offset", "key_bytes", payload.alias("payload"), "seq")
        out = batch_path(tagged_root, batch_id)
        write_once(rows.sortWithinPartitions("offset"), out)
        last = spark.read.schema(TAGGED_SCHEMA).parquet(out).agg(F.max("seq")).first()[0]
        write_once(
            spark.createDataFrame([(int(last) if last is not None else start - 1,)], "last_tag long"),
            batch_path(ledger, batch_id),
        )

    writer = source.writeStream.foreachBatch(tag).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


TAGGED_SCHEMA = "partition int, offset long, key_bytes binary, payload string, seq long, batch long"


def reduce_tagged(spark: SparkSession, state_dir: str, target: str, checkpoint: str,
                  trigger: dict | None = None, query_name: str = "foo") -> StreamingQuery:
    """Reduce the tagged stream per key and publish each changed key's value.

    The keyed table (first payload, count, tag sum per key) is the state of a
    streaming aggregation, checkpointed with the query.  In update mode each
    micro-batch emits the keys it changed; they are written to the target
    under the batch id.  No watermark: an old record is folded in whenever
    it arrives, and state never expires.
    """
    tagged = spark.readStream.schema(TAGGED_SCHEMA).parquet(f"{state_dir}/tagged").drop("batch")
    table = K.drop_null_keys(tagged).groupBy("key_bytes").agg(
        F.min_by("payload", "seq").alias("payload"),
        F.count(F.lit(1)).alias("n"),
        F.sum("seq").cast("long").alias("total"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select(
            F.col("key_bytes").alias("key"),
            F.encode(K.render_value(F.col("payload"), F.col("n"), F.col("total")), "UTF-8").alias("value"),
            "payload", "n", "total", F.lit(batch_id).alias("update_batch"),
        )
        write_once(updates, batch_path(target, batch_id))

    writer = (
        table.writeStream.queryName(query_name).outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return triggered(writer, trigger).start()


def read_keyed_table(spark: SparkSession, target: str) -> DataFrame:
    """The keyed table from its published updates: each key's latest update."""
    updates = published(spark, target, "key binary, payload string, n long, total long")
    latest = updates.groupBy("key").agg(F.max_by(F.struct("payload", "n", "total"), F.col("n")).alias("u"))
    return latest.select(
        utf8_text("key").alias("key"),
        K.render_value(F.col("u.payload"), F.col("u.n"), F.col("u.total")).alias("value"),
        F.col("u.payload").alias("payload"), F.col("u.n").alias("n"), F.col("u.total").alias("total"),
    )


def run_tag_reduce(source: DataFrame, work_dir: str, trigger: dict | None = None) -> None:
    """Tag and reduce at the same time; state, ledger and checkpoints live in ``work_dir``.

    By default this catches up with the source and ends; with a processing-time
    trigger it goes on until the tagging query is stopped.
    """
    spark = source.sparkSession
    make_folder(spark, f"{work_dir}/state/tagged")
    with state_on_disk(spark):
        reduce = reduce_tagged(spark, f"{work_dir}/state", f"{work_dir}/target-topic", f"{work_dir}/checkpoints/reduce", trigger=FOLLOW)
    run_together(tag_batches(source, f"{work_dir}/state", f"{work_dir}/checkpoints/tag", trigger=trigger), reduce)


# ---------------------------------------------------------------------------
# Compacted keyed tables


CHANGE_SCHEMA = "topic string, key binary, value binary, offset long, partition int, batch long"


def compact_into(source: DataFrame, table: str, checkpoint: str, share: float = 0.25,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep compacted keyed tables up to date with their changelog.

    A micro-batch appends its newest record of each (topic, key) under
    ``changes``, so a small batch costs a small write.  Once the changes weigh
    more than ``share`` of the merged table, both are merged into a new one
    under ``merged``; readers combine the newest merged table with later changes.
    Records with the highest (offset, partition) win, tombstones included, so
    an older record that comes later never returns.

    What two merges have replaced is removed, if this run wrote it.  What
    earlier runs wrote stays.
    """
    spark = source.sparkSession
    written: list[tuple[int, str]] = []

    def store(rows: DataFrame, part: str, batch_id: int) -> None:
        path = batch_path(f"{table}/{part}", batch_id)
        if not exists(spark, path):
            written.append((batch_id, path))
        write_once(rows, path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store(newest_changes(batch), "changes", batch_id)
        merged = batch_sizes(spark, f"{table}/merged")
        last = max(merged, default=-1)
        later = [size for of, size in batch_sizes(spark, f"{table}/changes").items() if of > last]
        if len(later) < 2 or sum(later) <= share * merged.get(last, 0):
            return
        store(newest_changes(compacted_layers(spark, table)), "merged", batch_id)
        for replaced in [w for w in written if w[0] < last]:
            remove(spark, replaced[1])
            written.remove(replaced)

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def newest_changes(rows: DataFrame) -> DataFrame:
    """The record of each (topic, key) with the highest offset, then partition."""
    newest = F.max_by(F.struct("value", "offset", "partition"), F.struct("offset", "partition")).alias("newest")
    return rows.groupBy("topic", "key").agg(newest).select("topic", "key", "newest.*")


def batch_sizes(spark: SparkSession, root: str) -> dict[int, int]:
    """Bytes of each published batch."""
    return {int(name.removeprefix("batch=")): size for name, size in folder_sizes(spark, root).items() if name.startswith("batch=")}


def compacted_layers(spark: SparkSession, table: str) -> DataFrame:
    """The newest merged table and the changes after it."""
    last = max(batch_sizes(spark, f"{table}/merged"), default=-1)
    merged = published(spark, f"{table}/merged", CHANGE_SCHEMA).where(F.col("batch") == last)
    return merged.unionByName(published(spark, f"{table}/changes", CHANGE_SCHEMA).where(F.col("batch") > last))


def read_compacted(spark: SparkSession, table: str) -> DataFrame:
    """The live keys of the compacted tables with their values as text."""
    newest = newest_changes(compacted_layers(spark, table)).where(F.col("value").isNotNull())
    return newest.select("topic", "key", utf8_text("value").alias("value"))


# ---------------------------------------------------------------------------
# Access streams


def enforce_writes(requests: DataFrame, grants: Callable[[], DataFrame], super_users: Callable[[], DataFrame],
                   out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Route attempted writes to ``accepted`` and ``rejected`` outputs.

    The rule tables are static; each micro-batch is decided with the batch
    decision operator (a broadcast existence join when the rules are small).
    """
    writes = requests.where(F.col("operation") == "Write")

    def route(batch: DataFrame, batch_id: int) -> None:
        decided = A.decide(batch, grants(), super_users()).select(
            "request_id", "principal", "resource_name",
            F.when(F.col("allowed"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("route"),
        )
        staged = batch_path(f"{out_dir}/_staged", batch_id)
        write_once(decided, staged)
        done = batch.sparkSession.read.parquet(staged)
        for name in ("accepted", "rejected"):
            write_once(done.where(F.col("route") == name), batch_path(f"{out_dir}/{name}", batch_id))

    writer = writes.writeStream.foreachBatch(route).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def read_routes(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "request_id long, principal string, resource_name string, route string"
    accepted, rejected = (published(spark, f"{out_dir}/{n}", schema) for n in ("accepted", "rejected"))
    return accepted.unionByName(rejected)


def _day(ts) -> F.Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def ingest_log(lines: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append parsed authorizer decisions, keeping the first copy of resent lines.

    A resent line repeats its text and so its time.  Each batch keeps the
    lowest line_id per (broker, line) and drops lines that the table has with
    a lower one, reading only the day partitions the batch's times fall in.
    If a lower line_id lands later it is added; readers take the lowest.
    """
    spark = lines.sparkSession

    def ingest(batch: DataFrame, batch_id: int) -> None:
        rows = L.parse_decisions(L.first_copies(batch)).where("is_decision").withColumn("day", _day(F.col("at")))
        staged = batch_path(f"{table}/_staged", batch_id)
        write_once(rows.drop("is_decision"), staged)
        fresh = spark.read.parquet(staged)
        if exists(spark, f"{table}/rows"):
            days = [r[0] for r in fresh.select("day").distinct().collect()]
            seen = published(spark, f"{table}/rows", LOG_SCHEMA).where(
                (F.col("batch") != batch_id) & F.col("day").isin(days)
            ).groupBy("broker", "line").agg(F.min("line_id").alias("seen_id"))
            fresh = fresh.join(seen, ["broker", "line"], "left").where("seen_id is null or line_id < seen_id").drop("seen_id")
        write_once(fresh, f"{table}/rows/batch={batch_id}", ["day"])

    writer = lines.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


LOG_FIELDS = [
    "line_id", "at", "level", "principal", "decision", "operation", "host",
    "resource_type", "pattern_type", "resource_name", "broker", "file",
]
LOG_SCHEMA = (
    "line_id long, broker string, file string, line string, level string, principal string, decision string, "
    "operation string, host string, resource_type string, pattern_type string, resource_name string, at timestamp, "
    "batch long, day date"
)


def read_ingested_log(spark: SparkSession, table: str) -> DataFrame:
    rows = published(spark, f"{table}/rows", LOG_SCHEMA)
    first = rows.groupBy("broker", "line").agg(F.min_by(F.struct(*LOG_FIELDS), "line_id").alias("first"))
    return first.select("first.*")


# ---------------------------------------------------------------------------
# Windowed counts with a watermark


def produce_rate_windows(records: DataFrame, target: str, checkpoint: str, interval_seconds: float,
                         delay: str = DEFAULT_DELAY, trigger: dict | None = None) -> StreamingQuery:
    """Records and bytes per (window, client, topic, partition), appended once each window closes."""
    distinct = records.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(RECORD_COORDINATES)
    agg = distinct.groupBy(
        F.window("timestamp", interval_text(interval_seconds)).alias("w"), client_id().alias("client"), "topic", "partition"
    ).agg(F.count(F.lit(1)).alias("records"), F.sum(byte_length("key") + byte_length("value")).cast("long").alias("bytes"))
    out = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "client", "topic", "partition", "records", "bytes",
    )
    writer = out.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    return triggered(writer, trigger).start()


def decide_stream(requests: DataFrame, grants: Callable[[], DataFrame], super_users: Callable[[], DataFrame],
                  out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decide each micro-batch of requests and append the decisions under the batch id."""

    def decide(batch: DataFrame, batch_id: int) -> None:
        write_once(A.decide(batch, grants(), super_users()), batch_path(out_dir, batch_id))

    writer = requests.writeStream.foreachBatch(decide).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def denial_alerts(decisions: DataFrame, target: str, checkpoint: str, threshold: int = 5,
                  window_seconds: float = 3600, delay: str = DEFAULT_DELAY,
                  trigger: dict | None = None) -> StreamingQuery:
    """Alerts per (principal, hour) with at least ``threshold`` denied requests.

    The distinct resources of a window are kept as a set in state, bounded
    by what one principal touches in one window; the watermark drops the
    state once the window closes.
    """
    stream = decisions.withWatermark("timestamp", delay)
    # One condition that reads the event time: the optimizer pushes filters on
    # other columns below the watermark, and then only denials would move it.
    is_denial = F.when(F.col("timestamp").isNotNull(), F.col("principal").isNotNull() & ~F.col("allowed"))
    denied = stream.where(F.coalesce(is_denial, F.lit(False)))
    agg = denied.groupBy("principal", F.window("timestamp", interval_text(window_seconds)).alias("w")).agg(
        F.count(F.lit(1)).alias("denied"),
        F.size(F.collect_set(F.struct("resource_type", "resource_name"))).cast("long").alias("resources"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    out = agg.where(F.col("denied") >= threshold).select(
        "principal", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "denied", "resources", "first_at", "last_at",
    )
    writer = out.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint).outputMode("append")
    return triggered(writer, trigger).start()
