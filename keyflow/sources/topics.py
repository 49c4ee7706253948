"""Topics as Parquet folders (or Kafka, where its connector is installed).

A file topic is a folder of the record envelope partitioned by ``partition``.
Equal keys go to one partition, as a keyed producer would place them.  The
Kafka backend passes ``kafka.*`` client options (SASL and the like) through
unchanged; it needs Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.sequence import gapless_sequence
from keyflow.sources.tables import TOPIC_RECORD_SCHEMA
from keyflow.sources.versioned import exists

ENVELOPE = TOPIC_RECORD_SCHEMA
PRODUCER_TIME, APPEND_TIME = 0, 1


def topic_scan(spark: SparkSession, topic: str, path: str | None = None, streaming: bool = False,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic from the earliest position.

    With ``path`` the topic is a Parquet folder with the envelope schema
    (never inferred); without it the Kafka source subscribes to ``topic``.
    """
    options = options or {}
    if path is not None:
        reader = spark.readStream if streaming else spark.read
        return reader.schema(ENVELOPE).options(**options).parquet(path).where(F.col("topic") == topic)
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("kafka").option("subscribe", topic).option("startingOffsets", "earliest")
        .options(**options).load()
    )


def assign_partitions(df: DataFrame, partitions: int, key_col: str = "key") -> DataFrame:
    """Place records by key hash, so equal keys share a partition; keyless records spread by hash of the value."""
    h = F.xxhash64(F.coalesce(F.col(key_col).cast("binary"), F.col("value").cast("binary")))
    return df.withColumn("partition", F.pmod(h, F.lit(partitions)).cast("int"))


def as_records(df: DataFrame) -> DataFrame:
    """Rows with the columns of the record envelope that they lack: appended now, without headers."""
    defaults = {
        "key": F.lit(None), "timestamp": F.current_timestamp(), "headers": F.lit(None),
        "timestamp_type": F.lit(PRODUCER_TIME if "timestamp" in df.columns else APPEND_TIME),
    }
    types = {f.name: f.dataType for f in ENVELOPE}
    return df.withColumns({c: v.cast(types[c]) for c, v in defaults.items() if c not in df.columns})


def with_offsets(records: DataFrame, path: str, order: str) -> DataFrame:
    """Give records the offsets that follow those of their topic's file in ``path``.

    All partitions of a topic share one counter, so offsets rise within a
    partition, in the order of the numeric column ``order``, and have gaps.
    """
    numbered = gapless_sequence(records, [order], "offset", first=0, groups=["topic"])
    if not exists(records.sparkSession, path):
        return numbered
    held = records.sparkSession.read.schema(ENVELOPE).parquet(path).groupBy(F.col("topic").alias("held_topic"))
    ends = held.agg((F.max("offset") + 1).alias("next"))
    return numbered.join(ends, F.col("topic") == F.col("held_topic"), "left").withColumn(
        "offset", F.col("offset") + F.coalesce("next", F.lit(0))
    ).drop("held_topic", "next")


def topic_sink(df: DataFrame, path: str | None, partitions: int, mode: str = "append", topic: str | None = None,
               options: dict[str, str] | None = None, order: str | None = None) -> None:
    """Append records (``topic, key, value`` and any other columns of the envelope) to a topic.

    With ``path`` the topic is a Parquet folder partitioned by topic and a
    key-hash partition.  Rows without an ``offset`` need ``order``, a numeric
    column that says in which order they enter; one writer at a time appends
    to a topic then.  Without ``path`` the rows go to Kafka, which places equal
    keys in one partition and gives offsets; ``kafka.*`` options pass through.
    """
    if path is None:
        writer = df.select("key", "value", *([] if topic else ["topic"])).write.format("kafka").options(**(options or {}))
        if topic:
            writer = writer.option("topic", topic)
        writer.save()
        return
    records = as_records(df)
    if "offset" not in df.columns:
        if order is None:
            raise ValueError("records without offsets need an order")
        records = with_offsets(records, path, order)
    placed = assign_partitions(records, partitions).select(*ENVELOPE.fieldNames())
    # each task writes its own rows into the partition folders; no shuffle, so
    # a hot key does not funnel a whole topic partition through one task
    placed.write.mode(mode).partitionBy("topic", "partition").parquet(path)


def repartitioned(records: DataFrame, partitions: int) -> DataFrame:
    """Records dealt anew to ``partitions`` partitions of their topic, with gapless offsets from 0.

    Equal keys share a partition; keyless records spread.  Records keep the
    order of their old offsets, those of different old partitions with equal
    offsets that of their partition numbers.  Copies of a record become one.
    Adds ``new_partition`` and ``new_offset``.
    """
    drawn = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    dealt = records.withColumn("new_partition", F.pmod(drawn, F.lit(partitions)).cast("int"))
    return gapless_sequence(
        dealt, ["offset", "partition"], "new_offset", first=0, groups=["topic", "new_partition"], dedupe_cols=["partition", "offset"]
    )


def sequence_source(spark: SparkSession, start: int, n: int, interval_ms: int = 1000,
                    streaming: bool = False) -> DataFrame:
    """Records with consecutive long keys from ``start`` and ``message_with_value_<key>`` values.

    In batch, ``n`` records, record ``i`` stamped ``interval_ms`` after record
    ``i-1``, starting at ``start`` read as epoch milliseconds, like the
    monitored producer's loop.  Streaming, Spark's ``rate`` source emits one
    record per ``interval_ms`` without end, numbered from ``start``.
    """
    if streaming:
        rate = spark.readStream.format("rate").option("rowsPerSecond", max(1, round(1000 / interval_ms))).load()
        key = F.col("value") + F.lit(start)
        return rate.select(
            key.alias("key"),
            F.concat(F.lit("message_with_value_"), key.cast("string")).alias("value"),
            "timestamp",
        )
    ids = spark.range(start, start + n)
    return ids.select(
        F.col("id").alias("key"),
        F.concat(F.lit("message_with_value_"), F.col("id").cast("string")).alias("value"),
        F.timestamp_millis(F.lit(start) + (F.col("id") - F.lit(start)) * F.lit(interval_ms)).alias("timestamp"),
    )
