"""Console lines that feed a topic while another query tags and reduces its records.

One counter gives all records of a topic their offsets, in the order in which
they enter, whatever their partition.  So a record's tag follows from its offset,
and the reducing query needs no counter of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from keyflow.functions.codecs import text_or_null_word, utf8_text
from keyflow.operators import keyed as K
from keyflow.operators.records import split_console_lines
from keyflow.operators.sequence import gapless_sequence
from keyflow.sources.topics import ENVELOPE, as_records, assign_partitions
from keyflow.sources.versioned import exists, make_folder
from keyflow.streaming.jobs import FOLLOW, batch_path, published, run_together, state_on_disk, triggered, write_once

SOURCE, TARGET = "source-topic", "target-topic"


def append_batch(rows: DataFrame, order: str, topic: str, root: str, batch_id: int, partitions: int) -> None:
    """Append one micro-batch (``key``, ``value``, ``timestamp`` and ``order``) to a topic, once.

    Offsets go on after those of earlier batches.  The end of each batch is noted
    beside the topic, after its records; a replay finds either or both in place.
    """
    spark = rows.sparkSession
    records, ends = batch_path(f"{root}/{topic}", batch_id), f"{root}/{topic}-ends"
    before = published(spark, ends, "batch long, next long").where(F.col("batch") < batch_id).agg(F.max("next")).first()[0] or 0
    numbered = gapless_sequence(rows, [order], "offset", first=before)
    placed = assign_partitions(as_records(numbered.withColumn("topic", F.lit(topic))), partitions)
    write_once(placed.select(*ENVELOPE.fieldNames()), records)
    last = spark.read.schema(ENVELOPE).parquet(records).agg(F.max("offset")).first()[0]
    after = before if last is None else last + 1
    write_once(spark.createDataFrame([(after,)], "next long"), batch_path(ends, batch_id))


def read_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The records of a topic that these jobs write."""
    path = f"{root}/{topic}"
    return spark.read.schema(ENVELOPE).parquet(path) if exists(spark, path) else spark.createDataFrame([], ENVELOPE)


def append_lines(lines: DataFrame, root: str, checkpoint: str, separator: str = ":", partitions: int = 12,
                 trigger: dict | None = None) -> StreamingQuery:
    """Append ``key:value`` lines to the source topic as they arrive; lines without the separator are quarantined."""

    def append(batch: DataFrame, batch_id: int) -> None:
        parsed = split_console_lines(batch, separator)
        refused = parsed.where("not _parsed").select("line_id", F.lit("no_separator").alias("reason"))
        write_once(refused, batch_path(f"{root}/quarantine", batch_id))
        rows = parsed.where("_parsed").select(
            F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
            F.col("entered_at").alias("timestamp"), "line_id",
        )
        append_batch(rows, "line_id", SOURCE, root, batch_id, partitions)

    writer = lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def reduce_topic(spark: SparkSession, root: str, checkpoint: str, partitions: int = 12, trigger: dict | None = None) -> StreamingQuery:
    """Tag and reduce the records of the source topic; every change of a key goes to the target topic."""
    # Batches are folders, which the file source reports as a column.
    records = spark.readStream.schema(StructType([*ENVELOPE, StructField("batch", LongType())])).parquet(f"{root}/{SOURCE}")
    tagged = records.withColumn("seq", F.col("offset") + K.FIRST_TAG)
    table = K.drop_null_keys(tagged, "key").groupBy("key").agg(
        F.min_by("value", "seq").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("seq").cast("long").alias("total"),
        F.max(F.struct("seq", "timestamp")).alias("last"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        text = K.render_value(text_or_null_word(utf8_text("first")), F.col("n"), F.col("total"))
        changes = batch.select("key", F.encode(text, "UTF-8").alias("value"), "last.timestamp", "last.seq")
        append_batch(changes, "seq", TARGET, root, batch_id, partitions)

    writer = table.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def console_reduce(lines: DataFrame, work_dir: str, separator: str = ":", partitions: int = 12, trigger: dict | None = None) -> None:
    """Append lines and reduce their records at the same time; if one query fails, so does the job.

    By default this catches up with ``lines`` and ends; a restart with the same
    ``work_dir`` goes on where it stopped.
    """
    spark, root = lines.sparkSession, f"{work_dir}/topics"
    make_folder(spark, f"{root}/{SOURCE}")
    with state_on_disk(spark):
        reducing = reduce_topic(spark, root, f"{work_dir}/checkpoints/reduce", partitions, FOLLOW)
    run_together(append_lines(lines, root, f"{work_dir}/checkpoints/append", separator, partitions, trigger), reducing)


def newest_values(topic: DataFrame) -> DataFrame:
    """The value of each key's newest record, as text."""
    newest = topic.groupBy("key").agg(F.max_by("value", "offset").alias("value"))
    return newest.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))
