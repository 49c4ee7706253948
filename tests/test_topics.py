"""File topics: a written topic reads back unchanged, keys stay in one partition."""

from pyspark.sql import functions as F

from keyflow.functions.codecs import long_from_be_bytes, long_to_be_bytes
from keyflow.sources.topics import sequence_source, topic_scan, topic_sink


def test_sequence_source_golden(spark):
    rows = sequence_source(spark, 1700000000000, 5).collect()
    assert [r["key"] for r in rows] == list(range(1700000000000, 1700000000005))
    assert rows[0]["value"] == "message_with_value_1700000000000"


def test_written_topic_reads_back(spark, tmp_dir):
    src = sequence_source(spark, 1700000000000, 50).select(
        F.lit("producer-topic").alias("topic"),
        long_to_be_bytes(F.col("key")).alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.col("key").alias("offset"),
        "timestamp",
        F.lit(1).alias("timestamp_type"),
    )
    topic_sink(src, tmp_dir, partitions=3)
    back = topic_scan(spark, "producer-topic", path=tmp_dir)
    assert back.count() == 50
    per_key = back.groupBy("key").agg(F.count_distinct("partition").alias("p"))
    assert per_key.where("p > 1").count() == 0
    keys = sorted(r[0] for r in back.select(long_from_be_bytes("key")).collect())
    assert keys == list(range(1700000000000, 1700000000050))
