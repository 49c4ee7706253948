"""Daily growth of topics against exact counts."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyflow.plans import records
from keyflow.sources.tables import TOPIC_RECORD_SCHEMA, read_table


def exact_growth(rows):
    """(topic, day) -> records, bytes, keys of the day, keys to date."""
    days = defaultdict(list)
    for r in {(r.topic, r.partition, r.offset): r for r in rows}.values():
        days[r.topic, r.timestamp.date()].append(r)
    seen, out = defaultdict(set), {}
    for (topic, day), rs in sorted(days.items()):
        keys = {bytes(r.key) for r in rs if r.key is not None}
        seen[topic] |= keys
        out[topic, day] = (len(rs), sum(len(r.key or b"") + len(r.value or b"") for r in rs), len(keys), len(seen[topic]))
    return out


def agree(got, exact):
    got = {(r.topic, r.day): r for r in got}
    assert got.keys() == exact.keys()
    for at, (count, size, *keys) in exact.items():
        assert (got[at].records, got[at].bytes) == (count, size)
        for estimate, n in zip((got[at].keys, got[at].keys_to_date), keys):
            assert abs(estimate - n) <= max(0.05 * n, 5)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_growth_all_at_once_and_day_by_day(spark, data_root, tmp_dir, scale):
    tables = os.path.join(data_root, scale)
    exact = exact_growth(read_table(spark, tables, "topic_records").drop("headers").collect())
    agree(records.topic_growth_job(spark, tables).collect(), exact)
    days = sorted({day for _, day in exact})
    for stop in (days[1], days[2], days[7], None):
        got = records.topic_growth_job(spark, tables, until=stop, out_dir=tmp_dir).collect()
        agree(got, {at: v for at, v in exact.items() if stop is None or at[1] < stop})


def test_late_records_count_once_their_day_is_summarised_again(spark, tmp_dir):
    def land(offsets, day):
        rows = spark.createDataFrame([(o,) for o in offsets], "offset long").select(
            F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.encode(F.lit(""), "UTF-8").alias("key"),
            F.lit(None).cast("binary").alias("value"), F.to_timestamp(F.lit(f"2026-06-0{day} 23:59:59")).alias("timestamp"),
            F.lit(0).alias("timestamp_type"), F.lit(None).cast(TOPIC_RECORD_SCHEMA["headers"].dataType).alias("headers"),
        )
        rows.write.mode("append").parquet(f"{tmp_dir}/topic_records.parquet")

    def counts(**days):
        job = records.topic_growth_job(spark, tmp_dir, out_dir=f"{tmp_dir}/growth", **days)
        return [(r.day.day, r.records, r.keys, r.keys_to_date) for r in job.orderBy("day").collect()]

    land([], 1)
    assert counts() == []
    land([1, 2], 1)
    assert counts() == [(1, 2, 1, 1)]
    land([2, 3], 1)
    land([4], 2)
    assert counts() == [(1, 2, 1, 1), (2, 1, 1, 1)]
    assert counts(since=dt.date(2026, 6, 1), until=dt.date(2026, 6, 2)) == [(1, 3, 1, 1), (2, 1, 1, 1)]
