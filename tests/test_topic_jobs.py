"""Jobs that write topics: repartitioning, and console lines reduced while they arrive.  All lines are made up for the tests."""

import glob
import random
import tracemalloc
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.plans import records
from keyflow.sources.tables import read_table
from keyflow.sources.topics import ENVELOPE, topic_scan, topic_sink
from keyflow.streaming import console, folds
from keyflow.streaming import jobs as J

LINES = "line_id long, topic string, entered_at timestamp, line string"


def test_repartitioned_topics_read_back_equal_and_in_order(spark, small_tables, tmp_dir):
    moved = records.topic_repartition_job(spark, small_tables, partitions=3, out_dir=tmp_dir).collect()
    old = read_table(spark, small_tables, "topic_records").dropDuplicates(["topic", "partition", "offset"])
    headers = F.transform("headers", lambda h: F.concat(h["key"], F.lit("="), F.hex(h["value"]))).cast("string")
    content = ["topic", F.hex("key"), F.hex("value"), headers, "timestamp", "timestamp_type"]
    new = spark.read.schema(ENVELOPE).parquet(f"{tmp_dir}/topics")
    assert Counter(map(tuple, new.select(*content).collect())) == Counter(map(tuple, old.select(*content).collect()))
    offsets, places, old_order = defaultdict(list), defaultdict(set), defaultdict(list)
    for r in moved:
        offsets[r.topic, r.new_partition].append(r.new_offset)
        old_order[r.topic, r.partition, r.new_partition].append((r.offset, r.new_offset))
        if r.key is not None:
            places[r.topic, bytes(r.key)].add(r.new_partition)
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    assert all(len(p) == 1 for p in places.values())
    assert all([n for _, n in sorted(o)] == sorted(n for _, n in o) for o in old_order.values())


def test_repartitioning_writes_no_file_for_each_topic(spark, small_tables, tmp_dir):
    topics = records.topic_repartition_job(spark, small_tables, partitions=3, out_dir=tmp_dir).select("topic").distinct().count()
    assert topics > 3 and len(glob.glob(f"{tmp_dir}/topics/*/")) == 3
    some = topic_scan(spark, "source-topic", path=f"{tmp_dir}/topics")
    assert some.count() == read_table(spark, small_tables, "topic_records").where("topic = 'source-topic'").dropDuplicates(["partition", "offset"]).count()


def test_appended_records_get_offsets_after_those_in_place(spark, tmp_dir):
    for start in (0, 10):
        rows = spark.range(start, start + 10).select(
            F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("topic"), F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
            F.encode(F.lit("v"), "UTF-8").alias("value"), "id",
        )
        topic_sink(rows, tmp_dir, partitions=3, order="id")
    back = topic_scan(spark, "a", path=tmp_dir).orderBy("offset").collect()
    assert [(r.offset, int(r.key)) for r in back] == [(i, 2 * i) for i in range(10)]
    assert all(r.timestamp is not None and r.timestamp_type == 1 for r in back)
    with pytest.raises(ValueError):
        topic_sink(rows, tmp_dir, partitions=3)


def land(spark, path, lines):
    rows = [(i, "t", None, line) for i, line in lines]
    spark.createDataFrame(rows, LINES).withColumn("entered_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(path)


def test_console_lines_are_reduced_over_restarts(spark, tmp_dir):
    landing, work = f"{tmp_dir}/in", f"{tmp_dir}/job"
    parts = [[(1, "a:x"), (2, "no separator"), (3, "b:y"), (4, ":z")], [(5, "a:u"), (6, "")], [(7, "A:w"), (8, "a:v:v"), (9, "b:")]]
    for part in parts:
        land(spark, landing, part)
        console.console_reduce(spark.readStream.schema(LINES).parquet(landing), work, partitions=2)
    console.console_reduce(spark.readStream.schema(LINES).parquet(landing), work, partitions=2)
    source = console.read_topic(spark, f"{work}/topics", console.SOURCE).orderBy("offset").collect()
    assert [(r.offset, bytes(r.value).decode()) for r in source] == list(enumerate(["x", "y", "z", "u", "w", "v:v", ""]))
    table = console.newest_values(console.read_topic(spark, f"{work}/topics", console.TARGET)).collect()
    assert dict(map(tuple, table)) == {"a": "x   - 14", "b": "y  - 11", "": "z - 4", "A": "w - 6"}
    refused = J.published(spark, f"{work}/topics/quarantine", "line_id long, reason string").collect()
    assert sorted(r.line_id for r in refused) == [2, 6]


def test_lines_are_reduced_while_others_arrive(spark, tmp_dir):
    landing, work = f"{tmp_dir}/in", f"{tmp_dir}/job"
    for at in range(3):
        land(spark, landing, [(at, f"a:{at}")])
    lines = spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(landing)
    console.console_reduce(lines, work, partitions=2)
    changes = console.read_topic(spark, f"{work}/topics", console.TARGET).orderBy("offset").collect()
    assert bytes(changes[-1].value).decode() == "0   - 9" and [r.offset for r in changes] == list(range(len(changes)))


def test_job_fails_and_stops_if_one_query_fails(spark, tmp_dir):
    landing = f"{tmp_dir}/in"
    land(spark, landing, [(1, "a:x")])
    lines = spark.readStream.schema(LINES).parquet(landing).withColumn("line", F.raise_error(F.lit("broken line")).cast("string"))
    with pytest.raises(Exception, match="broken line"):
        console.console_reduce(lines, f"{tmp_dir}/job")
    assert not spark.streams.active


@pytest.mark.parametrize("groups", [folds.GROUPS, 2])
def test_any_function_is_folded_in_order_over_restarts(spark, small_tables, tmp_dir, monkeypatch, groups):
    monkeypatch.setattr(folds, "GROUPS", groups)
    source = read_table(spark, small_tables, "topic_records").where("topic = 'source-topic'")
    landing = f"{tmp_dir}/in"

    def last_lengths(state, record):
        """Depends on order: the lengths of the last three values."""
        return ((state[0] if state else []) + [len(record.value or b"")])[-3:],

    for part in ("offset < 30", "offset < 60", "offset >= 60"):  # the second delivers the first again
        source.where(part).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(source.schema).parquet(landing)
        J.await_job(folds.fold_topic(stream, f"{tmp_dir}/states", f"{tmp_dir}/checkpoint", last_lengths, "lengths array<int>"))
    got = {bytes(r.key): r.lengths for r in folds.read_folds(spark, f"{tmp_dir}/states", "lengths array<int>").collect()}
    wanted = defaultdict(list)
    for r in source.dropDuplicates(["partition", "offset"]).where("key is not null").orderBy("offset", "partition").collect():
        wanted[bytes(r.key)].append(len(r.value or b""))
    assert got == {k: v[-3:] for k, v in wanted.items()}


class HeldStates(dict):
    """Stands in for Spark's map of states, which a handle gives."""

    def getMapState(self, *schemas):
        return self

    def exists(self):
        return bool(self)

    def getValue(self, key):
        return self.get(key)

    def updateValue(self, key, state):
        self[key] = state


def test_keys_of_a_group_are_folded_together():
    held = HeldStates()

    def changes(state, record):
        key, partition, offset, value, timestamp = record
        return folds.value_changes(state, record)

    keeper = folds.KeyFold(changes, StructType.fromDDL(f"{folds.CHANGES}, {folds.PLACE}"))
    keeper.init(held)

    def fold(*records):
        rows = (Row(key=k, partition=p, offset=o, value=v, timestamp=o, key_group=0) for k, o, p, v in records)
        return {r.key: (r.value, r.since, r.changes, r.records) for r in keeper.handleInputRows((0,), rows, None)}

    first = [(b"a", 3, 0, None), (b"", 1, 0, b"x"), (b"a", 2, 1, b"y"), (b"a", 2, 0, b"y"), (b"", 4, 0, b"x"), (b"a", 3, 0, None)]
    assert fold(*first) == {b"a": (None, 3, 1, 3), b"": (b"x", 1, 0, 2)}
    assert fold((b"b", 5, 0, b"z"), first[0], (b"a", 6, 0, None)) == {b"a": (None, 3, 1, 4), b"b": (b"z", 5, 0, 1)}
    assert len(held) == 3


@pytest.mark.parametrize("n", [0, 1, 9, 10, 11, 20, 257])
def test_records_of_a_key_are_sorted_in_parts(monkeypatch, n):
    monkeypatch.setattr(folds, "SORTED", 10)
    monkeypatch.setattr(folds, "READ", 3)
    records = [Row(offset=i // 2, partition=i % 2, value=b"%d" % i) for i in range(n)] * 2
    random.Random(n).shuffle(records)
    assert list(folds.in_order(records)) == sorted(records, key=lambda r: (r.offset, r.partition))


def test_memory_of_a_fold_does_not_grow_with_a_keys_records(monkeypatch):
    monkeypatch.setattr(folds, "SORTED", 500)

    def peak(n):
        tracemalloc.start()
        records = (Row(offset=n - i, partition=0, value=b"%01000d" % i) for i in range(n))
        assert sum(1 for _ in folds.in_order(records)) == n
        held = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return held

    assert peak(5000) < 2 * peak(1000)
