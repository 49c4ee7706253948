"""Continuous folds: each key's records, in order, through any function of the caller's.

The function may depend on order, so it can't be split into partial results.
Its state is kept for each key in RocksDB, on the executors' disks and in the
checkpoint, and a restart goes on from there.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from tempfile import TemporaryFile
from typing import BinaryIO

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from keyflow.sources.tables import RECORD_COORDINATES
from keyflow.streaming.jobs import batch_path, published, state_on_disk, triggered, write_once

Fold = Callable[[tuple | None, Row], tuple]

# What a fold sees of each record.
RECORD = Row("key", *RECORD_COORDINATES[1:], "value", "timestamp")
PLACE = "last_offset long, last_partition int"
CHANGES = "value binary, since timestamp, changes long, records long"
# Keys are dealt into this many groups: enough for thousands of tasks, and for a batch's part of a group
# to stay small.  Checkpoints depend on it.
GROUPS = 1 << 16
# Records of a group that are sorted in memory at once, and those read back from disk at once.
SORTED, READ = 50_000, 100


def value_changes(state: tuple | None, record: Row) -> tuple:
    """The current value, since when it holds, how often it changed, and the number of records."""
    if state is None:
        return record.value, record.timestamp, 0, 1
    value, since, changes, records = state
    if value == record.value:
        return value, since, changes, records + 1
    return record.value, record.timestamp, changes + 1, records + 1


def place_of(record: Row) -> tuple[int, int]:
    return record.offset, record.partition


def key_of(record: Row) -> bytes:
    return record.key


def key_and_place(record: Row) -> tuple[bytes, int, int]:
    return record.key, record.offset, record.partition


def in_order(records: Iterable[Row], order: Callable[[Row], tuple] = place_of) -> Iterator[Row]:
    """Records by offset, then partition, or by another ``order``.

    Of more than SORTED, sorted parts wait in a file until they are merged.
    """
    records = iter(records)
    part = sorted(islice(records, SORTED), key=order)
    if len(part) < SORTED:
        yield from part
        return
    with TemporaryFile() as file:
        starts = []
        while part:
            starts.append((file.tell(), len(part)))
            for at in range(0, len(part), READ):
                pickle.dump(part[at : at + READ], file)
            part = sorted(islice(records, SORTED), key=order)
        yield from heapq.merge(*(read_back(file, *start) for start in starts), key=order)


def read_back(file: BinaryIO, at: int, length: int) -> Iterator[Row]:
    """The ``length`` records of the part that starts at ``at``, a few at a time."""
    for _ in range(0, length, READ):
        file.seek(at)
        few = pickle.load(file)
        at = file.tell()
        yield from few


class KeyFold(StatefulProcessor):
    """Folds the new records of a group of keys into the state of each key.

    Spark takes back the rows of each group as a batch of its own, which costs
    more than to fold a key's few records.  So keys share groups.
    """

    def __init__(self, fold: Fold, schema: StructType):
        self.fold, self.schema = fold, schema

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.states = handle.getMapState("fold", "key binary", self.schema)

    def handleInputRows(self, group: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        changed = Row("key", *self.schema.names)
        known = self.states.exists()
        records_of_group = (RECORD(*row[:-1]) for row in rows)  # without the group
        for key, records in groupby(in_order(records_of_group, key_and_place), key=key_of):
            held = self.states.getValue((key,)) if known else None
            state, last = (tuple(held[:-2]), tuple(held[-2:])) if held else (None, None)
            for record in records:
                place = place_of(record)
                if last is None or place > last:  # others were delivered before
                    state, last = self.fold(state, record), place
            self.states.updateValue((key,), (*state, *last))
            yield changed(key, *state, *last)

    def close(self) -> None:
        pass


def fold_topic(records: DataFrame, target: str, checkpoint: str, fold: Fold = value_changes, schema: str = CHANGES,
               trigger: dict | None = None) -> StreamingQuery:
    """Fold a stream of records by key and publish the state of each key that changes.

    ``fold(state, record)`` gives the next state, a tuple with the fields of
    ``schema``; for a key's first record ``state`` is None.  Records must
    arrive in the order of their offsets, in batches of any size; those
    delivered again are skipped.  Within a batch, the records of a group of
    keys are sorted, on disk if they are many.  Records without a key are left out.
    """
    keyed = records.where("key is not null").select(*RECORD)
    keeper = KeyFold(fold, StructType.fromDDL(f"{schema}, {PLACE}"))
    grouped = keyed.withColumn("key_group", F.pmod(F.xxhash64("key"), F.lit(GROUPS))).groupBy("key_group")
    folded = grouped.transformWithState(keeper, f"key binary, {schema}, {PLACE}", "update", "none")
    writer = folded.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_once(batch, batch_path(target, batch_id))
    )
    with state_on_disk(records.sparkSession):
        return triggered(writer, trigger).start()


def read_folds(spark: SparkSession, target: str, schema: str = CHANGES) -> DataFrame:
    """The current state of each key."""
    states = published(spark, target, f"key binary, {schema}, {PLACE}")
    fields = [c for c in states.columns if c not in ("key", "last_offset", "last_partition")]
    newest = states.groupBy("key").agg(F.max_by(F.struct(*fields), F.struct("last_offset", "last_partition")).alias("state"))
    return newest.select("key", "state.*")
