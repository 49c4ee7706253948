"""Traffic monitoring over topic dumps: metrics, duplicates, lateness, skew, sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.functions.codecs import byte_length, utf8_text
from keyflow.functions.timebuckets import floor_time
from keyflow.operators.access import bounded_broadcast
from keyflow.operators.sequence import running_prior_max
from keyflow.sources.tables import RECORD_COORDINATES, distinct_records

# offsets per chunk when scanning a topic partition in order
OFFSET_CHUNK = 1_000_000
# hashes of repeated records are broadcast by their remainder, so never more than this many
HASH_REMAINDERS = 1 << 20


def topic_metrics(records: DataFrame) -> DataFrame:
    """Records, bytes, keys, offsets and times per topic partition, per topic and overall.

    Distinct keys are counted per level, so a topic's count is not the sum of
    its partitions'.  Each level is summed up by key from the one below, which
    copies no record for each level.
    """
    sums = ["records", "bytes", "null_keys"]
    ranges = [f(c).alias(f"{f.__name__}_{c}") for c in ("offset", "timestamp") for f in (F.min, F.max)]
    merged = [F.sum(c).cast("long").alias(c) for c in sums] + [
        f(f"{f.__name__}_{c}").alias(f"{f.__name__}_{c}") for c in ("offset", "timestamp") for f in (F.min, F.max)
    ]
    slim = records.select(
        *RECORD_COORDINATES, "key", "timestamp", (byte_length("key") + byte_length("value")).alias("_bytes")
    ).repartition(*RECORD_COORDINATES)
    by_key = distinct_records(slim).groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("bytes"), F.count_if(F.col("key").isNull()).alias("null_keys"), *ranges
    )
    columns = ["records", "bytes", "distinct_keys", "null_keys", "min_offset", "max_offset", "min_timestamp", "max_timestamp"]

    def level(places: list[str]) -> DataFrame:
        keys = by_key if len(places) == 2 else by_key.groupBy(*places, "key").agg(*merged)
        found = keys.groupBy(*places).agg(F.count("key").alias("distinct_keys"), *merged)
        missing = {"topic": F.lit(None).cast("string"), "partition": F.lit(None).cast("int")}
        return found.select(*[F.col(c) if c in places else missing[c].alias(c) for c in missing], *columns)

    return level(["topic", "partition"]).unionByName(level(["topic"])).unionByName(level([]).where("records > 0"))


def duplicate_records(records: DataFrame) -> DataFrame:
    """Producer retries: records repeating key, value and timestamp at another offset.

    Values can be large, so only records whose hash may stand at several
    offsets carry theirs into the exact grouping.  The scan is told these
    hashes by their remainders, which stay few however many records repeat.
    """
    same = ["topic", "partition", "key", "value", "timestamp"]
    placed = records.select(*same, "offset").dropna(subset=RECORD_COORDINATES).withColumn("_hash", F.xxhash64(*same))
    remainder = F.pmod("_hash", F.lit(HASH_REMAINDERS)).alias("_remainder")
    ends = placed.groupBy("_hash").agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    repeated = ends.where("_first < _last").select(remainder).distinct()
    suspects = placed.select("*", remainder).join(F.broadcast(repeated), "_remainder", "left_semi")
    exact = distinct_records(suspects.select(*same, "offset")).groupBy(*same).agg(
        F.min("offset").alias("first_offset"),
        (F.count(F.lit(1)) - 1).alias("copies"),
        F.array_sort(F.collect_list("offset")).alias("offsets"),
    )
    return exact.where(F.col("copies") >= 1).select("topic", "partition", "key", "first_offset", "copies", "offsets")


def late_records(records: DataFrame, threshold_seconds: float) -> DataFrame:
    """Records stamped more than ``threshold`` behind an earlier record of their partition."""
    slim = distinct_records(records.select(*RECORD_COORDINATES, "timestamp"))
    with_high = running_prior_max(slim, ["topic", "partition"], "offset", "timestamp", OFFSET_CHUNK, "high")
    lag_us = F.unix_micros("high") - F.unix_micros("timestamp")
    return with_high.where(lag_us > F.lit(int(round(threshold_seconds * 1_000_000)))).select(
        *RECORD_COORDINATES, "timestamp", "high", (lag_us / F.lit(1_000_000.0)).alias("lateness_seconds")
    )


def _keyed_distinct(records: DataFrame) -> DataFrame:
    return distinct_records(records.where(F.col("key").isNotNull()).select(*RECORD_COORDINATES, "key"))


def key_skew(records: DataFrame, k: int) -> DataFrame:
    """Per topic, the ``k`` keys with the most records and their share.

    The rank filter lets Spark cut each topic to its top ``k`` inside every
    task before the shuffle (a window group limit), so a topic with many
    keys never goes through one task whole.
    """
    counts = _keyed_distinct(records).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), "key", "records",
        (F.col("records") / F.col("_total")).cast("double").alias("share"),
    )


def approx_distinct_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per partition, with exact record counts.

    Records are deduplicated first, so the record count is a plain count; an
    exact distinct count beside the sketch would make Spark replicate every
    row once per distinct aggregate, sketch buffers included.  The sketches
    grow with their keys, so many small partitions take little memory.  They
    take hashes of the keys, as they would leave out an empty key.
    """
    log_size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return _keyed_distinct(records).groupBy("topic", "partition").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("key"), log_size)).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("records"),
    )


def _misra_gries_partition(capacity: int):
    """Per-task Misra-Gries summary with ``capacity`` counters per topic, of rows sorted by topic.

    Each Arrow batch is counted exactly, added to the summary, and the
    summary is cut back by subtracting its (capacity+1)-th largest count.
    Topics that have ended are handed on, so memory stays at ``capacity``
    counters plus one batch, however many topics there are.
    """
    import pandas as pd

    def reduce_to_capacity(state: pd.DataFrame) -> pd.DataFrame:
        sizes = state["topic"].value_counts()
        for topic in sizes.index[sizes > capacity]:
            of_topic = state["topic"] == topic
            cut = state.loc[of_topic, "count"].nlargest(capacity + 1).iloc[-1]
            state = state.assign(count=state["count"] - cut * of_topic)
        return state[state["count"] > 0]

    def run(batches):
        held = None
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby(["topic", "key"], sort=False).size().rename("count").reset_index()
            if held is not None:
                counts = pd.concat([held, counts], ignore_index=True).groupby(["topic", "key"], sort=False)["count"].sum().reset_index()
            state = reduce_to_capacity(counts)
            open_topic = state["topic"] == pdf["topic"].iloc[-1]
            held = state[open_topic]
            yield state[~open_topic]
        if held is not None:
            yield held

    return run


def heavy_keys(records: DataFrame, phi: float, epsilon: float) -> DataFrame:
    """Keys above ``phi`` of their topic's records, with counts at most ``epsilon·N`` low.

    Each task keeps a Misra-Gries summary of ``ceil(1/epsilon)`` counters per
    topic.  Summaries merge in Spark: counters are summed per key and cut by
    the topic's (capacity+1)-th largest sum.  Every estimate lies in
    ``[f - N/(capacity+1), f]``, so keys with ``estimate >= (phi - epsilon)·N``
    are exactly the report.
    """
    capacity = math.ceil(1.0 / epsilon)
    distinct = _keyed_distinct(records).select("topic", "key")
    summaries = distinct.sortWithinPartitions("topic").mapInPandas(_misra_gries_partition(capacity), "topic string, key binary, count long")
    summed = summaries.groupBy("topic", "key").agg(F.sum("count").alias("count"))
    w = Window.partitionBy("topic").orderBy(F.col("count").desc())
    ranked = summed.withColumn("_rank", F.row_number().over(w))
    cut = ranked.where(F.col("_rank") == capacity + 1).select("topic", F.col("count").alias("_cut"))
    merged = summed.join(cut, "topic", "left").select(
        "topic", "key", (F.col("count") - F.coalesce(F.col("_cut"), F.lit(0))).alias("estimated_records")
    ).where(F.col("estimated_records") > 0)
    totals = distinct.groupBy("topic").agg(F.count(F.lit(1)).alias("_n"))
    return merged.join(totals, "topic").where(
        F.col("estimated_records") >= F.lit(phi - epsilon) * F.col("_n")
    ).select("topic", "key", "estimated_records", (F.col("estimated_records") / F.col("_n")).cast("double").alias("share"))


def value_size_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of value sizes per topic, with exact count and maximum."""
    sizes = distinct_records(
        records.where(F.col("value").isNotNull()).select(*RECORD_COORDINATES, F.octet_length("value").alias("size"))
    )
    q = F.percentile_approx(F.col("size").cast("long"), [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("values"), q.alias("_q"), F.max("size").cast("long").alias("max_bytes")
    ).select("topic", "values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"), "max_bytes")


def client_id(headers_col: str = "headers"):
    """Text of the first ``client-id`` header, null when there is none."""
    first = F.get(F.filter(F.coalesce(F.col(headers_col), F.array()), lambda h: h["key"] == F.lit("client-id")), 0)
    return utf8_text(first["value"])


def produce_rate(records: DataFrame, interval_seconds: float) -> DataFrame:
    """Records and bytes per (window, client, topic, partition), in batch."""
    slim = distinct_records(
        records.select(*RECORD_COORDINATES, "timestamp", client_id().alias("client"),
                       (byte_length("key") + byte_length("value")).alias("_bytes"))
    )
    start = floor_time(F.col("timestamp"), interval_seconds)
    micros = int(round(interval_seconds * 1_000_000))
    return slim.groupBy(start.alias("window_start"), "client", "topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bytes").cast("long").alias("bytes")
    ).select(
        "window_start", F.timestamp_micros(F.unix_micros("window_start") + F.lit(micros)).alias("window_end"),
        "client", "topic", "partition", "records", "bytes",
    )


def request_rates(requests: DataFrame, window_seconds: float, slide_seconds: float) -> DataFrame:
    """Requests per principal in sliding windows, with each window's ratio to the principal's mean.

    ``burst`` above 1 marks windows busier than the principal usually is.
    The mean comes from a per-principal aggregate joined back, so a busy
    principal is never gathered into one window partition.
    """
    from keyflow.functions.timebuckets import interval_text

    w = F.window("timestamp", interval_text(window_seconds), interval_text(slide_seconds))
    counts = requests.groupBy("principal", w.alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct(F.struct("resource_type", "resource_name")).alias("resources"),
        F.count_distinct("host").alias("hosts"),
    )
    means = counts.groupBy("principal").agg(F.avg("requests").alias("_mean"))
    small = bounded_broadcast(means, 2_000_000)
    return counts.join(small if small is not None else means, "principal").select(
        "principal",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "requests",
        "resources",
        "hosts",
        (F.col("requests") / F.col("_mean")).alias("burst"),
    )
