"""Streaming jobs: a stream equals the batch result, across restarts and replays."""

from collections import Counter

from pyspark.sql import functions as F

from keyflow.plans import access, records, streams
from keyflow.sources.tables import read_table
from keyflow.streaming import jobs as J


def same(a, b):
    cols = a.columns
    return Counter(map(tuple, a.select(*cols).collect())) == Counter(map(tuple, b.select(*cols).collect()))


def test_upper_copy_writes_each_record_once(spark, small_tables, tmp_dir):
    out = streams.upper_copy_job(spark, small_tables, work_dir=tmp_dir)
    again = streams.upper_copy_job(spark, small_tables, work_dir=tmp_dir)
    assert out.count() == again.count()
    n = read_table(spark, small_tables, "topic_records").where("topic = 'source-topic'").select(
        "partition", "offset").distinct().count()
    assert again.count() == n
    assert again.where(F.upper("value") != F.col("value")).count() == 0


def test_compaction_keeps_newer_values_across_batches(spark, tmp_dir):
    schema = "topic string, partition int, offset long, key binary, value binary"
    landing = f"{tmp_dir}/in"

    def land(rows):
        spark.createDataFrame([(t, p, o, bytearray(k), bytearray(v) if v else None) for t, p, o, k, v in rows], schema) \
            .write.mode("append").parquet(landing)
        J.await_job(J.compact_into(spark.readStream.schema(schema).parquet(landing), f"{tmp_dir}/t", f"{tmp_dir}/c"))

    land([("t", 0, 5, b"a", b"new"), ("t", 0, 6, b"b", b"x")])
    land([("t", 0, 1, b"a", b"old"), ("t", 0, 7, b"b", None)])
    got = {bytes(r["key"]): r["value"] for r in J.read_compacted(spark, f"{tmp_dir}/t").collect()}
    assert got == {b"a": "new"}


def test_enforce_routes_match_decisions(spark, small_tables):
    routes = streams.stream_enforce(spark, small_tables)
    decided = access.acl_authorize(spark, small_tables)
    joined = routes.join(decided, "request_id")
    assert joined.count() == routes.count()
    assert joined.where((F.col("route") == "accepted") != F.col("allowed")).count() == 0
    writes = read_table(spark, small_tables, "access_requests").where("operation = 'Write'").count()
    assert routes.count() == writes


def test_log_ingest_equals_batch_parse(spark, small_tables):
    assert same(streams.stream_log_ingest(spark, small_tables), access.authorizer_decisions(spark, small_tables))


def land_in_two_runs(stamped, landing, run):
    """Land rows in time order in two runs, then two made-up later rows that close the windows; return the last result."""
    spark = stamped.sparkSession
    lo, hi = stamped.agg(F.min("timestamp"), F.max("timestamp")).first()
    middle = F.lit(lo + (hi - lo) / 2)
    later = [
        stamped.orderBy("timestamp").limit(1).withColumn("timestamp", F.lit(hi) + F.expr(f"interval {days} days"))
        for days in (4, 5)
    ]
    for part in (stamped.where(F.col("timestamp") < middle), stamped.where(F.col("timestamp") >= middle), *later):
        part.coalesce(1).write.mode("append").parquet(landing)
        result = run(spark.readStream.schema(stamped.schema).parquet(landing))
    return result.where(F.col("window_start") <= F.lit(hi))


def test_windowed_rates_lose_nothing_on_resume(spark, small_tables, tmp_dir):
    rows = read_table(spark, small_tables, "topic_records")
    stream = land_in_two_runs(rows, f"{tmp_dir}/in", lambda s: streams.produce_rates(s, f"{tmp_dir}/job"))
    batch = records.produce_rate_batch(spark, small_tables)
    assert same(stream.select(*batch.columns), batch)


def test_decision_lines_may_hold_line_terminators(spark):
    from keyflow.operators.logs import parse_decisions

    line = (
        "[2026-06-03 14:00:00,001] INFO Principal = User:x is Denied Operation = Write from host = 192.0.2.7 "
        "on resource = Topic:LITERAL:a b\rc (kafka.authorizer.logger)"
    )
    row = parse_decisions(spark.createDataFrame([(line,), ("x",), (None,)], "line string")).collect()
    assert [r.resource_name for r in row] == ["a b\rc", None, None]
    assert row[0].is_decision and row[0].principal == "User:x" and row[0].at is not None


def test_log_ingest_keeps_the_lowest_line_id_whenever_it_lands(spark, tmp_dir):
    line = (
        "[2026-06-03 14:00:00,001] INFO Principal = User:x is Denied Operation = Write from host = 192.0.2.7 "
        "on resource = Topic:LITERAL:a (kafka.authorizer.logger)"
    )
    schema = "line_id long, broker string, file string, line string"
    for line_id in (9, 5, 7):
        spark.createDataFrame([(line_id, "b", "f", line)], schema).write.mode("append").parquet(f"{tmp_dir}/in")
        J.await_job(J.ingest_log(spark.readStream.schema(schema).parquet(f"{tmp_dir}/in"), f"{tmp_dir}/t", f"{tmp_dir}/c"))
    assert [r.line_id for r in J.read_ingested_log(spark, f"{tmp_dir}/t").collect()] == [5]


def leave_dead_attempt(folder, rows):
    """What a writer leaves that died halfway: some files of a first batch, never published."""
    rows.limit(3).write.parquet(f"{folder}/_attempts/batch=0-dead")


def test_jobs_restart_after_a_crash_in_the_first_batch(spark, small_tables, tmp_dir):
    rows = spark.range(9)
    jobs = {
        "target-topic": (streams.upper_copy_job, "copy"), "state/tagged": (streams.tag_reduce_job, "reduce"),
        "routes/accepted": (streams.stream_enforce, "enforce"), "decisions/rows": (streams.stream_log_ingest, "log"),
        "tables/changes": (streams.compact_table_stream, "compact"),
    }
    for folder, (job, name) in jobs.items():
        leave_dead_attempt(f"{tmp_dir}/{name}/{folder}", rows)
        assert same(job(spark, small_tables, work_dir=f"{tmp_dir}/{name}"), job(spark, small_tables)), name


def test_upper_copy_drops_copies_landed_later(spark, small_tables, tmp_dir):
    src = read_table(spark, small_tables, "topic_records").where("topic = 'source-topic'")
    landing = f"{tmp_dir}/landing"
    src.write.mode("append").parquet(landing)
    J.await_job(J.upper_copy(spark.readStream.schema(src.schema).parquet(landing), f"{tmp_dir}/t", f"{tmp_dir}/c"))
    # the same segment landed again, long after: its records are copies
    src.where("offset < 40").write.mode("append").parquet(landing)
    J.await_job(J.upper_copy(spark.readStream.schema(src.schema).parquet(landing), f"{tmp_dir}/t", f"{tmp_dir}/c"))
    out = J.read_upper_copy(spark, f"{tmp_dir}/t")
    assert out.count() == src.select("partition", "offset").distinct().count()
    assert out.select("source_partition", "source_offset").distinct().count() == out.count()
