import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyflow.operators import monitoring as M
from keyflow.operators import records as R
from keyflow.plans import records as plans
from tests.models import decode, distinct_records

ENVELOPE = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestamp_type int"


def _records(spark, tables):
    return spark.read.parquet(f"{tables}/topic_records.parquet")


def test_string_codec_golden(spark):
    df = spark.createDataFrame([("t", 0, 0, bytearray(b"k"), bytearray(b"a\xff"), None, 0),
                                ("t", 0, 1, None, bytearray("straße".encode()), None, 0)], ENVELOPE)
    rows = {r["offset"]: r for r in R.decode_records(df).collect()}
    assert rows[0]["value_text"] == "a�" and rows[0]["value_valid"] is False and rows[0]["key_valid"] is True
    assert rows[1]["key_text"] is None and rows[1]["key_valid"] is None
    upper = R.map_values_upper(R.decode_records(df).select(F.col("value_text").alias("value")))
    assert sorted(r["value"] for r in upper.collect()) == ["A�", "STRASSE"]


def test_string_codec_matches_python(spark, tables):
    pdf = distinct_records(_records(spark, tables).toPandas())
    expect = {(r.topic, r.partition, r.offset): (decode(r.key), decode(r.value)) for r in pdf.itertuples()}
    got = {(r["topic"], r["partition"], r["offset"]): (r["key_text"], r["value_text"])
           for r in plans.string_codec(spark, tables).collect()}
    assert got == expect


def test_long_key_codec_golden(spark):
    keys = [bytes.fromhex("0000018BCFE56800"), bytes.fromhex("FFFFFFFFFFFFFFFE"), b"\x00\x01\x02\x03"]
    df = spark.createDataFrame([("p", 0, i, bytearray(k), None, None, 1) for i, k in enumerate(keys)], ENVELOPE)
    rows = sorted((r["offset"], r["key_long"], r["status"]) for r in R.decode_long_keys(df).collect())
    assert rows == [(0, 1700000000000, "ok"), (1, -2, "ok"), (2, None, "bad_length")]


def test_console_split(spark):
    lines = ["k:v", "k:a:b", ":v", "k:", "k", "", "k:v\r"]
    df = spark.createDataFrame([(i, "t", line) for i, line in enumerate(lines)], "line_id long, topic string, line string")
    got = {r["line_id"]: (r["key"], r["value"]) for r in R.split_console_lines(df).where("_parsed").collect()}
    assert got == {0: ("k", "v"), 1: ("k", "a:b"), 2: ("", "v"), 3: ("k", ""), 6: ("k", "v\r")}


def test_record_validation_partitions_the_input(spark, tables):
    out = plans.record_validation(spark, tables).toPandas()
    assert len(out) == _records(spark, tables).count()
    clean = out[out["reason"].isna()]
    assert not clean.duplicated(["topic", "partition", "offset"]).any()
    copies = out.groupby(["topic", "partition", "offset"]).size()
    assert int((out["reason"] == "duplicate_row").sum()) == int((copies - 1).sum())


def test_topic_metrics_laws(spark, tables):
    m = plans.topic_metrics(spark, tables).toPandas()
    parts = m[m["partition"].notna() & m["topic"].notna()]
    topics = m[m["partition"].isna() & m["topic"].notna()].set_index("topic")
    overall = m[m["topic"].isna()].iloc[0]
    for col in ("records", "bytes", "null_keys"):
        summed = parts.groupby("topic")[col].sum().sort_index()
        assert summed.tolist() == topics[col].sort_index().tolist()
        assert topics[col].sum() == overall[col]
    pdf = distinct_records(_records(spark, tables).toPandas())
    assert overall["records"] == len(pdf)
    assert overall["distinct_keys"] == pdf["key"].dropna().map(bytes).nunique()


def test_duplicates_match_brute_force(spark, tables):
    pdf = distinct_records(_records(spark, tables).toPandas())
    pdf["k"] = pdf["key"].map(lambda b: None if b is None else bytes(b))
    pdf["v"] = pdf["value"].map(lambda b: None if b is None else bytes(b))
    expect = {}
    for key, g in pdf.groupby(["topic", "partition", "k", "v", "timestamp"], dropna=False):
        if len(g) > 1:
            offs = sorted(g["offset"])
            expect[(key[0], key[1], offs[0])] = (len(g) - 1, offs)
    got = {(r["topic"], r["partition"], r["first_offset"]): (r["copies"], list(r["offsets"]))
           for r in plans.duplicate_records(spark, tables).collect()}
    assert got == expect


@pytest.mark.parametrize("remainders", [M.HASH_REMAINDERS, 1])
def test_duplicates_among_nulls_and_copies(spark, monkeypatch, remainders):
    monkeypatch.setattr(M, "HASH_REMAINDERS", remainders)
    at = dt.datetime(2026, 6, 3)
    rows = [("t", 0, 1, b"k", b"v"), ("t", 0, 3, b"k", b"v"), ("t", 0, 2, b"k", b"v"), ("t", 0, 3, b"k", b"v"), ("t", 1, 4, b"k", b"v"),
            ("t", 0, 5, None, b"v"), ("t", 0, 6, None, b"v"), ("t", 0, 7, b"v", None), ("t", 0, 8, b"", None), ("t", 0, 9, b"", b""),
            ("t", 2, 1, b"x", b"y"), ("t", 2, 1, b"x", b"y"), ("t", 2, None, b"x", b"y"), ("t", None, 1, b"k", b"v"), ("t", None, 2, b"k", b"v")]
    records = spark.createDataFrame([(*r, at, 0) for r in rows], ENVELOPE)
    got = sorted((r.first_offset, r.partition, r.key, r.copies, r.offsets) for r in M.duplicate_records(records).collect())
    assert got == [(1, 0, b"k", 2, [1, 2, 3]), (5, 0, None, 1, [5, 6])]


def test_duplicates_shuffle_all_records_once(spark, small_tables):
    plan = plans.duplicate_records(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    # Hashes of all records, their remainders, then suspects by place and by content.
    assert plan.count("Exchange hashpartitioning") == 4
    assert "SortMergeJoin" not in plan


def test_late_records_match_brute_force(spark, tables):
    pdf = distinct_records(_records(spark, tables).toPandas()).sort_values(["topic", "partition", "offset"])
    pdf["high"] = pdf.groupby(["topic", "partition"])["timestamp"].transform(lambda s: s.cummax().shift(1))
    late = pdf[(pdf["high"] - pdf["timestamp"]) > pd.Timedelta(minutes=5)]
    expect = {(r.topic, r.partition, r.offset) for r in late.itertuples()}
    got = plans.late_records(spark, tables).toPandas()
    assert {(r.topic, r.partition, r.offset) for r in got.itertuples()} == expect
    from keyflow.operators.monitoring import late_records as late_op
    small = late_op(_records(spark, tables), 300).toPandas()
    assert len(small) == len(got)


def test_key_skew_matches_brute_force(spark, tables):
    pdf = distinct_records(_records(spark, tables).toPandas())
    pdf = pdf[pdf["key"].notna()].copy()
    pdf["k"] = pdf["key"].map(bytes)
    counts = pdf.groupby(["topic", "k"]).size().rename("n").reset_index()
    counts = counts.sort_values(["topic", "n", "k"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("topic").cumcount() + 1
    top = counts[counts["rank"] <= 10]
    expect = {(r.topic, r.rank): (r.k, r.n) for r in top.itertuples()}
    got = {(r["topic"], r["rank"]): (bytes(r["key"]), r["records"]) for r in plans.key_skew_report(spark, tables).collect()}
    assert got == expect


def test_sketches_meet_their_bounds(spark, tables):
    pdf = distinct_records(_records(spark, tables).toPandas())
    keyed = pdf[pdf["key"].notna()].copy()
    keyed["k"] = keyed["key"].map(bytes)
    exact = keyed.groupby(["topic", "partition"])["k"].nunique()
    for r in plans.approx_distinct_keys(spark, tables).collect():
        e = exact[(r["topic"], r["partition"])]
        assert abs(r["estimate"] - e) <= max(0.05 * e, 5)
    phi, eps = 0.01, 0.001
    f = keyed.groupby(["topic", "k"]).size()
    n = keyed.groupby("topic").size()
    got = {(r["topic"], bytes(r["key"])): r["estimated_records"] for r in plans.heavy_keys_approx(spark, tables).collect()}
    for (topic, k), c in f.items():
        if c >= phi * n[topic]:
            assert (topic, k) in got
    for (topic, k), est in got.items():
        assert f[(topic, k)] >= (phi - eps) * n[topic]
        assert f[(topic, k)] - eps * n[topic] <= est <= f[(topic, k)]


def test_sketches_of_many_partitions_can_be_sorted_instead_of_held(spark):
    rows = [("t", 0, i, bytearray(k)) for i, k in enumerate([b"", b"a", b"a"])] + [("t", 1, 0, bytearray(b""))]
    out = M.approx_distinct_keys(spark.createDataFrame(rows, "topic string, partition int, offset long, key binary"))
    assert "ObjectHashAggregate" in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.partition, r.estimate, r.records) for r in out.collect()) == [(0, 2.0, 3), (1, 1.0, 1)]


def test_heavy_key_summaries_hold_one_topic_at_a_time():
    batches = [pd.DataFrame({"topic": [t] * 3, "key": [b"a", b"a", b"b"]}) for t in ("s", "t", "u")]
    seen = []
    summaries = M._misra_gries_partition(1)(seen.append(b) or b for b in batches)
    first = next(s for s in summaries if len(s))
    assert len(seen) == 2 and first.values.tolist() == [["s", b"a", 1]]
    assert [t for s in summaries for t in s["topic"]] == ["t", "u"]


def test_value_size_quantiles_meet_rank_bounds(spark, tables):
    pdf = distinct_records(_records(spark, tables).toPandas())
    pdf = pdf[pdf["value"].notna()].copy()
    pdf["size"] = pdf["value"].map(len)
    for r in plans.value_size_quantiles(spark, tables).collect():
        sizes = sorted(pdf.loc[pdf["topic"] == r["topic"], "size"])
        assert r["values"] == len(sizes) and r["max_bytes"] == sizes[-1]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for s in sizes if s < got) + 1
            hi = sum(1 for s in sizes if s <= got)
            target = q * len(sizes)
            assert lo - 0.01 * len(sizes) - 1 <= target <= hi + 0.01 * len(sizes) + 1


def test_replay_lines(spark):
    df = spark.createDataFrame([("t", 0, 0, None, bytearray(b"v\tw"), None, 0), ("t", 0, 1, bytearray(b"k"), None, None, 0)],
                               ENVELOPE)
    assert [r["line"] for r in R.replay_lines(df, True).orderBy("offset").collect()] == ["null\tv\tw", "k\tnull"]
    assert [r["line"] for r in R.replay_lines(df).orderBy("offset").collect()] == ["v\tw", "null"]


def test_map_values_udf_keeps_coordinates(spark, tables):
    out = plans.map_values_udf(spark, tables)
    assert out.count() == plans.string_codec(spark, tables).count()
    custom = plans.map_values_udf(spark, tables, fn=lambda c: F.length(c))
    assert custom.where(F.col("value").isNull() | (F.col("value") >= 0)).count() == out.count()


def test_windowed_rates_sum_to_records(spark, tables):
    rates = plans.produce_rate_batch(spark, tables)
    total = rates.agg(F.sum("records")).first()[0]
    assert total == distinct_records(_records(spark, tables).select("topic", "partition", "offset").toPandas()).shape[0]
    assert math.isfinite(float(total))
