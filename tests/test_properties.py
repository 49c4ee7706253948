"""Properties over generated inputs: closed forms, gapless tags, codecs, monotone access.

All generated keys, payloads, principals and topics are made up for the tests.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators import access as A
from keyflow.operators import privilege as P

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ENVELOPE = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestamp_type int"

record = st.tuples(
    st.integers(0, 3),
    st.one_of(st.none(), st.sampled_from([b"k1", b"k2", b"", b"K1", b"k1 "])),
    st.one_of(st.none(), st.text(alphabet="ab-7 ß", max_size=4).map(str.encode)),
)


def envelope(spark, rows):
    seen = set()
    out = []
    for i, (p, k, v) in enumerate(rows):
        offset = i // 2
        if (p, offset) in seen:
            continue
        seen.add((p, offset))
        out.append(("t", p, offset, bytearray(k) if k is not None else None, bytearray(v) if v is not None else None, None, 0))
    return spark.createDataFrame(out, ENVELOPE)


@SETTINGS
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=10))
def test_long_keys_round_trip(spark, values):
    from keyflow.functions.codecs import long_from_be_bytes, long_to_be_bytes

    df = spark.createDataFrame([(v,) for v in values], "v long")
    back = df.select(long_from_be_bytes(long_to_be_bytes(F.col("v"))).alias("b")).collect()
    assert [r["b"] for r in back] == values


@SETTINGS
@given(st.lists(st.binary(max_size=6), min_size=1, max_size=10))
def test_valid_text_round_trips(spark, blobs):
    from keyflow.functions.codecs import utf8_text, utf8_valid

    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "b binary")
    for r, b in zip(df.select(utf8_text("b").alias("t"), utf8_valid("b").alias("ok")).collect(), blobs):
        assert r["t"] == b.decode("utf-8", "replace")
        if r["ok"]:
            assert r["t"].encode() == b


grant = st.tuples(
    st.sampled_from(["User:a", "User:b"]),
    st.sampled_from(["Topic", "Group", "Cluster"]),
    st.sampled_from(["*", "in", "in-1", "out", "kafka-cluster", ""]),
    st.sampled_from(["LITERAL", "PREFIXED"]),
    st.sampled_from(["Read", "Write", "Describe", "Create", "All", "Delete"]),
)
request = st.tuples(
    st.sampled_from(["User:a", "User:b"]),
    st.sampled_from(["Topic", "Group", "Cluster"]),
    st.one_of(st.none(), st.sampled_from(["in", "in-12", "out", "x"])),
    st.sampled_from(["Read", "Write", "Describe", "Create", "Alter"]),
)


def grants_df(spark, rows):
    return spark.createDataFrame([("main", *g) for g in rows], "scope string, principal string, resource_type string, "
                                 "pattern string, pattern_type string, operation string")


def requests_df(spark, rows):
    return spark.createDataFrame(
        [(i, None, "main", p, "h", t, n, op) for i, (p, t, n, op) in enumerate(rows)],
        "request_id long, timestamp timestamp, scope string, principal string, host string, resource_type string, "
        "resource_name string, operation string")


@SETTINGS
@given(st.lists(grant, max_size=6), grant, st.lists(request, min_size=1, max_size=8))
def test_adding_a_grant_never_revokes(spark, held, extra, reqs):
    su = spark.createDataFrame([], "principal string, scope string")
    req = requests_df(spark, reqs)
    before = {r["request_id"]: r["allowed"] for r in A.decide(req, grants_df(spark, held or [extra]), su).collect()}
    after = {r["request_id"]: r["allowed"] for r in A.decide(req, grants_df(spark, (held or [extra]) + [extra]), su).collect()}
    assert all(after[i] for i, ok in before.items() if ok)


@SETTINGS
@given(st.lists(grant, min_size=1, max_size=7), st.lists(request, min_size=1, max_size=8))
def test_minimized_grants_allow_the_same(spark, held, reqs):
    su = spark.createDataFrame([], "principal string, scope string")
    req = requests_df(spark, reqs)
    g = grants_df(spark, held)
    kept = P.minimize_grants(g).drop("covers")
    full = {r["request_id"]: r["allowed"] for r in A.decide(req, g, su).collect()}
    small = {r["request_id"]: r["allowed"] for r in A.decide(req, kept, su).collect()}
    assert full == small


def test_removing_a_minimum_acl_denies_a_need(spark):
    apps = spark.createDataFrame([("APP", "stream", "main", "User:alice", ["in"], ["out"], None, None)],
                                 "app_id string, kind string, scope string, principal string, sources array<string>, "
                                 "sinks array<string>, side_topics array<string>, consumer_groups array<string>")
    needed = [tuple(r) for r in P.minimum_acls(spark, apps).collect()]
    needs = requests_df(spark, [("User:alice", "Topic", "in", "Read"), ("User:alice", "Topic", "out", "Write"),
                                ("User:alice", "Topic", "APP-x-changelog", "Create"),
                                ("User:alice", "Group", "APP", "Read")])
    su = spark.createDataFrame([], "principal string, scope string")
    schema = "scope string, principal string, resource_type string, pattern string, pattern_type string, operation string"
    assert all(r["allowed"] for r in A.decide(needs, spark.createDataFrame(needed, schema), su).collect())
    for i in range(len(needed)):
        rest = spark.createDataFrame(needed[:i] + needed[i + 1:], schema)
        assert not all(r["allowed"] for r in A.decide(needs, rest, su).collect())


def test_of_any_name_and_an_empty_prefix_any_name_is_kept(spark):
    schema = "scope string, principal string, resource_type string, pattern string, pattern_type string, operation string"
    held = [("main", "User:alice", "Topic", "", "PREFIXED", "Read"), ("main", "User:alice", "Topic", "*", "LITERAL", "Read")]
    kept = P.minimize_grants(spark.createDataFrame(held, schema)).collect()
    assert [r["pattern"] for r in kept] == ["*"]
