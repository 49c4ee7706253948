"""Access rules on small hand-made tables.

All principals, topics and rule rows here are made up for the tests.
"""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from keyflow.operators import access as A
from keyflow.operators import graphs as Gr
from keyflow.operators import privilege as P
from keyflow.session import run_folder

DECLS = ("decl_id long, declared_at timestamp, scope string, principal string, permission string, host string, "
         "operations array<string>, resources array<struct<type:string,name:string>>, pattern_type string")
REQS = ("request_id long, timestamp timestamp, scope string, principal string, host string, resource_type string, "
        "resource_name string, operation string")
APPS = ("app_id string, kind string, scope string, principal string, sources array<string>, sinks array<string>, "
        "side_topics array<string>, consumer_groups array<string>")
LOG = "seq long, issued_at timestamp, action string, scope string, principal string, role string, resource string, pattern_type string"
T0 = dt.datetime(2026, 6, 1)


def decl(spark, rows):
    return spark.createDataFrame(
        [(i, T0, "main", p, perm, host, ops, [{"type": t, "name": n} for t, n in res] if res is not None else None, pt)
         for i, (p, ops, res, pt, perm, host) in enumerate(rows)],
        DECLS,
    )


def stream_app_declarations(spark):
    A_ = ("User:alice", "Allow", "*")
    return decl(spark, [
        ("User:kafka", ["All"], [("Cluster", "kafka-cluster")], "LITERAL", "Allow", "*"),
        ("User:alice", ["Read", "Describe"], [("Topic", "source-topic")], "LITERAL", *A_[1:]),
        ("User:alice", ["Write"], [("Topic", "source-topic")], "LITERAL", *A_[1:]),
        ("User:alice", ["Write"], [("Topic", "target-topic")], "LITERAL", *A_[1:]),
        ("User:alice", ["Describe"], [("Topic", "source-topic")], "LITERAL", *A_[1:]),
        ("User:alice", ["Read"], [("Topic", "target-topic"), ("Group", "*")], "LITERAL", *A_[1:]),
        (" User:alice", [" all"], [("Topic", "APP"), ("Group", "APP")], "PREFIXED", *A_[1:]),
        ("User:bob", ["Write"], [("Topic", "target-topic")], None, "Deny", "*"),
        ("User:*", ["Read"], [("Topic", "x")], None, "Allow", "*"),
        ("User:carol", ["Read"], [("Topic", "x")], None, "Allow", "10.0.0.1"),
        ("User:carol", ["Fly"], [("Topic", "x")], None, "Allow", "*"),
        ("User:carol", ["Read"], [], None, "Allow", "*"),
    ])


def requests(spark, rows):
    return spark.createDataFrame(
        [(i, T0, scope, p, "h", t, n, op) for i, (scope, p, t, n, op) in enumerate(rows)], REQS
    )


def test_declarations_expand_and_reject(spark):
    decls = stream_app_declarations(spark)
    grants = A.acl_grants(decls)
    assert grants.count() == 9
    dup = grants.where("operation = 'Describe'").first()
    assert dup["declarations"] == 2
    assert grants.where("principal = 'User:alice' and pattern = 'APP'").select("operation").distinct().collect()[0][0] == "All"
    rejected = {r["decl_id"]: r["reason"] for r in A.rejected_declarations(decls).collect()}
    assert rejected == {7: "not_allow", 8: "wildcard_principal", 9: "host_restricted", 10: "unknown_operation",
                        11: "no_resource"}


def test_acl_decisions(spark):
    grants = A.acl_grants(stream_app_declarations(spark))
    su = spark.createDataFrame([("User:kafka", "main")], "principal string, scope string")
    req = requests(spark, [
        ("main", "User:alice", "Topic", "target-topic", "Write"),
        ("main", "User:bob", "Topic", "target-topic", "Write"),
        ("main", "User:alice", "Topic", "APP-foo-changelog", "Create"),
        ("main", "User:alice", "Topic", "target-topic", "Describe"),
        ("main", "User:kafka", "Topic", "anything", "Delete"),
        ("main", "User:alice", "Topic", "AP", "Create"),
        ("main", "User:alice", "Group", "any-group", "Read"),
        ("main", "User:alice", "Cluster", None, "Describe"),
        ("other", "User:alice", "Topic", "target-topic", "Write"),
    ])
    got = {r["request_id"]: (r["allowed"], r["reason"]) for r in A.decide(req, grants, su).collect()}
    assert got == {
        0: (True, "grant"), 1: (False, "no_grant"), 2: (True, "grant"), 3: (True, "grant"),
        4: (True, "super_user"), 5: (False, "no_grant"), 6: (True, "grant"), 7: (False, "no_grant"),
        8: (False, "no_grant"),
    }


def test_cluster_create_allows_topic_creation(spark):
    grants = A.acl_grants(decl(spark, [("User:ANONYMOUS", ["Create"], [("Cluster", "kafka-cluster")], "LITERAL", "Allow", "*")]))
    req = requests(spark, [("main", "User:ANONYMOUS", "Topic", "_metrics", "Create"),
                           ("main", "User:ANONYMOUS", "Topic", "_metrics", "Write")])
    su = spark.createDataFrame([], "principal string, scope string")
    got = {r["request_id"]: r["allowed"] for r in A.decide(req, grants, su).collect()}
    assert got == {0: True, 1: False}
    pairs = A.match_requests(req, grants).select("request_id", "rule_resource_type").collect()
    assert [(r[0], r[1]) for r in pairs] == [(0, "Cluster")]


def test_large_rules_take_the_tuple_path(spark, monkeypatch):
    grants = A.acl_grants(stream_app_declarations(spark))
    su = spark.createDataFrame([], "principal string, scope string")
    req = requests(spark, [("main", "User:alice", "Topic", "target-topic", "Write"),
                           ("main", "User:alice", "Topic", "target-topic", "Write"),
                           ("main", "User:bob", "Topic", None, "Write")])
    small = {r["request_id"]: r["allowed"] for r in A.decide(req, grants, su).collect()}
    monkeypatch.setattr(A, "MAX_BROADCAST_RULES", 0)
    large = {r["request_id"]: r["allowed"] for r in A.decide(req, grants, su).collect()}
    assert small == large == {0: True, 1: True, 2: False}


def test_least_privilege_statuses(spark):
    grants = A.acl_grants(stream_app_declarations(spark)).where("principal = 'User:alice'")
    apps = spark.createDataFrame([("APP", "stream", "main", "User:alice", ["source-topic"], ["target-topic"], None, None)], APPS)
    needed = P.minimum_acls(spark, apps)
    assert needed.count() == 4
    got = {(r["resource_type"], r["pattern"], r["operation"]): r["status"] for r in P.privilege_report(grants, needed).collect()}
    assert got == {
        ("Topic", "source-topic", "Read"): "required",
        ("Topic", "source-topic", "Describe"): "redundant",
        ("Topic", "source-topic", "Write"): "excess",
        ("Topic", "target-topic", "Write"): "required",
        ("Topic", "target-topic", "Read"): "excess",
        ("Group", "*", "Read"): "excess",
        ("Topic", "APP", "All"): "required",
        ("Group", "APP", "All"): "required",
    }
    scores = P.privilege_scores(P.privilege_report(grants, needed), apps).first()
    assert (scores["required"], scores["redundant"], scores["excess"], scores["missing"], scores["least"]) == (4, 1, 3, 0, False)


def test_stream_app_role_bindings_are_eight(spark):
    apps = spark.createDataFrame([("APP", "stream", "main", "User:zoidberg", ["source-topic"], ["target-topic"], None, None)], APPS)
    rows = P.minimum_role_bindings(spark, apps).collect()
    assert len(rows) == 8
    assert {(r["role"], r["resource"], r["pattern_type"]) for r in rows if r["pattern_type"] == "LITERAL"} == {
        ("DeveloperRead", "Topic:source-topic", "LITERAL"), ("DeveloperWrite", "Topic:target-topic", "LITERAL")}


def test_minimize_keeps_an_equivalent_set(spark):
    grants = A.acl_grants(stream_app_declarations(spark)).where("principal = 'User:alice'")
    kept = {(r["pattern"], r["operation"]): r["covers"] for r in P.minimize_grants(grants).collect()}
    assert ("source-topic", "Describe") not in kept
    assert kept[("source-topic", "Read")] == 1


def binding_log(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(hours=seq), action, "main", p, role, res, pt) for seq, action, p, role, res, pt in rows], LOG
    )


def test_bindings_fold_and_churn(spark):
    log = binding_log(spark, [
        (1, "create", "User:zoidberg", "DeveloperRead", "Topic:source-topic", "LITERAL"),
        (2, "create", "User:zoidberg", "DeveloperRead", "Topic:source-topic", "LITERAL"),
        (3, "delete", "User:fry", "DeveloperRead", "Topic:foo", "LITERAL"),
        (4, "create", "User:fry", "ResourceOwner", "Topic:zaragoza.", "PREFIXED"),
        (5, "delete", "User:fry", "ResourceOwner", "Topic:zaragoza.", "PREFIXED"),
        (6, "create", "User:fry", "ResourceOwner", "Topic:zaragoza.", "PREFIXED"),
        (7, "create", "User:hermes", "SystemAdmin", None, None),
        (8, "create", "User:amy", "developerread", "Topic:x", "LITERAL"),
    ])
    current = {(r["principal"], r["role"]): r["since_seq"] for r in A.binding_state(log).collect()}
    assert current == {("User:zoidberg", "DeveloperRead"): 1, ("User:fry", "ResourceOwner"): 6,
                       ("User:hermes", "SystemAdmin"): 7, ("User:amy", "developerread"): 8}
    # folding in two steps gives the same table
    first = A.binding_state(log.where("seq <= 4"))
    second = A.binding_state(log.where("seq > 4"), first)
    assert {(r["principal"], r["role"]): r["since_seq"] for r in second.collect()} == current


def test_role_grants_and_decisions(spark):
    ops = spark.createDataFrame([("DeveloperRead", "Topic", "Read"), ("DeveloperRead", "Topic", "Describe"),
                                 ("ResourceOwner", "Topic", "All"), ("SystemAdmin", "Cluster", "All"),
                                 ("SystemAdmin", "Topic", "All")], "role string, resource_type string, operation string")
    log = binding_log(spark, [
        (1, "create", "User:zoidberg", "DeveloperRead", "Topic:source-topic", "LITERAL"),
        (2, "create", "User:zoidberg", "ResourceOwner", "Topic:zaragoza.", "PREFIXED"),
        (3, "create", "User:hermes", "SystemAdmin", None, None),
        (4, "create", "User:amy", "developerread", "Topic:x", "LITERAL"),
    ])
    grants = A.role_grant_table(A.binding_state(log), ops)
    assert grants.where("principal = 'User:amy'").count() == 0
    assert grants.where("principal = 'User:hermes' and pattern = '*'").count() == 2
    su = spark.createDataFrame([("User:professor", "main")], "principal string, scope string")
    req = requests(spark, [
        ("main", "User:fry", "Topic", "foo", "Create"),
        ("main", "User:professor", "Topic", "source-topic", "Create"),
        ("main", "User:zoidberg", "Topic", "source-topic", "Write"),
        ("main", "User:zoidberg", "Topic", "zaragoza.a", "Write"),
        ("main", "User:zoidberg", "Topic", "zaragozaXa", "Write"),
        ("main", "User:hermes", "Topic", "anything", "Alter"),
    ])
    got = {r["request_id"]: r["allowed"] for r in A.decide(req, grants, su).collect()}
    assert got == {0: False, 1: True, 2: False, 3: True, 4: False, 5: True}


def test_group_members_get_group_grants(spark):
    groups = spark.createDataFrame([
        ("devs", [" UID=barnie, ou=people,dc=corp", "uid=alice,ou=people", "uid=alice,ou=people", "cn=ops,ou=groups"]),
        ("ops", ["uid=charlie,ou=people"]),
        ("empty", None),
    ], "group_name string, members array<string>")
    members = {(r["group_name"], r["principal"]) for r in A.group_user_members(groups).collect()}
    assert members == {("devs", "User:barnie"), ("devs", "User:alice"), ("ops", "User:charlie")}
    grants = A.acl_grants(decl(spark, [("Group:devs", ["Read", "Write"], [("Topic", "test-topic")], "LITERAL", "Allow", "*")]))
    given = A.member_grants(grants, A.group_user_members(groups))
    su = spark.createDataFrame([], "principal string, scope string")
    req = requests(spark, [("main", "User:barnie", "Topic", "test-topic", "Write"),
                           ("main", "User:alice", "Topic", "test-topic", "Read"),
                           ("main", "User:charlie", "Topic", "test-topic", "Write")])
    got = {r["request_id"]: r["allowed"] for r in A.decide(req, grants.select(*A.GRANT_COLS).unionByName(given.select(*A.GRANT_COLS)), su).collect()}
    assert got == {0: True, 1: True, 2: False}
    closure = {(r["group_name"], r["principal"]): r["depth"]
               for r in Gr.group_closure(A.group_user_members(groups), A.group_group_members(groups)).collect()}
    assert closure == {("devs", "User:barnie"): 0, ("devs", "User:alice"): 0, ("devs", "User:charlie"): 1,
                       ("ops", "User:charlie"): 0}


def test_group_cycles_end(spark):
    groups = spark.createDataFrame([("a", ["cn=b", "uid=u1"]), ("b", ["cn=c"]), ("c", ["cn=a", "uid=u3"])],
                                   "group_name string, members array<string>")
    closure = {(r["group_name"], r["principal"]): r["depth"]
               for r in Gr.group_closure(A.group_user_members(groups), A.group_group_members(groups)).collect()}
    assert closure == {("a", "User:u1"): 0, ("a", "User:u3"): 2, ("b", "User:u3"): 1, ("b", "User:u1"): 2,
                       ("c", "User:u3"): 0, ("c", "User:u1"): 1}


def test_flow_graphs(spark):
    apps = spark.createDataFrame([
        ("a", "stream", "main", "User:a", ["t0"], ["t1"], None, None),
        ("b", "stream", "main", "User:b", ["t1"], ["t2"], None, None),
        ("c", "stream", "main", "User:c", ["t2"], ["t1"], None, None),
        ("d", "stream", "main", "User:d", None, ["t9"], None, None),
        ("e", "stream", "main", "User:e", ["t0"], None, None, None),
    ], APPS)
    comps = {r["app_id"]: (r["component"], r["size"]) for r in Gr.flow_components(apps).collect()}
    assert comps == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}
    reach = {(r["topic"], r["app_id"]): r["hops"] for r in Gr.downstream(apps).collect()}
    assert reach == {("t0", "a"): 1, ("t0", "e"): 1, ("t0", "b"): 2, ("t0", "c"): 3,
                     ("t1", "b"): 1, ("t1", "c"): 2, ("t2", "c"): 1, ("t2", "b"): 2}


def test_many_sources_travel_as_bits(spark):
    topics = [f"t{i}" for i in range(1500)]
    apps = spark.createDataFrame([
        ("a", "stream", "main", "User:a", topics, ["u1"], None, None),
        ("b", "stream", "main", "User:b", ["u1"], ["u2"], None, None),
        ("c", "stream", "main", "User:c", ["u2"], ["t7"], None, None),
    ], APPS)
    seen = set(glob.glob(run_folder(spark, "fewest_hops").rsplit("/", 1)[0].removeprefix("file:") + "/*"))
    reach = {(r["topic"], r["app_id"]): r["hops"] for r in Gr.downstream(apps).collect()}
    chain = {("u1", "b"): 1, ("u1", "c"): 2, ("u1", "a"): 3, ("u2", "c"): 1, ("u2", "a"): 2, ("u2", "b"): 3}
    assert reach == chain | {(t, app): hops for t in topics for app, hops in (("a", 1), ("b", 2), ("c", 3))}
    folder, = set(glob.glob(run_folder(spark, "fewest_hops").rsplit("/", 1)[0].removeprefix("file:") + "/*")) - seen
    assert spark.read.parquet(f"{folder}/reached").where("hops > 0").count() < len(reach) / 50


@pytest.mark.parametrize("pattern,ptype,name,ok", [
    ("*", "LITERAL", "x", True), ("*", "LITERAL", None, True), ("ab", "PREFIXED", "abc", True),
    ("ab", "PREFIXED", "aB", False), ("ab", "LITERAL", "abc", False), ("a.b", "PREFIXED", "aXb", False),
    ("x", "LITERAL", None, False),
])
def test_name_cover(spark, pattern, ptype, name, ok):
    df = spark.createDataFrame([(pattern, ptype, name)], "p string, t string, n string")
    assert df.select(A.name_covers(F.col("p"), F.col("t"), F.col("n"))).first()[0] is ok


def test_request_rates_count_each_window(spark):
    from keyflow.operators.monitoring import request_rates

    base = dt.datetime(2026, 6, 1, 10, 0)
    rows = [("main", "User:a", "Topic", "t", "Read")] * 3 + [("main", "User:a", "Topic", "u", "Read")]
    req = spark.createDataFrame(
        [(i, base + dt.timedelta(minutes=10 * i), s, p, f"h{i % 2}", t, n, op) for i, (s, p, t, n, op) in enumerate(rows)],
        REQS,
    )
    out = {r["window_start"]: (r["requests"], r["resources"], r["hosts"])
           for r in request_rates(req, 3600, 900).collect()}
    # requests at 10:00, 10:10, 10:20 and 10:30; hour windows start every 15 minutes
    assert out[dt.datetime(2026, 6, 1, 10, 0)] == (4, 2, 2)
    assert out[dt.datetime(2026, 6, 1, 9, 15)] == (2, 1, 2)
    assert sum(v[0] for v in out.values()) == 4 * 4
