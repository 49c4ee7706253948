"""Learned views on made-up request logs and grants."""

import datetime as dt

from keyflow.operators import models as Mo
from keyflow.operators.access import GRANT_COLS
from keyflow.plans import access, analytics

REQS = ("request_id long, timestamp timestamp, scope string, principal string, host string, resource_type string, "
        "resource_name string, operation string")


def test_unusual_requests_score_highest(spark):
    # made-up traffic: each service reads its own topic from its own host in office hours
    rows = []
    rid = 0
    for day in range(10):
        for hour in (9, 10, 11, 14):
            for svc in ("svc-a", "svc-b"):
                ts = dt.datetime(2026, 6, 1 + day, hour, 5)
                rows.append((rid, ts, "main", f"User:{svc}", f"10.0.0.{ord(svc[-1])}", "Topic", f"{svc}-in", "Read"))
                rid += 1
    unusual = [
        (9001, dt.datetime(2026, 6, 11, 3, 0), "main", "User:svc-a", "203.0.113.9", "Topic", "payroll", "Delete"),
        (9002, dt.datetime(2026, 6, 11, 4, 0), "main", "User:svc-b", "10.0.0.98", "Topic", "svc-a-in", "Write"),
    ]
    train = spark.createDataFrame(rows, REQS)
    scored = Mo.anomaly_scores(spark.createDataFrame(rows + unusual, REQS), train)
    top = [r["request_id"] for r in scored.orderBy(scored["score"].desc()).limit(2).collect()]
    assert sorted(top) == [9001, 9002]
    typical = scored.where("request_id < 9000").agg({"score": "max"}).first()[0]
    assert all(r["score"] > typical for r in scored.where("request_id > 9000").collect())


GRANTS = "principal string, scope string, resource_type string, pattern string, pattern_type string, operation string"


def test_mined_roles_overlap_and_list_their_bindings(spark):
    # made-up grants: writers hold all that readers hold
    reader, writer = ("Describe", "Read"), ("Describe", "Read", "Write")
    held = {("User:a", "orders"): reader, ("User:b", "orders"): reader, ("User:c", "orders"): reader,
            ("User:a", "bills"): writer, ("User:d", "misc"): writer, ("User:e", "misc"): ("Delete",)}
    rows = [(who, "main", "Topic", topic, "LITERAL", op) for (who, topic), ops in held.items() for op in ops]
    rows += [(f"User:{g}", "main", "Group", "g", "PREFIXED", "All") for g in "ab"] + rows[:2]  # two rows stand twice
    found = Mo.mine_roles(spark.createDataFrame(rows, GRANTS)).collect()
    roles = {r.role: (r.resource_type, tuple(r.operations), r.members, r.new_grants, round(r.share * 15, 6)) for r in found}
    assert roles == {1: ("Topic", reader, 5, 10, 10), 2: ("Group", ("All",), 2, 2, 12), 3: ("Topic", writer, 2, 2, 14)}
    assert {(r.principal, r.pattern) for r in found if r.role == 1} == {k for k, ops in held.items() if "Read" in ops}
    assert len(found) == sum(members for _, _, members, _, _ in roles.values())


def test_no_roles_among_no_grants(spark):
    assert Mo.mine_roles(spark.createDataFrame([], GRANTS)).collect() == []


def test_few_mined_roles_give_most_grants_and_no_new_right(spark, tables):
    held = access.effective_permissions(spark, tables).where("principal like 'User:%'")
    held = {tuple(r) for r in held.select(*GRANT_COLS).collect()}
    found = analytics.role_mining(spark, tables, roles=5).collect()
    given = {tuple({**r.asDict(), "operation": o}[c] for c in GRANT_COLS) for r in found for o in r.operations}
    assert given <= held
    assert len(given) / len(held) == max(r.share for r in found) > 0.5
