"""Physical plans: no nested-loop joins, no cartesian products, pushed-down scans."""

import pytest

from keyflow.operators import privilege
from keyflow.plans import access, analytics, records

BATCH_QUERIES = [
    
    
    records.string_codec, records.long_key_codec, records.topic_metrics, records.duplicate_records,
    records.late_records, records.key_skew_report, records.approx_distinct_keys, records.value_size_quantiles,
    access.bindings_current, access.binding_churn, access.group_resolve, access.effective_permissions,
    access.acl_match, access.acl_authorize, access.decision_summary, access.denied_access_report,
    access.observed_needs, access.super_user_activity, access.novel_access_detection,
    access.point_in_time_authorize, access.unused_grants, access.orphan_grants, access.topic_access_list,
    access.minimum_acls, access.minimum_role_bindings, access.app_privilege_scores, access.grant_set_minimize,
    access.prefix_collisions, access.log_decision_mismatch,
    analytics.access_anomaly_model, analytics.role_mining,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_nested_loops(spark, small_tables, query):
    plan = plan_text(query(spark, small_tables))
    assert "NestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def grants(spark, *patterns):
    rows = [("main", "User:a", "Topic", p, "PREFIXED", "Read") for p in patterns]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in privilege.GRANT_COLS))


def test_minimising_grants_gathers_none_in_the_driver(spark):
    minimal = privilege.minimize_grants(grants(spark, "a", "ab", "b"))
    assert "Broadcast" not in plan_text(minimal)
    assert sorted((r.pattern, r.covers) for r in minimal.collect()) == [("a", 1), ("b", 0)]


def test_privilege_report_gathers_no_grants_in_the_driver(spark):
    report = privilege.privilege_report(grants(spark, "a", "ab", "b"), grants(spark, "a", "c"))
    assert "Broadcast" not in plan_text(report)
    assert sorted((r.pattern, r.status) for r in report.collect()) == [("a", "required"), ("ab", "redundant"), ("b", "excess"), ("c", "missing")]


def test_privilege_scores_gather_no_counts_in_the_driver(spark):
    report = privilege.privilege_report(grants(spark, "a", "ab"), grants(spark, "a"))
    apps = spark.createDataFrame([("x", "main", "User:a"), ("y", "main", "User:b")], "app_id string, scope string, principal string")
    scores = privilege.privilege_scores(report, apps)
    assert "Broadcast" not in plan_text(scores)
    assert sorted((r.principal, r.required, r.excess, r.redundant, r.least) for r in scores.collect()) == [
        ("User:a", 1, 0, 1, False), ("User:b", 0, 0, 0, True)
    ]


def test_topic_metrics_copy_no_record_for_each_level(spark, small_tables):
    assert "Expand" not in plan_text(records.topic_metrics(spark, small_tables))


def test_grants_on_all_topics_are_handed_out_in_parts(spark):
    topics = spark.createDataFrame([("a",), ("ab",), ("c",)], "topic string")
    held = grants(spark, "*", "a").unionByName(grants(spark, "ab").replace("User:a", "User:b", "principal"))
    access_list = privilege.topic_access(topics, held)
    assert "SortMergeJoin [part" in plan_text(access_list)
    assert sorted((r.topic, r.principal, r.operation, r.grants) for r in access_list.collect()) == [
        ("a", "User:a", "Read", 2), ("ab", "User:a", "Read", 2), ("ab", "User:b", "Read", 1), ("c", "User:a", "Read", 1)
    ]
