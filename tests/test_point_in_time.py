"""Decisions with the rules in force at each request's own time.

Tables are made up for the test; only the shapes match the landed tables.
"""

import datetime as dt
import os

from keyflow.plans import access

T = dt.datetime(2026, 6, 1)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_rules_apply_from_their_own_time(spark, tmp_dir):
    hour = dt.timedelta(hours=1)
    write(spark, tmp_dir, "acl_declarations",
          [(1, T + 2 * hour, "main", "User:a", "Allow", "*", ["Read"], [{"type": "Topic", "name": "t"}], "LITERAL")],
          "decl_id long, declared_at timestamp, scope string, principal string, permission string, host string, "
          "operations array<string>, resources array<struct<type:string,name:string>>, pattern_type string")
    write(spark, tmp_dir, "role_binding_log",
          [(1, T + hour, "create", "main", "User:b", "DeveloperRead", "Topic:t", "LITERAL"),
           (2, T + 3 * hour, "delete", "main", "User:b", "DeveloperRead", "Topic:t", "LITERAL"),
           (3, T + 5 * hour, "create", "main", "User:b", "DeveloperRead", "Topic:t", "LITERAL")],
          "seq long, issued_at timestamp, action string, scope string, principal string, role string, "
          "resource string, pattern_type string")
    write(spark, tmp_dir, "role_operations", [("DeveloperRead", "Topic", "Read")],
          "role string, resource_type string, operation string")
    write(spark, tmp_dir, "directory_groups", [("g", ["uid=c"])], "group_name string, members array<string>")
    write(spark, tmp_dir, "super_users", [("User:root", "main")], "principal string, scope string")
    requests = [
        (1, T + hour, "User:a"),       # before the declaration
        (2, T + 2 * hour, "User:a"),   # at the declaration
        (3, T, "User:b"),              # before the binding
        (4, T + 2 * hour, "User:b"),   # while bound
        (5, T + 4 * hour, "User:b"),   # after the delete
        (6, T + 6 * hour, "User:b"),   # restored
        (7, T, "User:root"),
    ]
    write(spark, tmp_dir, "access_requests",
          [(i, ts, "main", p, "h", "Topic", "t", "Read") for i, ts, p in requests],
          "request_id long, timestamp timestamp, scope string, principal string, host string, resource_type string, "
          "resource_name string, operation string")
    got = {r["request_id"]: r["reason"] for r in access.point_in_time_authorize(spark, tmp_dir).collect()}
    assert got == {1: "no_grant", 2: "grant", 3: "no_grant", 4: "grant", 5: "no_grant", 6: "grant", 7: "super_user"}
    now = {r["request_id"]: r["reason"] for r in access.access_check_job(spark, tmp_dir).collect()}
    assert now == {1: "grant", 2: "grant", 3: "grant", 4: "grant", 5: "grant", 6: "grant", 7: "super_user"}
