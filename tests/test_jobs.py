"""Batch jobs that leave tables behind can run again without duplicating work."""

import os

from pyspark.sql import functions as F

from keyflow.plans import access
from keyflow.sources.versioned import latest_version


def test_access_check_appends_only_new_decisions(spark, small_tables, tmp_dir):
    first = access.access_check_job(spark, small_tables, out_dir=tmp_dir)
    n = first.count()
    second = access.access_check_job(spark, small_tables, out_dir=tmp_dir)
    assert second.count() == n == spark.read.parquet(f"{small_tables}/access_requests.parquet").count()
    days = {d.name for d in os.scandir(f"{tmp_dir}/decisions") if d.name.startswith("day=")}
    assert len(days) >= 14


def test_role_setup_folds_only_newer_commands(spark, small_tables, tmp_dir):
    once = access.role_setup_job(spark, small_tables, out_dir=tmp_dir)
    again = access.role_setup_job(spark, small_tables, out_dir=tmp_dir)
    fresh = access.role_setup_job(spark, small_tables)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, again.collect())) == sorted(map(tuple, fresh.collect()))


def test_grants_table_is_republished_as_a_new_version(spark, small_tables, tmp_dir):
    a = access.acl_setup_job(spark, small_tables, out_dir=tmp_dir)
    first = latest_version(spark, f"{tmp_dir}/grants")
    b = access.acl_setup_job(spark, small_tables, out_dir=tmp_dir)
    second = latest_version(spark, f"{tmp_dir}/grants")
    assert first != second
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rejected = spark.read.parquet(latest_version(spark, f"{tmp_dir}/rejected_declarations"))
    assert rejected.where(F.col("reason").isNull()).count() == 0
