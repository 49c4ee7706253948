"""Queries that study the fleet as a whole: group nesting, data flow, behaviour, roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import access as A
from keyflow.operators import graphs as Gr
from keyflow.operators import models as Mo
from keyflow.plans.access import effective_permissions
from keyflow.sources.tables import read_table


def group_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user reachable from each directory group through nested groups, with the least depth."""
    groups = read_table(spark, tables_dir, "directory_groups")
    return Gr.group_closure(A.group_user_members(groups), A.group_group_members(groups))


def app_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps grouped into connected data-flow components."""
    return Gr.flow_components(read_table(spark, tables_dir, "apps"))


def downstream_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each source topic, every app downstream of it and how many hops away."""
    return Gr.downstream(read_table(spark, tables_dir, "apps"))


def access_anomaly_model(spark: SparkSession, tables_dir: str, training_before: str | None = None) -> DataFrame:
    """Each request scored against its principal's learned access profile.

    With ``training_before`` (UTC ``yyyy-MM-dd HH:mm:ss``) the profile is
    learned from earlier requests only and every request is scored.
    """
    requests = read_table(spark, tables_dir, "access_requests")
    training = None
    if training_before is not None:
        at = F.to_timestamp(F.lit(training_before + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
        training = requests.where(F.col("timestamp") < at)
    return Mo.anomaly_scores(requests, training)


def role_mining(spark: SparkSession, tables_dir: str, roles: int = 10, min_members: int = 2) -> DataFrame:
    """A few shared roles, with their bindings, that reproduce most of the principals' effective grants."""
    held = effective_permissions(spark, tables_dir).where(F.col("principal").startswith("User:"))
    return Mo.mine_roles(held.select(*A.GRANT_COLS), roles, min_members)
