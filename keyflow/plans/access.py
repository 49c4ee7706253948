"""Queries over the access rules and the request and decision logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.timebuckets import day_of, hour_of, utc_instant
from keyflow.operators import access as A
from keyflow.operators import logs as L
from keyflow.operators import privilege as P
from keyflow.session import run_folder
from keyflow.sources.tables import read_table
from keyflow.sources.versioned import exists, latest_version, publish

G = A.GRANT_COLS


class Rules:
    """The rule tables of one tables folder, built once per query."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir
        self._sourced: DataFrame | None = None
        self._members: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

    def acl(self) -> DataFrame:
        return A.acl_grants(self.table("acl_declarations"))

    def bindings(self) -> DataFrame:
        return A.binding_state(self.table("role_binding_log"))

    def role(self) -> DataFrame:
        return A.role_grant_table(self.bindings(), self.table("role_operations"))

    def sourced(self) -> DataFrame:
        """ACL and role grants with their ``source``, built once per query."""
        if self._sourced is None:
            self._sourced = A.materialize(
                self.acl().select(*G, F.lit("acl").alias("source")).unionByName(
                    self.role().select(*G, F.lit("role").alias("source"))
                )
            )
        return self._sourced

    def members(self) -> DataFrame:
        if self._members is None:
            self._members = A.materialize(A.group_user_members(self.table("directory_groups")))
        return self._members

    def member_grants(self) -> DataFrame:
        """Grants given to group members, with the group and the source of the group's grant."""
        return A.member_grants(self.sourced(), self.members(), carry=["source"])

    def all_grants(self) -> DataFrame:
        """Every grant that can allow a request: ACL, role and group-member grants."""
        direct = self.sourced().select(*G)
        return direct.unionByName(self.member_grants().select(*G)).distinct()

    def super_users(self) -> DataFrame:
        return self.table("super_users")

    def requests(self) -> DataFrame:
        return self.table("access_requests")

    def decisions(self) -> DataFrame:
        return A.decide(self.requests(), self.all_grants(), self.super_users())


# --- rule tables ------------------------------------------------------------


def acl_setup_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate ACL declarations, publish the grants table and quarantine what cannot be expressed.

    The grants table is published as a new version next to the previous
    ones; readers take the newest complete version, so replacing it is atomic.
    """
    decls = read_table(spark, tables_dir, "acl_declarations")
    out = out_dir or run_folder(spark, "acl_setup_job")
    publish(A.rejected_declarations(decls), f"{out}/rejected_declarations")
    path = publish(A.acl_grants(decls), f"{out}/grants")
    return spark.read.parquet(path)


def role_setup_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold new role-binding commands into the bindings in force and publish the role grants.

    The bindings table, with the last folded ``seq``, is kept under
    ``out_dir``; a rerun folds only commands newer than that.
    """
    out = out_dir or run_folder(spark, "role_setup_job")
    log = read_table(spark, tables_dir, "role_binding_log")
    previous_path = latest_version(spark, f"{out}/bindings")
    if previous_path is None:
        state = A.binding_state(log)
        mark = log.agg(F.max("seq")).first()[0]
    else:
        previous = spark.read.parquet(previous_path)
        done = previous.agg(F.max("folded_seq")).first()[0]
        newer = log.where(F.col("seq") > F.lit(done)) if done is not None else log
        state = A.binding_state(newer, previous.drop("folded_seq"))
        mark = max((s for s in (newer.agg(F.max("seq")).first()[0], done) if s is not None), default=None)
    # The mark stands in the table itself, so both appear in one step.
    bindings_path = publish(state.withColumn("folded_seq", F.lit(mark).cast("long")), f"{out}/bindings")
    bindings = spark.read.parquet(bindings_path).drop("folded_seq")
    grants_path = publish(A.role_grant_table(bindings, read_table(spark, tables_dir, "role_operations")), f"{out}/role_grants")
    return spark.read.parquet(grants_path)


def bindings_current(spark: SparkSession, tables_dir: str, principal: str | None = None, scope: str | None = None) -> DataFrame:
    """The role bindings in force, as the role-binding list command shows them."""
    log = read_table(spark, tables_dir, "role_binding_log")
    if principal is not None:
        log = log.where(F.col("principal") == principal)
    if scope is not None:
        log = log.where(F.col("scope") == scope)
    return A.binding_state(log).select(*A.BINDING_COLS, "since_seq", "since")


def binding_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per binding: creates, deletes, state flips, no-op deletes and final state.

    A command's effect depends only on the previous command of the same
    binding (a binding is in force exactly after a create), so a one-row
    ``lag`` per binding gives every count.
    """
    log = read_table(spark, tables_dir, "role_binding_log").select(*A.BINDING_COLS, "seq", "action")
    w = Window.partitionBy(*A.BINDING_COLS).orderBy("seq")
    was_in_force = F.coalesce(F.lag("action").over(w) == F.lit("create"), F.lit(False))
    step = log.withColumn("_before", was_in_force)
    is_create = F.col("action") == "create"
    is_delete = F.col("action") == "delete"
    return step.groupBy(*A.BINDING_COLS).agg(
        F.count_if(is_create).alias("creates"),
        F.count_if(is_delete).alias("deletes"),
        F.count_if((is_create & ~F.col("_before")) | (is_delete & F.col("_before"))).alias("flips"),
        F.count_if(is_delete & ~F.col("_before")).alias("noop_deletes"),
        (F.max_by("action", "seq") == F.lit("create")).alias("in_force"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def group_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants of each directory group given to its user members (one level)."""
    r = Rules(spark, tables_dir)
    return r.member_grants().select("principal", "source_group", *[c for c in G if c != "principal"]).distinct()


def effective_permissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each principal's grants from ACLs, roles and groups, with their source and group."""
    r = Rules(spark, tables_dir)
    direct = r.sourced().withColumn("via", F.lit(None).cast("string"))
    via_group = r.member_grants().withColumnRenamed("source_group", "via")
    return direct.unionByName(via_group).select(
        "principal", "scope", "resource_type", "pattern", "pattern_type", "operation", "source", "via"
    ).distinct()


# --- matching and decisions ---------------------------------------------------


def acl_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (request, ACL grant covering it) pair."""
    r = Rules(spark, tables_dir)
    pairs = A.match_requests(r.requests().select("request_id", *A.REQUEST_TUPLE), r.acl())
    return pairs.select(
        "request_id",
        F.col("rule_resource_type").alias("grant_resource_type"),
        F.col("rule_pattern").alias("pattern"),
        F.col("rule_pattern_type").alias("pattern_type"),
        F.col("rule_operation").alias("grant_operation"),
    )


def acl_authorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A decision for every request from super users and ACL grants alone."""
    r = Rules(spark, tables_dir)
    return A.decide(r.requests(), r.acl(), r.super_users()).select("request_id", "allowed", "reason")


DECISION_COLS = ["request_id", "timestamp", "principal", "resource_type", "resource_name", "operation", "allowed", "reason"]


def access_check_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide requests from all rule sources and append the new decisions, partitioned by day.

    Requests already present in the decisions table are not decided again.
    """
    r = Rules(spark, tables_dir)
    out = out_dir or run_folder(spark, "access_check_job")
    path = f"{out}/decisions"
    requests = r.requests()
    if exists(spark, path):
        # a request's decision sits in its own day's partition, so only those days are read
        days = [r[0] for r in requests.select(day_of(F.col("timestamp")).alias("d")).distinct().collect()]
        done = _stored_decisions(spark, path).where(F.col("day").isin(days)).select("request_id")
        requests = requests.join(done, "request_id", "left_anti")
    decided = A.decide(requests, r.all_grants(), r.super_users()).select(*DECISION_COLS)
    decided.withColumn("day", day_of(F.col("timestamp"))).write.mode("append").partitionBy("day").parquet(path)
    return _stored_decisions(spark, path).select(*DECISION_COLS)


def _stored_decisions(spark: SparkSession, path: str) -> DataFrame:
    """The decisions table; empty if the first write died before it stored any."""
    schema = (
        "request_id long, timestamp timestamp, principal string, resource_type string, resource_name string, "
        "operation string, allowed boolean, reason string, day date"
    )
    return spark.read.schema(schema).parquet(path)


def decision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Rules(spark, tables_dir).decisions()
    return d.groupBy(hour_of(F.col("timestamp")).alias("hour"), "principal", "operation", "resource_type", "reason").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("resource_name").alias("resources")
    )


def denied_access_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Rules(spark, tables_dir).decisions().where(~F.col("allowed"))
    return d.groupBy("scope", "principal", "resource_type", "resource_name", "operation").agg(
        F.count(F.lit(1)).alias("denied"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.count_distinct("host").alias("hosts"),
    )


def observed_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = Rules(spark, tables_dir).decisions().where(F.col("reason") == "grant")
    return d.groupBy("scope", "principal", "resource_type", "resource_name", "operation").agg(
        F.count(F.lit(1)).alias("requests"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )


def super_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Rules(spark, tables_dir)
    su = A.super_user_flag(r.requests(), r.super_users()).where("_super")
    return su.groupBy(hour_of(F.col("timestamp")).alias("hour"), "principal", "operation", "resource_type").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("resource_name").alias("resources")
    )


def novel_access_detection(spark: SparkSession, tables_dir: str, cutoff: str = "2026-06-13 00:00:00") -> DataFrame:
    """Requests after the cutoff whose (principal, resource, operation) never occurred before it."""
    req = read_table(spark, tables_dir, "access_requests")
    at = F.to_timestamp(F.lit(cutoff + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    key = ["principal", "resource_type", "resource_name", "operation"]
    baseline = req.where(F.col("timestamp") < at).select(*key).distinct().alias("b")
    recent = req.where(F.col("timestamp") >= at).alias("r")
    on = None
    for c in key:
        e = F.col(f"r.{c}").eqNullSafe(F.col(f"b.{c}"))
        on = e if on is None else on & e
    novel = recent.join(baseline, on, "left_anti").select(
        "request_id", "timestamp", *key
    )
    firsts = novel.groupBy(*key).agg(F.min(F.struct("timestamp", "request_id")).alias("_first"))
    n = novel.alias("n")
    f = firsts.alias("f")
    on2 = None
    for c in key:
        e = F.col(f"n.{c}").eqNullSafe(F.col(f"f.{c}"))
        on2 = e if on2 is None else on2 & e
    return n.join(f, on2).select(
        "n.request_id", "n.timestamp", *[F.col(f"n.{c}").alias(c) for c in key],
        (F.col("f._first.request_id") == F.col("n.request_id")).alias("first_time"),
    )


def point_in_time_authorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide each request with the rules in force at its own timestamp."""
    r = Rules(spark, tables_dir)
    acl = A.acl_grants(r.table("acl_declarations"), with_history=True).select(
        *G, F.col("valid_from"), F.lit(None).cast("timestamp").alias("valid_to")
    )
    # each role-binding command opens a state that lasts until the binding's next command
    log = r.table("role_binding_log").select(*A.BINDING_COLS, "seq", "issued_at", "action")
    w = Window.partitionBy(*A.BINDING_COLS).orderBy("seq")
    spans = log.withColumn("valid_to", F.lead("issued_at").over(w)).where(F.col("action") == "create").select(
        *A.BINDING_COLS, F.col("issued_at").alias("valid_from"), "valid_to"
    )
    role = A.role_grants(spans, r.table("role_operations"), extra_cols=["valid_from", "valid_to"]).select(
        *G, "valid_from", "valid_to"
    )
    direct = acl.unionByName(role)
    members = A.member_grants(direct, r.members(), carry=["valid_from", "valid_to"]).select(*G, "valid_from", "valid_to")
    timed = direct.unionByName(members).distinct()

    def in_force(req):
        return (F.col("rule_valid_from") <= req("timestamp")) & (
            F.col("rule_valid_to").isNull() | (req("timestamp") < F.col("rule_valid_to"))
        )

    decided = A.decide(r.requests(), timed, r.super_users(), extra=in_force, carry=["valid_from", "valid_to"])
    return decided.select("request_id", "allowed", "reason")


def unused_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACL and role grants that no request exercised, directly or through a group member."""
    r = Rules(spark, tables_dir)
    sourced = r.sourced().withColumn("grant_principal", F.col("principal"))
    via_members = A.member_grants(sourced, r.members(), carry=["source", "grant_principal"])
    holders = sourced.unionByName(via_members.drop("source_group"))
    tuples = r.requests().select(*A.REQUEST_TUPLE).distinct()
    used = A.match_requests(tuples, holders, carry=["source", "grant_principal"]).select(
        F.col("rule_source").alias("source"),
        F.col("rule_scope").alias("scope"),
        F.col("rule_grant_principal").alias("principal"),
        *[F.col(f"rule_{c}").alias(c) for c in ["resource_type", "pattern", "pattern_type", "operation"]],
    ).distinct()
    return r.sourced().join(used, ["source", *G], "left_anti").select("source", *G)


def orphan_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants whose principal is no app, no super user and no known directory group."""
    r = Rules(spark, tables_dir)
    groups = r.table("directory_groups").select(F.concat(F.lit("Group:"), F.col("group_name")).alias("principal"))
    people = r.table("apps").select("principal").unionByName(r.super_users().select("principal"))
    known_groups = groups.distinct()
    known_people = people.distinct()
    g = r.sourced()
    is_group = F.col("principal").startswith("Group:")
    orphan_groups = g.where(is_group).join(known_groups, "principal", "left_anti").withColumn("kind", F.lit("unknown_group"))
    orphan_people = g.where(~is_group).join(known_people, "principal", "left_anti").withColumn("kind", F.lit("unknown_user"))
    return orphan_groups.unionByName(orphan_people).select("source", *G, "kind").distinct()


def topic_access_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, the user principals that may read or write it, and through how many grants."""
    r = Rules(spark, tables_dir)
    apps = r.table("apps")
    topics = (
        r.table("topic_records").select("topic")
        .unionByName(apps.select(F.explode("sources").alias("topic")))
        .unionByName(apps.select(F.explode("sinks").alias("topic")))
        .where(F.col("topic").isNotNull())
        .distinct()
    )
    eff = effective_permissions(spark, tables_dir).where(
        (F.col("scope") == "main") & (F.col("resource_type") == "Topic") & F.col("principal").startswith("User:")
    )
    return P.topic_access(topics, eff)


def principal_request_rates(spark: SparkSession, tables_dir: str, window: str = "1 hour",
                            slide: str = "15 minutes") -> DataFrame:
    """Requests per principal in sliding windows, with a burst ratio against the principal's mean."""
    from keyflow.functions.timebuckets import parse_interval_seconds
    from keyflow.operators.monitoring import request_rates

    return request_rates(read_table(spark, tables_dir, "access_requests"), parse_interval_seconds(window),
                         parse_interval_seconds(slide))


# --- least privilege -----------------------------------------------------------


def minimum_acls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.minimum_acls(spark, read_table(spark, tables_dir, "apps"))


def minimum_role_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.minimum_role_bindings(spark, read_table(spark, tables_dir, "apps"))


def _privilege_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    apps = read_table(spark, tables_dir, "apps")
    held = A.acl_grants(read_table(spark, tables_dir, "acl_declarations")).join(
        apps.select("principal").distinct(), "principal", "left_semi"
    )
    return P.privilege_report(held, P.minimum_acls(spark, apps))


def least_privilege_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every app principal's ACLs required, redundant, excess or missing; write the report."""
    out = out_dir or run_folder(spark, "least_privilege_job")
    path = publish(_privilege_report(spark, tables_dir), f"{out}/privilege_report")
    return spark.read.parquet(path)


def app_privilege_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.privilege_scores(_privilege_report(spark, tables_dir), read_table(spark, tables_dir, "apps"))


def grant_set_minimize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.minimize_grants(A.acl_grants(read_table(spark, tables_dir, "acl_declarations")))


def prefix_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = Rules(spark, tables_dir)
    return P.prefix_collisions(r.sourced(), r.table("apps"))


# --- authorizer logs --------------------------------------------------------------


def authorizer_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed decision rows of the authorizer log, one per distinct (broker, line)."""
    return L.decision_rows(read_table(spark, tables_dir, "authorizer_log"))


def authorizer_log_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse decision lines, write them and the broken ones, and count decisions per hour."""
    lines = read_table(spark, tables_dir, "authorizer_log")
    out = out_dir or run_folder(spark, "authorizer_log_job")
    publish(L.decision_rows(lines), f"{out}/decisions")
    publish(L.broken_authorizer_lines(lines), f"{out}/quarantine")
    parsed = spark.read.parquet(latest_version(spark, f"{out}/decisions"))
    return parsed.groupBy(
        hour_of(F.col("at")).alias("hour"), "principal", "operation", "resource_type", "pattern_type", "resource_name"
    ).agg(
        F.count_if(F.col("decision") == "Allowed").alias("allowed"),
        F.count_if(F.col("decision") == "Denied").alias("denied"),
    )


def log_decision_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged decisions that today's rules would decide the other way."""
    r = Rules(spark, tables_dir)
    logged = authorizer_decisions(spark, tables_dir).select(
        "line_id", "at", F.lit("main").alias("scope"), "principal", "resource_type", "resource_name", "operation",
        F.col("decision").alias("logged"),
    )
    decided = A.decide(logged, r.all_grants(), r.super_users())
    return decided.where((F.col("logged") == "Allowed") != F.col("allowed")).select(
        "line_id", "at", "principal", "operation", "resource_type", "resource_name", "logged", "reason"
    )


def access_outage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a principal's access to a resource stayed denied."""
    return L.denial_spells(authorizer_decisions(spark, tables_dir))


# --- changing the rules -------------------------------------------------------


def acl_to_role_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ACL grant, the roles that could replace it without giving its principal new rights."""
    r = Rules(spark, tables_dir)
    return P.replacing_roles(A.materialize(r.acl().select(*G)), r.table("role_operations"))


def revocation_impact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every ACL and role grant, the requests that would be denied if it alone were revoked."""
    r = Rules(spark, tables_dir)
    return P.revocation_impact(r.requests(), r.sourced(), r.member_grants(), r.super_users())


def app_readiness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each app, whether the rules in force allow all that it does at its start, and what they deny."""
    r = Rules(spark, tables_dir)
    apps = r.table("apps")
    return P.readiness(apps, A.decide(P.start_up_requests(apps), r.all_grants(), r.super_users()))


def lockdown_rehearsal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that work today and would be denied if every app held only its minimum grants.

    Principals with an app of any other kind keep what they hold.  Decisions
    depend on who asks for what, so equal requests are counted first and decided once.
    """
    r = Rules(spark, tables_dir)
    apps = r.table("apps")
    asked = r.requests().join(P.locked_down(apps), "principal", "left_semi").groupBy(*A.REQUEST_TUPLE).agg(
        F.count("*").alias("requests"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )
    works = A.decide(asked, r.all_grants(), r.super_users()).where("reason = 'grant'").select(*asked.columns)
    return A.decide(works, P.minimum_acls(spark, apps), r.super_users()).where(~F.col("allowed")).select(*asked.columns)


def grant_drift(spark: SparkSession, tables_dir: str, start: str = "2026-06-01 00:00:00", end: str = "2026-06-08 00:00:00") -> DataFrame:
    """ACL grants that were declared, for the first time or again, after ``start`` and up to ``end`` (UTC)."""
    return A.grant_changes(read_table(spark, tables_dir, "acl_declarations"), utc_instant(start), utc_instant(end))
