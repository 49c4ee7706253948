"""Least privilege: the grants each app needs, and how held grants compare.

The needs follow the stream-application recipes: read its sources, write
its sinks, and own every topic and group prefixed by its application id;
producers, metric reporters, consumers, services and admin consoles have
recipes of their own.  Recipes are small tables joined to the app fleet, so
a new kind of app is a new recipe row, not new code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.access import (
    GRANT_COLS,
    IMPLIES_DESCRIBE,
    REQUEST_TUPLE,
    SALT_BUCKETS,
    cover_pairs,
    match_requests,
    super_user_flag,
)

LIST_COLUMNS = ["sources", "sinks", "side_topics", "consumer_groups"]

# ACL recipes: (app kind, what the grant is on, resource type, operation, fixed pattern, pattern type).
# "what" names an app list, "app_id" for the app's own prefix, or "fixed" for the pattern given.
ACL_RECIPES = [
    ("stream", "sources", "Topic", "Read", None, "LITERAL"),
    ("stream", "sinks", "Topic", "Write", None, "LITERAL"),
    ("stream", "app_id", "Topic", "All", None, "PREFIXED"),
    ("stream", "app_id", "Group", "All", None, "PREFIXED"),
    ("producer", "sinks", "Topic", "Write", None, "LITERAL"),
    ("producer", "side_topics", "Topic", "Write", None, "LITERAL"),
    ("producer", "side_topics", "Topic", "Describe", None, "LITERAL"),
    ("producer", "fixed", "Cluster", "Create", "kafka-cluster", "LITERAL"),
    ("reporter", "side_topics", "Topic", "Write", None, "LITERAL"),
    ("reporter", "side_topics", "Topic", "Describe", None, "LITERAL"),
    ("reporter", "fixed", "Group", "Describe", "*", "LITERAL"),
    ("reporter", "fixed", "Cluster", "Create", "kafka-cluster", "LITERAL"),
    ("consumer", "sources", "Topic", "Read", None, "LITERAL"),
    ("consumer", "fixed", "Group", "Read", "*", "LITERAL"),
]

# Role recipes: (app kind, what the binding is on, fixed scope or None for the app's, role,
# resource type or None for the whole scope, pattern type).
ROLE_RECIPES = [
    ("stream", "sources", None, "DeveloperRead", "Topic", "LITERAL"),
    ("stream", "sinks", None, "DeveloperWrite", "Topic", "LITERAL"),
    ("stream", "app_id", None, "DeveloperRead", "Topic", "PREFIXED"),
    ("stream", "app_id", None, "DeveloperRead", "Group", "PREFIXED"),
    ("stream", "app_id", None, "DeveloperWrite", "Topic", "PREFIXED"),
    ("stream", "app_id", None, "DeveloperWrite", "Group", "PREFIXED"),
    ("stream", "app_id", None, "DeveloperManage", "Topic", "PREFIXED"),
    ("stream", "app_id", None, "DeveloperManage", "Group", "PREFIXED"),
    ("service", "fixed", None, "SecurityAdmin", None, None),
    ("service", "side_topics", "main", "ResourceOwner", "Topic", "LITERAL"),
    ("service", "consumer_groups", "main", "ResourceOwner", "Group", "LITERAL"),
    ("admin", "fixed", "main", "SystemAdmin", None, None),
]


# What apps do when they start: (app kind, what the request is on, resource type, operation, fixed name, suffix of the name).
START_UP_RECIPES = [
    ("stream", "sources", "Topic", "Read", None, ""),
    ("stream", "sinks", "Topic", "Write", None, ""),
    ("stream", "app_id", "Topic", "Create", None, "-foo-changelog"),
    ("stream", "app_id", "Topic", "Read", None, "-foo-changelog"),
    ("stream", "app_id", "Topic", "Write", None, "-foo-changelog"),
    ("stream", "app_id", "Group", "Read", None, ""),
    ("producer", "sinks", "Topic", "Write", None, ""),
    ("producer", "side_topics", "Topic", "Write", None, ""),
    ("producer", "side_topics", "Topic", "Describe", None, ""),
    ("producer", "fixed", "Cluster", "Create", "kafka-cluster", ""),
    ("reporter", "side_topics", "Topic", "Write", None, ""),
    ("reporter", "side_topics", "Topic", "Describe", None, ""),
    ("reporter", "fixed", "Cluster", "Create", "kafka-cluster", ""),
    ("consumer", "sources", "Topic", "Read", None, ""),
    ("consumer", "consumer_groups", "Group", "Read", None, ""),
]


def _app_items(apps: DataFrame) -> DataFrame:
    """One row per (app, what, name): each listed topic or group, the app id, and one fixed row."""
    item = "struct<what:string,name:string>"
    def tagged(c: str) -> F.Column:
        return F.transform(
            F.coalesce(F.col(c), F.array().cast("array<string>")),
            lambda x: F.struct(F.lit(c).alias("what"), x.alias("name")),
        )

    parts = [tagged(c) for c in LIST_COLUMNS]
    parts.append(F.array(F.struct(F.lit("app_id").alias("what"), F.col("app_id").alias("name"))))
    parts.append(F.array(F.struct(F.lit("fixed").alias("what"), F.lit(None).cast("string").alias("name"))))
    return apps.select("app_id", "kind", "scope", "principal", F.inline(F.concat(*parts).cast(f"array<{item}>")))


def minimum_acls(spark: SparkSession, apps: DataFrame) -> DataFrame:
    """The least ACL grants every app needs, one row per distinct grant."""
    recipes = spark.createDataFrame(
        ACL_RECIPES, "kind string, what string, resource_type string, operation string, fixed string, pattern_type string"
    )
    items = _app_items(apps)
    joined = items.join(F.broadcast(recipes), ["kind", "what"])
    return joined.select(
        "scope", "principal", "resource_type", F.coalesce(F.col("fixed"), F.col("name")).alias("pattern"),
        "pattern_type", "operation",
    ).where(F.col("pattern").isNotNull()).distinct()


def minimum_role_bindings(spark: SparkSession, apps: DataFrame) -> DataFrame:
    """The least role bindings every app needs, one row per distinct binding."""
    recipes = spark.createDataFrame(
        ROLE_RECIPES, "kind string, what string, fixed_scope string, role string, rtype string, pattern_type string"
    )
    items = _app_items(apps)
    joined = items.join(F.broadcast(recipes), ["kind", "what"])
    resource = F.when(F.col("rtype").isNotNull(), F.concat(F.col("rtype"), F.lit(":"), F.col("name")))
    return joined.where(F.col("rtype").isNull() | F.col("name").isNotNull()).select(
        F.coalesce(F.col("fixed_scope"), F.col("scope")).alias("scope"), "principal", "role",
        resource.alias("resource"), "pattern_type",
    ).distinct()


def privilege_report(held: DataFrame, needed: DataFrame) -> DataFrame:
    """Held grants labelled required, redundant or excess, plus needed grants that are missing.

    Joins shuffle both sides, as in :func:`cover_pairs`.
    """
    held = held.select(*GRANT_COLS).distinct()
    needed = needed.select(*GRANT_COLS).distinct()
    required = held.join(needed.hint("merge"), GRANT_COLS, "left_semi")
    covered_by_need = cover_pairs(needed, held).select(*[F.col(f"x_{c}").alias(c) for c in GRANT_COLS]).distinct()
    not_required = held.join(needed.hint("merge"), GRANT_COLS, "left_anti")
    redundant = not_required.join(covered_by_need.hint("merge"), GRANT_COLS, "left_semi")
    excess = not_required.join(covered_by_need.hint("merge"), GRANT_COLS, "left_anti")
    covered_by_held = cover_pairs(held, needed).select(*[F.col(f"x_{c}").alias(c) for c in GRANT_COLS]).distinct()
    missing = needed.join(covered_by_held.hint("merge"), GRANT_COLS, "left_anti")
    return (
        required.withColumn("status", F.lit("required"))
        .unionByName(redundant.withColumn("status", F.lit("redundant")))
        .unionByName(excess.withColumn("status", F.lit("excess")))
        .unionByName(missing.withColumn("status", F.lit("missing")))
    )


def privilege_scores(report: DataFrame, apps: DataFrame) -> DataFrame:
    """Per app (scope, principal): counts by status and whether it holds exactly its least privileges."""
    counts = report.groupBy("scope", "principal").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ["required", "redundant", "excess", "missing"]]
    )
    fleet = apps.groupBy("scope", "principal").agg(F.count_distinct("app_id").alias("apps"))
    out = fleet.join(counts.hint("merge"), ["scope", "principal"], "left").na.fill(0, ["required", "redundant", "excess", "missing"])
    return out.select(
        "scope", "principal", "apps", "required", "redundant", "excess", "missing",
        ((F.col("redundant") == 0) & (F.col("excess") == 0) & (F.col("missing") == 0)).alias("least"),
    )


def covering_others(coverers: DataFrame, covered: DataFrame) -> DataFrame:
    """``cover_pairs`` of different grants, such that no two grants cover each other.

    Only ``*`` covers ``*``.  Of two grants that differ only in the pattern type
    of their ``*``, the LITERAL one covers the other.
    """
    pairs = cover_pairs(coverers, covered)
    differ = [~F.col(f"c_{c}").eqNullSafe(F.col(f"x_{c}")) for c in ("pattern", "pattern_type", "operation")]
    any_name = F.col("x_pattern").eqNullSafe("*")
    twins = any_name & (F.col("x_pattern_type") == "LITERAL") & (F.col("c_operation") == F.col("x_operation"))
    return pairs.where((differ[0] | differ[1] | differ[2]) & (~any_name | (F.col("c_pattern") == "*")) & ~twins)


def minimize_grants(grants: DataFrame) -> DataFrame:
    """Drop every grant that another grant of the same principal covers.

    The kept set still allows exactly what all grants allow.  ``covers`` counts
    the other grants that a kept grant covers.
    """
    g = grants.select(*GRANT_COLS).distinct()
    others = covering_others(g, g).select(*[F.struct(*[F.col(f"{s}_{c}").alias(c) for c in GRANT_COLS]).alias(s) for s in "cx"])
    counts = others.groupBy(F.col("c").alias("g")).agg(F.count(F.lit(1)).alias("covers"))
    kept = g.select(F.struct(*GRANT_COLS).alias("g")).join(others.select(F.col("x").alias("g")).distinct().hint("merge"), "g", "left_anti")
    return kept.join(counts.hint("merge"), "g", "left").select("g.*", F.coalesce("covers", F.lit(0)).cast("long").alias("covers"))


def replacing_roles(grants: DataFrame, role_operations: DataFrame) -> DataFrame:
    """For each grant, the ``roles`` that could replace it without new rights.

    Bound to the grant's resource, a role gives its operations on resources of
    that type.  It can replace the grant if one of them covers the grant's
    operation, and if the principal already holds all of them there.
    """
    place = [c for c in GRANT_COLS if c != "operation"]
    held = grants.select(*GRANT_COLS).distinct()
    roles = role_operations.groupBy("resource_type", "role").agg(F.collect_set("operation").alias("gives"))
    wanted = held.select(*place).distinct().join(role_operations.select("resource_type", "operation").distinct(), "resource_type")
    covered = covering_others(held, wanted).select(*[F.col(f"x_{c}").alias(c) for c in GRANT_COLS]).unionByName(held)
    may = covered.groupBy(*place).agg(F.collect_set("operation").alias("may")).select(F.struct(*place).alias("place"), "may")
    op = F.col("operation")
    implied = F.when(op == "Describe", F.array(*[F.lit(o) for o in IMPLIES_DESCRIBE])).otherwise(F.array().cast("array<string>"))
    # No pattern covers a missing one, so only the same operation will do there.
    enough = F.when(F.col("pattern").isNull(), F.array(op)).otherwise(F.concat(F.array(op, F.lit("All")), implied))
    fitting = (
        held.select(F.struct(*place).alias("place"), *GRANT_COLS, enough.alias("enough"))
        .join(may, "place").join(roles, "resource_type")
        .where(F.arrays_overlap("gives", "enough") & (F.size(F.array_except("gives", "may")) == 0))
        .groupBy(F.struct(*GRANT_COLS).alias("g")).agg(F.array_sort(F.collect_set("role")).alias("roles"))
    )
    every = held.select(F.struct(*GRANT_COLS).alias("g")).join(fitting, "g", "left")
    return every.select("g.*", F.coalesce("roles", F.array().cast("array<string>")).alias("roles"))


def revocation_impact(requests: DataFrame, grants: DataFrame, copies: DataFrame, super_users: DataFrame) -> DataFrame:
    """What would be denied if each grant alone were revoked.

    ``grants`` have a ``source``; ``copies`` are those that members have from
    their ``source_group``.  Returns each grant with ``served`` (requests that
    it covers), ``dependent`` (those that no other grant covers) and
    ``principals`` (who made these).

    Requests are first reduced to distinct accesses with their number.  Each
    access then needs only the count of its grants and one of them.
    """
    grant = ["source", *GRANT_COLS]
    direct = grants.select(*GRANT_COLS, F.struct(*grant).alias("grant"))
    group = [F.concat(F.lit("Group:"), "source_group").alias(c) if c == "principal" else F.col(c) for c in grant]
    rules = direct.unionByName(copies.select(*GRANT_COLS, F.struct(*group).alias("grant")))
    accesses = super_user_flag(requests.groupBy(*REQUEST_TUPLE).agg(F.count(F.lit(1)).alias("n")), super_users).where(~F.col("_super"))
    pairs = match_requests(accesses.select(*REQUEST_TUPLE, "n"), rules, carry=["grant"]).select(
        *REQUEST_TUPLE, "n", F.col("rule_grant").alias("grant")
    ).distinct()
    served = pairs.groupBy("grant").agg(F.sum("n").alias("served"))
    alone = pairs.groupBy(*REQUEST_TUPLE, "n").agg(F.count(F.lit(1)).alias("grants"), F.first("grant").alias("grant")).where("grants = 1")
    dependent = alone.groupBy("grant").agg(F.sum("n").alias("dependent"), F.count_distinct("principal").alias("principals"))
    every = grants.select(F.struct(*grant).alias("grant")).distinct()
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("served", "dependent", "principals")]
    return every.join(served, "grant", "left").join(dependent, "grant", "left").select("grant.*", *counts)


def proper_prefixes(col: str) -> F.Column:
    """All prefixes of a text shorter than the text itself, the empty one included."""
    return F.transform(F.sequence(F.lit(0), F.length(col) - 1), lambda i: F.substring(F.col(col), 1, i))


def all_prefixes(col: str) -> F.Column:
    return F.transform(F.sequence(F.lit(0), F.length(col)), lambda i: F.substring(F.col(col), 1, i))


def prefix_collisions(grants: DataFrame, apps: DataFrame) -> DataFrame:
    """PREFIXED grants whose prefix also matches another principal's app id."""
    prefixed = grants.where((F.col("pattern_type") == "PREFIXED") & (F.col("pattern") != "*")).select(
        "scope", "principal", "resource_type", "pattern", "operation"
    ).distinct()
    ids = apps.where(F.length("app_id") > 0).select(
        F.col("app_id").alias("other_app_id"), F.col("principal").alias("other_principal"),
        F.explode(proper_prefixes("app_id")).alias("pattern"),
    )
    return prefixed.join(ids, "pattern").where(F.col("other_principal") != F.col("principal")).select(
        "scope", "principal", "resource_type", "pattern", "operation", "other_app_id", "other_principal"
    ).distinct()


def topic_access(topics: DataFrame, grants: DataFrame) -> DataFrame:
    """Per (topic, principal, Read|Write): how many distinct grants allow it.

    A grant on ``*`` allows every topic, so its rows are the product of topics
    and holders.  These are counted first and then only handed out, in parts:
    the product is neither joined as one key nor grouped.
    """
    access = ["principal", "operation"]
    g = grants.select(*GRANT_COLS).distinct().withColumn("want", F.explode(F.array(F.lit("Read"), F.lit("Write")))).where(
        (F.col("operation") == F.col("want")) | (F.col("operation") == "All")
    ).select("principal", F.col("want").alias("operation"), "pattern_type", "pattern")
    everywhere = g.where("pattern = '*'").groupBy(*access).agg(F.count(F.lit(1)).alias("everywhere"))
    cand = topics.select(
        "topic",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit("LITERAL").alias("k"), F.col("topic").alias("p"))),
                F.transform(all_prefixes("topic"), lambda p: F.struct(F.lit("PREFIXED").alias("k"), p.alias("p"))),
            )
        ).alias("c"),
    ).select("topic", F.col("c.k").alias("pattern_type"), F.col("c.p").alias("pattern")).distinct()
    named = cand.join(g.where("pattern != '*'").hint("merge"), ["pattern_type", "pattern"]).groupBy("topic", *access).agg(F.count(F.lit(1)).alias("grants"))
    holder = F.concat_ws(" ", "operation", "principal")
    more = named.join(everywhere, access, "left_semi").groupBy("topic").agg(
        F.map_from_entries(F.collect_list(F.struct(holder, "grants"))).alias("more")
    )
    parts = everywhere.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    handed = (
        topics.distinct().join(more, "topic", "left").withColumn("part", F.pmod(F.xxhash64("topic"), F.lit(SALT_BUCKETS)).cast("int"))
        .join(parts.hint("merge"), "part")
        .select("topic", *access, (F.col("everywhere") + F.coalesce(F.try_element_at("more", holder), F.lit(0))).alias("grants"))
    )
    return named.join(everywhere, access, "left_anti").unionByName(handed)


def start_up_requests(apps: DataFrame) -> DataFrame:
    """The distinct requests that each app makes when it starts, as ``app_id`` and ``REQUEST_TUPLE``."""
    recipes = apps.sparkSession.createDataFrame(
        START_UP_RECIPES, "kind string, what string, resource_type string, operation string, fixed string, suffix string"
    )
    name = F.coalesce("fixed", F.concat("name", "suffix")).alias("resource_name")
    made = _app_items(apps).join(recipes, ["kind", "what"]).select("app_id", "scope", "principal", "resource_type", name, "operation")
    return made.where("resource_name is not null").select("app_id", *REQUEST_TUPLE).distinct()


def readiness(apps: DataFrame, decided: DataFrame) -> DataFrame:
    """Whether each app may do all that it does at its start, given the decisions on ``start_up_requests``.

    Apps of kinds without such requests are left out; an app that asks for nothing is ready.
    """
    request = F.concat("operation", F.lit(" "), "resource_type", F.lit(":"), "resource_name")
    found = decided.groupBy("app_id").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("allowed")).alias("denied"),
        F.array_sort(F.collect_list(F.when(~F.col("allowed"), request))).alias("missing"),
    )
    known = apps.where(F.col("kind").isin({kind for kind, *_ in START_UP_RECIPES})).select("app_id", "principal")
    none = F.array().cast("array<string>")
    return known.join(found, "app_id", "left").na.fill(0, ["requests", "denied"]).select(
        "app_id", "principal", "requests", "denied", (F.col("denied") == 0).alias("ready"), F.coalesce("missing", none).alias("missing")
    )


def locked_down(apps: DataFrame) -> DataFrame:
    """Principals whose apps are all of kinds with known minimum grants."""
    known = F.col("kind").isin({kind for kind, *_ in ACL_RECIPES})
    return apps.groupBy("principal").agg(F.every(known).alias("known")).where("known").select("principal")
