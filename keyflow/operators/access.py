"""Access rules as tables: ACL grants, role bindings, directory groups, decisions.

The broker checks one request at a time against its rules.  Here the rules
are tables and whole request logs are checked with joins:

* ACL declarations expand into single grants
  ``(scope, principal, resource_type, pattern, pattern_type, operation)``.
* Role-binding commands fold into the bindings in force, which expand
  through ``role_operations`` into grants of the same shape.
* Directory groups give each member user the grants of ``Group:<name>``.
* A request is allowed for a super user, or when some grant covers it.

Coverage is an equi-join on ``(scope, principal, resource type)`` plus a
residual test on the name and the operation; no nested-loop join is used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRANT_COLS = ["scope", "principal", "resource_type", "pattern", "pattern_type", "operation"]
BINDING_COLS = ["scope", "principal", "role", "resource", "pattern_type"]
REQUEST_TUPLE = ["scope", "principal", "resource_type", "resource_name", "operation"]

# operation names in their canonical spelling
OPERATIONS = ["Read", "Write", "Describe", "Create", "Delete", "Alter", "All"]
# a grant of any of these also allows Describe on the same resource
IMPLIES_DESCRIBE = ["Read", "Write", "Delete", "Alter"]

# rules tables up to this many rows are broadcast; larger ones take the shuffle path
MAX_BROADCAST_RULES = 2_000_000
# buckets a hot principal's request tuples are spread over on the shuffle path
SALT_BUCKETS = 32


def trim_ws(c: Column) -> Column:
    """Strip white space at both ends (space, tab, line breaks, form feed)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a derived rule table once and keep it in the checkpoint folder.

    Rule tables come from small admin logs but take many steps to build;
    later size checks and joins then read the stored rows instead of
    recomputing them, and their lineage is cut.
    """
    from keyflow.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``None``.

    Counting stops after ``max_rows + 1`` rows, so the check is cheap.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else None


# ---------------------------------------------------------------------------
# ACL declarations


def _canonical_operation(op: Column) -> Column:
    pairs = []
    for name in OPERATIONS:
        pairs += [F.lit(name.lower()), F.lit(name)]
    return F.element_at(F.create_map(*pairs), F.lower(trim_ws(op)))


def validate_declarations(decls: DataFrame) -> DataFrame:
    """Declarations with normalised fields and a rejection ``reason`` (null when accepted).

    The allow-only model cannot express deny rules, host restrictions or the
    wildcard principal, so those are rejected rather than ignored.
    """
    ops = F.transform(F.coalesce(F.col("operations"), F.array().cast("array<string>")), _canonical_operation)
    resources = F.filter(F.coalesce(F.col("resources"), F.array()), lambda r: r.isNotNull())
    principal = trim_ws(F.col("principal"))
    reason = (
        F.when(F.col("permission") != F.lit("Allow"), F.lit("not_allow"))
        .when(F.col("host") != F.lit("*"), F.lit("host_restricted"))
        .when(principal == F.lit("User:*"), F.lit("wildcard_principal"))
        .when(F.size(ops) == 0, F.lit("no_operation"))
        .when(F.size(resources) == 0, F.lit("no_resource"))
        .when(F.exists(ops, lambda o: o.isNull()), F.lit("unknown_operation"))
    )
    return decls.select(
        "decl_id",
        "declared_at",
        "scope",
        principal.alias("principal"),
        ops.alias("operations"),
        resources.alias("resources"),
        F.coalesce(F.col("pattern_type"), F.lit("LITERAL")).alias("pattern_type"),
        reason.alias("reason"),
    )


def expand_declarations(validated: DataFrame) -> DataFrame:
    """One row per (accepted declaration, operation, resource)."""
    accepted = validated.where(F.col("reason").isNull())
    return (
        accepted.select("decl_id", "declared_at", "scope", "principal", "pattern_type",
                        F.explode("operations").alias("operation"), "resources")
        .select("decl_id", "declared_at", "scope", "principal", "pattern_type", "operation",
                F.explode("resources").alias("r"))
        .select(
            "decl_id",
            "declared_at",
            "scope",
            "principal",
            F.col("r.type").alias("resource_type"),
            F.col("r.name").alias("pattern"),
            "pattern_type",
            "operation",
        )
    )


def acl_grants(decls: DataFrame, with_history: bool = False) -> DataFrame:
    """Distinct single grants with the number of accepted declarations yielding each.

    ``with_history`` adds ``valid_from``, the earliest declaration time, for
    point-in-time checks.
    """
    aggs = [F.count_distinct("decl_id").alias("declarations")]
    if with_history:
        aggs.append(F.min("declared_at").alias("valid_from"))
    return expand_declarations(validate_declarations(decls)).groupBy(*GRANT_COLS).agg(*aggs)


def grant_changes(decls: DataFrame, start: Column, end: Column) -> DataFrame:
    """Grants with more accepted declarations at ``end`` than at ``start``.

    ``before`` and ``after`` count them; ``change`` is ``added`` for a new
    grant, else ``repeated``, as declarations are never withdrawn.
    """
    known = F.col("declared_at") <= start
    changed_at = F.when(~known, F.col("declared_at"))
    counted = expand_declarations(validate_declarations(decls.where(F.col("declared_at") <= end))).groupBy(*GRANT_COLS).agg(
        F.count_distinct(F.when(known, F.col("decl_id"))).alias("before"), F.count_distinct("decl_id").alias("after"),
        F.min(changed_at).alias("first_change"), F.max(changed_at).alias("last_change"),
    )
    change = F.when(F.col("before") == 0, "added").otherwise("repeated").alias("change")
    return counted.where("after > before").select(*GRANT_COLS, "before", "after", change, "first_change", "last_change")


def rejected_declarations(decls: DataFrame) -> DataFrame:
    return validate_declarations(decls).where(F.col("reason").isNotNull()).select("decl_id", "reason")


# ---------------------------------------------------------------------------
# Role bindings


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def binding_state(commands: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Fold role-binding commands into the bindings in force.

    A binding is in force when its latest command is ``create``.  ``since_seq``
    and ``since`` give its earliest create after its last delete.  With
    ``previous`` (an earlier result of this function) only newer commands need
    to be passed: bindings they do not touch are carried over, and a binding
    still in force keeps its ``since`` unless a newer delete reset it.
    Output: the binding columns, ``since_seq``, ``since`` and ``last_seq``.
    """
    cmd = commands.select(*BINDING_COLS, "seq", "issued_at", "action")
    summary = cmd.groupBy(*BINDING_COLS).agg(
        F.max_by("action", "seq").alias("last_action"),
        F.max(F.when(F.col("action") == "delete", F.col("seq"))).alias("last_delete"),
        F.max("seq").alias("last_seq"),
    )
    creates = cmd.where(F.col("action") == "create").alias("c")
    s = summary.alias("s")
    after = creates.join(s, _null_safe_on(creates, s, BINDING_COLS)).where(
        F.col("s.last_delete").isNull() | (F.col("c.seq") > F.col("s.last_delete"))
    )
    first_create = after.groupBy(*[F.col(f"c.{c}").alias(c) for c in BINDING_COLS]).agg(
        F.min_by(F.struct(F.col("c.seq").alias("seq"), F.col("c.issued_at").alias("at")), F.col("c.seq")).alias("fc"),
        F.first("s.last_action").alias("last_action"),
        F.first("s.last_delete").alias("last_delete"),
        F.first("s.last_seq").alias("last_seq"),
    )
    new_state = first_create.where(F.col("last_action") == "create").select(
        *BINDING_COLS,
        F.col("fc.seq").alias("since_seq"),
        F.col("fc.at").alias("since"),
        "last_seq",
        F.col("last_delete").isNotNull().alias("_reset"),
    )
    if previous is None:
        return new_state.drop("_reset")

    # bindings touched by the new commands, in force or not
    touched = summary.select(*BINDING_COLS).alias("t")
    prev = previous.alias("p")
    untouched = prev.join(touched, _null_safe_on(prev, touched, BINDING_COLS), "left_anti")
    n = new_state.alias("n")
    p2 = previous.alias("p2")
    carried = n.join(p2, _null_safe_on(n, p2, BINDING_COLS), "left").select(
        *[F.col(f"n.{c}").alias(c) for c in BINDING_COLS],
        F.when(~F.col("n._reset") & F.col("p2.since_seq").isNotNull(), F.col("p2.since_seq"))
        .otherwise(F.col("n.since_seq"))
        .alias("since_seq"),
        F.when(~F.col("n._reset") & F.col("p2.since_seq").isNotNull(), F.col("p2.since"))
        .otherwise(F.col("n.since"))
        .alias("since"),
        F.col("n.last_seq").alias("last_seq"),
    )
    return untouched.select(*BINDING_COLS, "since_seq", "since", "last_seq").unionByName(carried)


def role_grants(bindings: DataFrame, role_operations: DataFrame, extra_cols: list[str] | None = None) -> DataFrame:
    """Expand bindings through the role table into single grants.

    A binding on ``Type:name`` takes the role's rows for that resource type,
    with pattern ``name``; a binding with no resource takes all the role's
    rows with the pattern ``*``.  Roles match exactly, case included.
    Output: one row per (binding, grant) with the grant columns and ``extra_cols``.
    """
    extra_cols = extra_cols or []
    parts = F.split(F.col("resource"), ":", 2)
    b = bindings.select(
        *BINDING_COLS,
        *extra_cols,
        F.get(parts, 0).alias("_rtype"),
        F.get(parts, 1).alias("_name"),
    )
    ops = role_operations.select(
        F.col("role").alias("_role"), F.col("resource_type").alias("_ro_type"), F.col("operation").alias("_ro_op")
    ).distinct()
    ops_b = bounded_broadcast(ops, MAX_BROADCAST_RULES)
    ops = ops_b if ops_b is not None else ops
    scoped = b.where(F.col("resource").isNotNull() & F.col("_name").isNotNull()).join(
        ops, (F.col("role") == F.col("_role")) & (F.col("_rtype") == F.col("_ro_type"))
    ).select(
        "scope", "principal", F.col("_ro_type").alias("resource_type"), F.col("_name").alias("pattern"),
        F.coalesce(F.col("pattern_type"), F.lit("LITERAL")).alias("pattern_type"), F.col("_ro_op").alias("operation"),
        *BINDING_COLS[2:3], *extra_cols, F.col("resource").alias("_resource"), F.col("pattern_type").alias("_pt"),
    )
    whole = b.where(F.col("resource").isNull()).join(ops, F.col("role") == F.col("_role")).select(
        "scope", "principal", F.col("_ro_type").alias("resource_type"), F.lit("*").alias("pattern"),
        F.lit("LITERAL").alias("pattern_type"), F.col("_ro_op").alias("operation"),
        *BINDING_COLS[2:3], *extra_cols, F.col("resource").alias("_resource"), F.col("pattern_type").alias("_pt"),
    )
    return scoped.unionByName(whole)


def role_grant_table(bindings: DataFrame, role_operations: DataFrame) -> DataFrame:
    """Distinct role grants with the number of bindings in force yielding each."""
    return role_grants(bindings, role_operations).groupBy(*GRANT_COLS).agg(F.count(F.lit(1)).alias("bindings"))


# ---------------------------------------------------------------------------
# Directory groups

_UID = r"^\s*(?i:uid)=([^,]*)"
_CN = r"^\s*(?i:cn)=([^,]*)"


def group_user_members(groups: DataFrame) -> DataFrame:
    """``(group_name, principal)`` for every member entry that names a user."""
    entries = groups.select("group_name", F.explode(F.array_distinct("members")).alias("m"))
    return (
        entries.where(F.col("m").rlike(_UID))
        .select("group_name", F.concat(F.lit("User:"), trim_ws(F.regexp_extract("m", _UID, 1))).alias("principal"))
        .distinct()
    )


def group_group_members(groups: DataFrame) -> DataFrame:
    """``(group_name, member_group)`` for member entries naming an existing group."""
    entries = groups.select("group_name", F.explode(F.array_distinct("members")).alias("m"))
    named = entries.where(F.col("m").rlike(_CN)).select(
        "group_name", trim_ws(F.regexp_extract("m", _CN, 1)).alias("member_group")
    )
    existing = groups.select(F.col("group_name").alias("member_group")).distinct()
    return named.join(existing, "member_group", "left_semi").distinct()


def member_grants(grants: DataFrame, members: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each user member of group g receives the grants of principal ``Group:g``.

    Output: ``principal`` (the member), ``source_group``, the other grant
    columns and ``carry`` columns of the group's grant.
    """
    carry = carry or []
    held = grants.where(F.col("principal").startswith("Group:")).select(
        F.expr("substring(principal, 7)").alias("source_group"),
        *[c for c in GRANT_COLS if c != "principal"],
        *carry,
    )
    m = members.select(F.col("group_name").alias("source_group"), F.col("principal"))
    return held.join(m, "source_group").select("principal", "source_group", *[c for c in GRANT_COLS if c != "principal"], *carry)


# ---------------------------------------------------------------------------
# Coverage of a request by a grant


def cover_rules(grants: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Grants as match rules, with columns prefixed ``rule_``.

    ``rule_match_type`` is the request resource type the rule applies to.  A
    grant of Create or All on the Cluster also lets its holder create any topic; it
    appears a second time with match type ``Topic`` and ``rule_any_topic``,
    so that the join keeps its equality keys.
    """
    carry = carry or []
    base = grants.select(*GRANT_COLS, *carry)
    normal = base.withColumn("match_type", F.col("resource_type")).withColumn("any_topic", F.lit(False))
    create = (
        base.where((F.col("resource_type") == "Cluster") & F.col("operation").isin("Create", "All"))
        .withColumn("match_type", F.lit("Topic"))
        .withColumn("any_topic", F.lit(True))
    )
    rules = normal.unionByName(create)
    return rules.select(*[F.col(c).alias(f"rule_{c}") for c in rules.columns])


def name_covers(pattern: Column, pattern_type: Column, name: Column) -> Column:
    """``*`` matches any name, LITERAL an equal name, PREFIXED a name starting with it."""
    return F.coalesce(
        (pattern == F.lit("*"))
        | ((pattern_type == F.lit("LITERAL")) & (name == pattern))
        | ((pattern_type == F.lit("PREFIXED")) & name.startswith(pattern)),
        F.lit(False),
    )


def operation_covers(granted: Column, wanted: Column) -> Column:
    """Equal, or the grant is All, or Describe is wanted and Read/Write/Delete/Alter is granted."""
    return F.coalesce(
        (granted == wanted)
        | (granted == F.lit("All"))
        | ((wanted == F.lit("Describe")) & granted.isin(*IMPLIES_DESCRIBE)),
        F.lit(False),
    )


def rule_covers(req: Callable[[str], Column], rule: Callable[[str], Column] = lambda c: F.col(f"rule_{c}")) -> Column:
    """Join condition: the rule covers the request.  ``req(c)`` gives request column c."""
    keys = (
        (rule("scope") == req("scope"))
        & (rule("principal") == req("principal"))
        & (rule("match_type") == req("resource_type"))
    )
    name_ok = rule("any_topic") | name_covers(rule("pattern"), rule("pattern_type"), req("resource_name"))
    op_ok = F.when(rule("any_topic"), req("operation") == F.lit("Create")).otherwise(
        operation_covers(rule("operation"), req("operation"))
    )
    return keys & name_ok & op_ok


def match_requests(requests: DataFrame, grants: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every (request, covering grant) pair; uncovered requests give no row."""
    rules = materialize(cover_rules(grants, carry))
    small = bounded_broadcast(rules, MAX_BROADCAST_RULES)
    rules = small if small is not None else rules
    return requests.join(rules, rule_covers(lambda c: requests[c]), "inner")


def _flag_exists(df: DataFrame, other: DataFrame, cond: Column, name: str) -> DataFrame:
    return df.withColumn(name, other.where(cond).exists())


# Outer columns of a correlated subquery are qualified with this alias: an
# unqualified name could bind to a column inside the subquery's own plan.
_OUTER = "_outer"


def _outer(c: str) -> Column:
    return F.col(f"{_OUTER}.{c}").outer()


def super_user_flag(requests: DataFrame, super_users: DataFrame, name: str = "_super") -> DataFrame:
    su = super_users.select(F.col("principal").alias("su_principal"), F.col("scope").alias("su_scope")).distinct()
    small = bounded_broadcast(su, MAX_BROADCAST_RULES)
    su = small if small is not None else su
    cond = (F.col("su_principal") == _outer("principal")) & (F.col("su_scope") == _outer("scope"))
    return _flag_exists(requests.alias(_OUTER), su, cond, name)


def granted_flag(requests: DataFrame, grants: DataFrame, name: str = "_granted",
                 extra: Callable[[Callable[[str], Column]], Column] | None = None,
                 carry: list[str] | None = None) -> DataFrame:
    """Add a boolean: some grant covers the request.

    With a rules table of checked small size this is a broadcast existence
    join and the requests are never shuffled.  Otherwise the distinct
    request tuples are decided first, which shrinks a hot principal to its
    distinct resources, and the flag is joined back.
    """
    rules = materialize(cover_rules(grants, carry))
    small = bounded_broadcast(rules, MAX_BROADCAST_RULES)

    def cond(req):
        c = rule_covers(req)
        return c & extra(req) if extra is not None else c

    if small is not None:
        return _flag_exists(requests.alias(_OUTER), small, cond(_outer), name)
    cols = REQUEST_TUPLE + (["timestamp"] if extra is not None else [])
    # Distinct tuples shrink a hot principal to its distinct resources; the
    # salt spreads what remains over SALT_BUCKETS tasks, with every rule
    # copied once per bucket.
    tuples = requests.select(*cols).distinct().withColumn(
        "_salt", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(SALT_BUCKETS))
    )
    salted = rules.withColumn("rule_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))

    def salted_cond(req):
        return cond(req) & (F.col("rule_salt") == req("_salt"))

    decided = _flag_exists(tuples.alias(_OUTER), salted, salted_cond(_outer), name).drop("_salt")
    t = decided.alias("t")
    r = requests.alias("r")
    return r.join(t, _null_safe_on(r, t, cols), "left").select("r.*", F.coalesce(F.col(f"t.{name}"), F.lit(False)).alias(name))


def decide(requests: DataFrame, grants: DataFrame, super_users: DataFrame,
           extra: Callable[[Callable[[str], Column]], Column] | None = None,
           carry: list[str] | None = None) -> DataFrame:
    """Requests with ``allowed`` and ``reason``: super_user, else grant, else no_grant."""
    flagged = granted_flag(super_user_flag(requests, super_users), grants, extra=extra, carry=carry)
    reason = F.when(F.col("_super"), F.lit("super_user")).when(F.col("_granted"), F.lit("grant")).otherwise(F.lit("no_grant"))
    return flagged.withColumn("reason", reason).withColumn("allowed", F.col("reason") != F.lit("no_grant")).drop("_super", "_granted")


# ---------------------------------------------------------------------------
# Coverage of one grant by another, as exact equi-joins


def _covering_keys(df: DataFrame) -> DataFrame:
    """For each grant, every (pattern kind, pattern, operation) of a grant that would cover it.

    A covering pattern is ``*`` (kind ANY), the same LITERAL pattern, or any
    prefix of the pattern as PREFIXED.  A covering operation is the same
    one, All, or for Describe also Read, Write, Delete and Alter.  Expanding
    the covered side turns the cover test into an equi-join, so no pair of
    grants is compared unless it matches.
    """
    n = F.length("pattern")
    prefixes = F.transform(F.sequence(F.lit(0), n), lambda i: F.substring(F.col("pattern"), 1, i))
    prefixes = F.when(F.col("pattern").isNull(), F.array().cast("array<string>")).otherwise(prefixes)
    kinds = F.array_union(
        F.array(F.struct(F.lit("ANY").alias("k"), F.lit("*").alias("p"))),
        F.concat(
            F.when(
                F.col("pattern_type") == "LITERAL",
                F.array(F.struct(F.lit("LITERAL").alias("k"), F.col("pattern").alias("p"))),
            ).otherwise(F.array().cast("array<struct<k:string,p:string>>")),
            F.transform(prefixes, lambda p: F.struct(F.lit("PREFIXED").alias("k"), p.alias("p"))),
        ),
    )
    ops = F.array_distinct(
        F.concat(
            F.array(F.col("operation"), F.lit("All")),
            F.when(F.col("operation") == "Describe", F.array(*[F.lit(o) for o in IMPLIES_DESCRIBE])).otherwise(
                F.array().cast("array<string>")
            ),
        )
    )
    return df.withColumn("_kp", F.explode(kinds)).withColumn("_cop", F.explode(ops))


def _cover_kind(df: DataFrame) -> DataFrame:
    return df.withColumn("_ck", F.when(F.col("pattern") == "*", F.lit("ANY")).otherwise(F.col("pattern_type")))


def cover_pairs(coverers: DataFrame, covered: DataFrame) -> DataFrame:
    """All pairs where a coverer grant covers a covered grant.

    Both sides hold :data:`GRANT_COLS`; the result has them prefixed ``c_``
    (coverer) and ``x_`` (covered).  Grants are exploded out of short lists of
    declarations, so Spark takes them for smaller than they are; both sides are
    shuffled, lest one of them be gathered in the driver for a broadcast.
    """
    x = _covering_keys(covered.select(*GRANT_COLS)).select(
        *[F.col(c).alias(f"x_{c}") for c in GRANT_COLS],
        F.col("_kp.k").alias("_k"),
        F.col("_kp.p").alias("_p"),
        F.col("_cop").alias("_op"),
    )
    c = _cover_kind(coverers.select(*GRANT_COLS)).select(*[F.col(col).alias(f"c_{col}") for col in GRANT_COLS], "_ck")
    on = (
        (x["x_scope"] == c["c_scope"])
        & (x["x_principal"] == c["c_principal"])
        & (x["x_resource_type"] == c["c_resource_type"])
        & (x["_k"] == c["_ck"])
        & (x["_p"] == c["c_pattern"])
        & (x["_op"] == c["c_operation"])
    )
    return x.join(c.hint("merge"), on).select(*[f"c_{col}" for col in GRANT_COLS], *[f"x_{col}" for col in GRANT_COLS]).distinct()
