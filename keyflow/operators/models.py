"""Learned views of access behaviour: request anomaly scores and mined roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.access import GRANT_COLS, bounded_broadcast, materialize

# per-principal profile rows up to this many are broadcast to the request scan
MAX_BROADCAST_PRINCIPALS = 2_000_000

FEATURE_NAMES = ["resource", "operation", "host", "hour"]


def features() -> dict:
    """Request features modelled per principal, as columns."""
    return {
        "resource": F.concat_ws(":", F.col("resource_type"), F.coalesce(F.col("resource_name"), F.lit("\u0000"))),
        "operation": F.col("operation"),
        "host": F.col("host"),
        "hour": F.pmod(F.floor(F.unix_micros("timestamp") / F.lit(3_600_000_000)), F.lit(24)).cast("string"),
    }


def anomaly_scores(requests: DataFrame, training: DataFrame | None = None, alpha: float = 1.0) -> DataFrame:
    """Score each request by how unusual it is for its principal.

    The model is a per-principal categorical profile of four features
    (resource, operation, host, hour of day), counted over ``training``
    (all requests when omitted).  A request's score is its surprisal under
    the profile, ``-sum(log P(feature | principal))`` with add-``alpha``
    smoothing, so unseen values cost the most.  ``zscore`` compares the
    score with the principal's mean and deviation.  Everything is counts
    and equi-joins; the profile tables are as large as the distinct
    (principal, value) pairs, not the request log.
    """
    train = (training if training is not None else requests)
    scored = requests
    for name, expr in features().items():
        counted = train.select("principal", expr.alias("v"))
        pair = counted.groupBy("principal", "v").agg(F.count(F.lit(1)).alias(f"_c_{name}"))
        totals = counted.groupBy("principal").agg(
            F.count(F.lit(1)).alias(f"_n_{name}"), F.count_distinct("v").alias(f"_k_{name}")
        )
        small = bounded_broadcast(totals, MAX_BROADCAST_PRINCIPALS)
        scored = (
            scored.withColumn("v", expr)
            .join(pair, ["principal", "v"], "left")
            .join(small if small is not None else totals, "principal", "left")
            .drop("v")
        )
        c = F.coalesce(F.col(f"_c_{name}"), F.lit(0))
        n = F.coalesce(F.col(f"_n_{name}"), F.lit(0))
        k = F.coalesce(F.col(f"_k_{name}"), F.lit(0)) + 1
        scored = scored.withColumn(f"s_{name}", -F.log((c + alpha) / (n + alpha * k))).drop(
            f"_c_{name}", f"_n_{name}", f"_k_{name}"
        )
    score = sum((F.col(f"s_{name}") for name in FEATURE_NAMES), F.lit(0.0))
    scored = scored.withColumn("score", score)
    stats = materialize(
        scored.groupBy("principal").agg(F.avg("score").alias("_mu"), F.stddev_pop("score").alias("_sd"))
    )
    small_stats = bounded_broadcast(stats, MAX_BROADCAST_PRINCIPALS)
    out = scored.join(small_stats if small_stats is not None else stats, "principal").withColumn(
        "zscore", F.when(F.col("_sd") > 0, (F.col("score") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    )
    return out.select(
        "request_id", "timestamp", "principal", "resource_type", "resource_name", "operation", "host",
        *[F.col(f"s_{name}").alias(f"{name}_surprisal") for name in FEATURE_NAMES],
        "score", "zscore",
    )


def mine_roles(grants: DataFrame, roles: int = 10, min_members: int = 2) -> DataFrame:
    """A few roles that together reproduce most grants, and whom to bind to them.

    ``grants`` has the columns ``GRANT_COLS``.  A role is a set of operations
    on one resource type; a binding gives it to a principal for one pattern.
    Roles may overlap.  Each is chosen to reproduce the most grants that no
    earlier role gives, and is bound only where all its operations are held
    already, so no binding adds a right.

    Returns one row per binding: ``role`` (1 for the first chosen),
    ``resource_type``, ``operations``, the binding's ``scope``, ``principal``,
    ``pattern`` and ``pattern_type``, and of the role ``members`` (bindings),
    ``new_grants`` and ``share`` (of all grants, reproduced by the roles so
    far).  Roles with fewer than ``min_members`` bindings are left out.

    Only sets of operations are compared with each other.  There are few, as
    resource types have about a dozen operations, however many grants exist.
    """
    target = [c for c in GRANT_COLS if c != "operation"]
    held = materialize(grants.groupBy(*target).agg(F.sort_array(F.collect_set("operation")).alias("held")))
    sets = held.groupBy("resource_type", "held").agg(F.count("*").alias("bindings"))
    shared = F.array_intersect("held", "other").alias("operations")
    candidates = sets.join(sets.select("resource_type", F.col("held").alias("other")), "resource_type").select("resource_type", shared)
    fits = materialize(
        candidates.where(F.size("operations") > 0).distinct().join(sets, "resource_type")
        .where(F.size(F.array_except("operations", "held")) == 0)
    )
    total = held.agg(F.sum(F.size("held"))).first()[0]
    chosen, reproduced = [], 0
    while len(chosen) < roles:
        none = F.array().cast("array<string>")
        given = [none]
        for _, kind, operations, *_ in chosen:
            role = F.array(*[F.lit(o) for o in operations])
            bound = (F.col("resource_type") == kind) & (F.size(F.array_except(role, "held")) == 0)
            given.append(F.when(bound, role).otherwise(none))
        gain = F.sum(F.col("bindings") * F.size(F.array_except("operations", F.concat(*given)))).alias("gain")
        best = (
            fits.groupBy("resource_type", "operations").agg(gain, F.sum("bindings").alias("members"))
            .where((F.col("members") >= min_members) & (F.col("gain") > 0))
            .orderBy(F.desc("gain"), F.size("operations"), "resource_type", "operations").first()
        )
        if best is None:
            break
        reproduced += best.gain
        chosen.append((len(chosen) + 1, best.resource_type, best.operations, best.members, best.gain, reproduced / total))
    found = grants.sparkSession.createDataFrame(
        chosen, "role int, resource_type string, operations array<string>, members long, new_grants long, share double"
    )
    return found.join(held, "resource_type").where(F.size(F.array_except("operations", "held")) == 0).select(
        "role", "resource_type", "operations", *[c for c in target if c != "resource_type"], "members", "new_grants", "share"
    )


__all__ = ["anomaly_scores", "mine_roles"]
