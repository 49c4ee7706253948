"""Graph questions over groups and data flows, as iterated joins.

Each algorithm keeps its frontier and visited set as DataFrames and extends
them with one join per round, so every round is distributed.  Rounds stop
when the frontier is empty (breadth-first search) or no label changes
(label propagation); their number is the graph's diameter, not its size.
Every round is stored in the session's checkpoint folder, which cuts the
growing lineage and lets a lost executor recompute one round only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import checkpoint_root, run_folder

# columns of 64 bits, one bit for each source of a block
WORDS = [f"w{i}" for i in range(16)]
# what was reached before is merged every few rounds, as each round shuffles it
MERGE_EVERY = 4


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _bits(combine: Callable[[str], Column]) -> list[Column]:
    return [combine(w).alias(w) for w in WORDS]


def _any_bit(df: DataFrame) -> DataFrame:
    return df.where(" or ".join(f"{w} != 0" for w in WORDS))


def fewest_hops(sources: DataFrame, edges: DataFrame, members: DataFrame) -> DataFrame:
    """Every member of the nodes that each source reaches, with the fewest hops.

    ``sources`` holds ``node``, ``edges`` ``(node, next)`` and ``members``
    ``(node, member)``.  Output ``(src, member, hops)``; the members of the
    source itself have 0 hops.

    Sources that reach a node are kept as bits, since their pairs can be
    nearly as many as sources times nodes: a row says which sources of a
    block reach a node in just so many hops.  Pairs are written out last,
    without another shuffle.  Cycles end because a bit is found once.
    """
    spark = sources.sparkSession
    folder = run_folder(spark, "fewest_hops")
    block, place = F.floor(F.col("id") / (64 * len(WORDS))), F.col("id") % (64 * len(WORDS))
    sources.select("node").distinct().withColumn("id", F.monotonically_increasing_id()).select(
        "node", block.alias("block"), F.floor(place / 64).cast("int").alias("word"), (place % 64).cast("int").alias("bit")
    ).write.parquet(f"{folder}/sources")
    numbered = spark.read.parquet(f"{folder}/sources")
    one = F.expr("shiftleft(1L, bit)")
    found = numbered.select("node", "block", *[F.when(F.col("word") == i, one).otherwise(F.lit(0)).cast("long").alias(w) for i, w in enumerate(WORDS)])
    edges = _cut(edges.where("next is not null").select(F.col("node").alias("from"), "next").distinct())
    hops = 0
    while True:
        found.write.parquet(f"{folder}/reached/hops={hops}")
        last = spark.read.schema(found.schema).parquet(f"{folder}/reached/hops={hops}")
        if last.isEmpty():
            break
        reached = last if hops == 0 else reached.unionByName(last)
        if hops % MERGE_EVERY == MERGE_EVERY - 1:
            reached.groupBy("node", "block").agg(*_bits(F.bit_or)).write.parquet(f"{folder}/merged/{hops}")
            reached = spark.read.schema(found.schema).parquet(f"{folder}/merged/{hops}")
        step = last.join(edges, F.col("node").eqNullSafe(F.col("from"))).select(F.col("next").alias("node"), "block", *WORDS, F.lit(True).alias("new"))
        both = step.unionByName(reached.withColumn("new", F.lit(False))).groupBy("node", "block").agg(
            *_bits(lambda w: F.coalesce(F.bit_or(F.when(F.col("new"), F.col(w))), F.lit(0)).bitwiseAND(
                F.bitwise_not(F.coalesce(F.bit_or(F.when(~F.col("new"), F.col(w))), F.lit(0)))))
        )
        found = _any_bit(both)
        hops += 1
    levels = spark.read.schema(T.StructType([*found.schema, T.StructField("hops", T.IntegerType())])).parquet(f"{folder}/reached")
    members = members.select(F.col("node").alias("of"), "member").distinct()
    fewer = Window.partitionBy("member", "block").orderBy("hops").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        levels.join(members, F.col("node").eqNullSafe(F.col("of")))
        .groupBy("member", "block", "hops")
        .agg(*_bits(F.bit_or))
        .select("member", "block", "hops", *_bits(lambda w: F.col(w).bitwiseAND(F.bitwise_not(F.coalesce(F.bit_or(w).over(fewer), F.lit(0))))))
    )
    names = numbered.groupBy("block", "word").agg(F.array_sort(F.collect_list(F.struct("bit", "node"))).alias("names"))
    words = first.select("member", "block", "hops", F.posexplode(F.array(*WORDS)).alias("word", "bits")).where("bits != 0")
    return (
        words.join(names, ["block", "word"])
        .select("member", "hops", "bits", F.inline("names"))
        .where("shiftright(bits, bit) & 1 = 1")
        .select(F.col("node").alias("src"), "member", "hops")
    )


def group_closure(user_members: DataFrame, group_members: DataFrame) -> DataFrame:
    """Every user reachable from each group through member groups, at the least depth.

    ``user_members``: ``(group_name, principal)``; ``group_members``:
    ``(group_name, member_group)``.  A direct member has depth 0.
    """
    groups = user_members.select("group_name").unionByName(group_members.select("group_name"))
    reach = fewest_hops(groups.toDF("node"), group_members.select("group_name", "member_group").toDF("node", "next"),
                        user_members.select("group_name", "principal").toDF("node", "member"))
    return reach.select(F.col("src").alias("group_name"), F.col("member").alias("principal"), F.col("hops").alias("depth"))


def _app_topics(apps: DataFrame, col: str) -> DataFrame:
    return apps.select("app_id", F.explode(F.coalesce(F.col(col), F.array().cast("array<string>"))).alias("topic")).distinct()


def flow_components(apps: DataFrame) -> DataFrame:
    """Connected components of apps linked by a topic one writes and another reads.

    All writers and readers of a topic that has both are connected, so each
    such topic is a hub.  Labels (the smallest app id) propagate app -> hub
    -> app until none changes; labels only decrease, so the loop ends.
    """
    writes = _app_topics(apps, "sinks")
    reads = _app_topics(apps, "sources")
    hubs = writes.select("topic").distinct().join(reads.select("topic").distinct(), "topic")
    members = writes.unionByName(reads).join(hubs, "topic").distinct()
    labels = _cut(apps.select("app_id").distinct().withColumn("label", F.col("app_id")))
    while True:
        hub_label = members.join(labels, "app_id").groupBy("topic").agg(F.min("label").alias("hl"))
        offer = members.join(hub_label, "topic").groupBy("app_id").agg(F.min("hl").alias("offer"))
        updated = labels.join(offer, "app_id", "left").select(
            "app_id", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            (F.col("offer") < F.col("label")).alias("_changed"),
        )
        updated = _cut(updated)
        labels = updated.select("app_id", "label")
        if updated.where("_changed").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("app_id", F.col("label").alias("component"), "size")


def downstream(apps: DataFrame) -> DataFrame:
    """Apps transitively downstream of each topic, with the fewest hops."""
    reads = _app_topics(apps, "sources").select(F.col("topic").alias("node"), "app_id")
    writes = _app_topics(apps, "sinks").select(F.col("topic").alias("next"), "app_id")
    # A topic leads to every topic that one of its readers writes, if that is read in turn.
    edges = reads.join(writes, "app_id").join(reads.select(F.col("node").alias("next")), "next", "left_semi")
    reach = fewest_hops(reads.select("node"), edges.select("node", "next"), reads.toDF("node", "member"))
    return reach.select(F.col("src").alias("topic"), F.col("member").alias("app_id"), (F.col("hops") + 1).alias("hops"))
