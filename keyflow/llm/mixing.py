"""Mixing sources to target weights with hash-threshold histograms.

Every document gets a pseudo-random position from a hash of its id.  A source
that shall give a fraction of its words gives the documents below a threshold
position.  The threshold is found from histograms of words by position: each
level refines only the bucket that the budget falls into, so no sort is needed
and budgets are nested (a larger one keeps all that a smaller one took).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def position(doc_id: Column) -> Column:
    """The document's place in the mixing order, as an integer of LEVELS * BUCKET_BITS bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - LEVELS * BUCKET_BITS)


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source shall give.

    ``totals`` has one row per source (``source``, ``source_size``).  Sources
    in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times all words.  No source gives more than ``most`` times its
    size; what it can't give goes to the others by weight.

    The table of sources is ranked as a whole; it has one short row for each.
    """
    every = Window.partitionBy(F.lit(0))
    ranked = totals.withColumn("turn", F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") - 1) % len(weights) + 1)
    before = every.orderBy("ratio", "turn").rowsBetween(Window.unboundedPreceding, -1)
    # Sources reach their limits in the order of limit / weight.
    filled = (
        ranked.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumns(
            {
                "left": F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
                "weight_left": F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
            }
        )
        .withColumn("full", F.col("left") / F.col("weight_left") >= F.col("ratio"))
    )
    rate = F.max(F.when(~F.col("full"), F.col("left") / F.col("weight_left"))).over(every)
    return filled.select(
        "source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(rate * F.col("weight")).alias("target")
    )


def mixing_plan(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How often each source's documents are taken.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  Returns one row per
    source: ``source``, ``source_size``, ``target``, ``whole`` (times that all
    its documents are taken), ``threshold`` (documents with a smaller
    ``position`` are taken once more) and ``closing`` (the document taken last,
    to come as near to the target as one document can).  See ``times_taken``.

    A null source is a source; rows with equal ids are taken together; an
    empty table gives an empty plan; a source without words gets target 0.
    """
    sized = docs.select("source", "size", position(F.col("doc_id")).alias("place"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    share_of = F.col("target") / F.col("source_size")
    whole = F.when(F.col("source_size") > 0, F.floor(share_of)).otherwise(0)
    plan = stored(
        source_targets(stored(totals, "mix-totals"), weights, share, most).withColumn("whole", whole.cast("int")),
        "mix-targets",
    )
    edge = plan.select(
        F.col("source").alias("of"), F.lit(0).cast("long").alias("edge"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("need"),
    )
    for level in range(1, LEVELS + 1):
        bucket = F.shiftrightunsigned("place", (LEVELS - level) * BUCKET_BITS)
        inside = sized.withColumn("bucket", bucket).join(
            edge, F.col("source").eqNullSafe(F.col("of")) & (F.shiftrightunsigned("bucket", BUCKET_BITS) == F.col("edge"))
        )
        histogram = inside.groupBy("of", "bucket").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        edge = stored(
            histogram.withColumn("running", running)
            .where(F.col("running") > F.col("need"))
            .groupBy("of")
            .agg(F.min(F.struct("bucket", "words", (F.col("need") - F.col("running") + F.col("words")).alias("need"))).alias("at"))
            .select("of", F.col("at.bucket").alias("edge"), "at.words", "at.need"),
            "mix-edges",
        )
    # What is still missing is less than the document at the edge; the one that fits it best closes the gap.
    gap = F.abs(F.col("size") - F.col("need"))
    closing = (
        docs.select("doc_id", "source", "size", position(F.col("doc_id")).alias("place"))
        .join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.col("place") >= F.col("edge")) & (gap < F.col("need")))
        .groupBy("of")
        .agg(F.min(F.struct(gap.alias("gap"), "place", "doc_id")).getField("doc_id").alias("closing"))
    )
    found = edge.withColumnRenamed("of", "edge_of").join(closing, F.col("edge_of").eqNullSafe(F.col("of")), "left").drop("of")
    return plan.join(found, F.col("source").eqNullSafe(F.col("edge_of")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("edge", F.lit(0)).cast("long").alias("threshold"), "closing"
    )


def times_taken(doc_id: Column, whole: Column, threshold: Column, closing: Column) -> Column:
    """Copies of a document in the mix, given its source's row of the plan."""
    return whole + F.when((position(doc_id) < threshold) | (doc_id == closing), 1).otherwise(0)


def mix(docs: DataFrame, **budget: object) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each row as often as the mix takes it.

    ``budget`` takes the parameters of ``mixing_plan``.  Needs ``doc_id``,
    ``text`` and ``source``; other columns are carried along.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = stored(mixing_plan(stored(sized, "mix-sizes"), **budget), "mix-plan").select(
        F.struct("source", "whole", "threshold", "closing").alias("mix__plan")
    )
    copies = times_taken(F.col("doc_id"), *[F.col(f"mix__plan.{c}") for c in ("whole", "threshold", "closing")])
    return (
        docs.join(plan, F.col("source").eqNullSafe(F.col("mix__plan.source")))
        .withColumn("mix__copy", F.explode(F.array_repeat(F.lit(0), copies)))
        .select(*[docs[c] for c in docs.columns])
    )
