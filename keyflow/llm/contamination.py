"""Benchmark passages in training documents, found with a positional inverted index.

The index lists where each word of the benchmark stands in the documents.  A
passage is looked up by its rarest words: their lists, each moved back by the
word's place in the passage, meet where the passage may start.  Only there are
the other words looked up.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

PASSAGE = 10
RAREST = 3
SLOP = 5
SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def folded_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of other characters, A-Z lower-cased."""
    plain = F.translate(
        F.coalesce(text, F.lit("")), SEPARATORS + string.ascii_uppercase, " " * len(SEPARATORS) + string.ascii_lowercase
    )
    return F.array_remove(F.split(plain, " "), "")


def passages(items: DataFrame) -> DataFrame:
    """The passages of each item: ``item_id`` and ``words``.

    A passage is PASSAGE consecutive words; a shorter item is one passage, and
    an item without words has none.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - PASSAGE + 1, F.lit(1)))
    return (
        items.select("item_id", folded_words(F.col("text")).alias("all"))
        .where(F.size("all") > 0)
        .select("item_id", F.explode(F.transform(starts, lambda s: F.slice("all", s, PASSAGE))).alias("words"))
        .distinct()
    )


def word_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Where the words of ``vocabulary`` (``word``, ``term``) stand: ``term``, ``doc_id``, ``pos``."""
    return (
        docs.select("doc_id", F.posexplode(folded_words(F.col("text"))).alias("pos", "word"))
        .join(vocabulary, "word")
        .select("term", "doc_id", "pos")
    )


def find_passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where passages of ``items`` (``item_id``, ``text``) stand in ``docs`` (``doc_id``, ``text``).

    Returns exact matches (``doc_id``, ``start``, ``length``, ``item_id``) and
    near ones: items with a passage whose RAREST rarest words all stand within
    SLOP words of their places (``doc_id``, ``item_id``).

    Null texts have no words; rows with a null id match nothing; a repeated row
    counts once; empty tables give empty results.
    """
    found = stored(passages(items.where("item_id is not null")), "benchmark-passages")
    texts = found.select(F.xxhash64("words").alias("passage"), "words").distinct()
    spelled = texts.select("passage", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    vocabulary = stored(
        spelled.select("word").distinct().select("word", F.xxhash64("word").alias("term")), "benchmark-words"
    )
    index = stored(word_index(docs.where("doc_id is not null"), vocabulary), "word-index")

    counts = stored(index.groupBy("term").agg(F.count("*").alias("found")), "word-counts")
    terms = stored(
        spelled.withColumn("term", F.xxhash64("word")).join(counts, "term", "left").drop("word"), "benchmark-terms"
    )
    same = Window.partitionBy("passage")
    found_once = F.coalesce("found", F.lit(0))
    rarest = stored(
        terms.withColumns(
            {"rank": F.row_number().over(same.orderBy(found_once, "place")), "fewest": F.min(found_once).over(same)}
        )
        .where((F.col("rank") <= RAREST) & (F.col("fewest") > 0))
        .select("term", "passage", "place", "length", F.expr("shiftleft(1, rank - 1)").alias("bit")),
        "benchmark-rarest",
    )
    # Each rare word says where the passage would start; the bits say which of them agree.
    starts = index.join(rarest, "term").select(
        "doc_id", "passage", "length", "bit", (F.col("pos") - F.col("place")).alias("start")
    )
    order = Window.partitionBy("doc_id", "passage").orderBy("start")
    wanted = F.pow(F.lit(2), F.least("length", F.lit(RAREST))).cast("int") - 1
    agreed = stored(
        starts.withColumns(
            {
                "exact": F.bit_or("bit").over(order.rangeBetween(0, 0)) == wanted,
                "near": F.bit_or("bit").over(order.rangeBetween(-SLOP, 0)) == wanted,
            }
        )
        .where("near")
        .select("doc_id", "passage", "length", "start", "exact")
        .distinct(),
        "passage-candidates",
    )
    # The words besides the rarest must stand in their places too.
    expected = agreed.where("exact").join(terms.select("passage", "place", "term"), "passage").select(
        "doc_id", "passage", "start", "length", "term", (F.col("start") + F.col("place")).alias("pos")
    )
    suspects = stored(agreed.where("exact").select("doc_id").distinct(), "passage-documents")
    matches = (
        index.join(suspects, "doc_id", "left_semi")
        .join(expected, ["doc_id", "pos", "term"])
        .groupBy("doc_id", "passage", "start", "length")
        .agg(F.count_distinct("pos").alias("standing"))
        .where("standing = length")
    )
    owners = found.select("item_id", F.xxhash64("words").alias("passage"))
    return (
        matches.join(owners, "passage").select("doc_id", "start", "length", "item_id"),
        agreed.join(owners, "passage").select("doc_id", "item_id").distinct(),
    )


def covered_words(matches: DataFrame) -> DataFrame:
    """How many words of each document stand in a match: ``doc_id``, ``n_hit``."""
    end = F.col("start") + F.col("length")
    before = Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(before), F.col("start")))
    spans = matches.select("doc_id", "start", "length").distinct().withColumn("fresh", F.greatest(fresh, F.lit(0)))
    return spans.groupBy("doc_id").agg(F.sum("fresh").cast("long").alias("n_hit"))
