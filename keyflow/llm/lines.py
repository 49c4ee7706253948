"""Removal of lines that follow a recurring template.

Lines are parsed by a tree of fixed depth: first by their number of tokens, then
by their leading tokens.  Numbers and the like are variable from the start.  In
each leaf, the other tokens are ranked by how many different lines have them in
their place, in powers of two.  A line's template is made of its highest ranks,
as many as it takes to fix most of the line.  So the words of a template outrank
the values of its fields, however many lines there are and whatever else is in
the leaf.  A template found in several documents is boilerplate, and its lines
go from all but the first of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

LEADING = 3
RECURRING = 3
# Share of a template's tokens that must be fixed, besides the leading ones, which are equal throughout a leaf.
FIXED = 0.6
VARIABLE = "<*>"
NUMBERED = r"(?<!\S)[^\s0-9]*+[0-9]\S*"
WORD = r"(?<!\S)[^\s0-9\p{L}]*+\p{L}[^\s0-9]*+(?!\S)"
# Bits of a token's hash; its rank stands above them.
HASHED = 57


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def masked(line: Column) -> Column:
    """The line without outer blanks, each token with a digit replaced by VARIABLE.

    A line with more numbers than words is data, such as a row of a table, and keeps its digits.
    """
    line = F.trim(line)
    worded = line.rlike("[0-9]") & (F.regexp_count(line, F.lit(WORD)) >= F.regexp_count(line, F.lit(NUMBERED)))
    return F.when(worded, F.regexp_replace(line, NUMBERED, VARIABLE)).otherwise(line)


def leaf(line: Column) -> Column:
    """The leaf of the parse tree that a masked line belongs to."""
    tokens = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.xxhash64(tokens, F.substring_index(line, " ", LEADING))


def line_templates(kinds: DataFrame) -> DataFrame:
    """The ``template`` of each distinct masked line (``leaf``, ``line``, ``low``, ``high``, ``n``) that has one.

    Lines of leading tokens only and those that keep their digits are templates of their own.
    """
    about = ["leaf", "line_hash", "low", "high", "n"]
    kinds = kinds.withColumns({"line_hash": F.xxhash64("line"), "rest": F.slice(F.split("line", " "), LEADING + 1, 1 << 30)})
    whole = (F.size("rest") == 0) | F.col("line").rlike("[0-9]")
    tokens = kinds.where(~whole).select(*about, F.size("rest").alias("size"), F.posexplode("rest").alias("place", "token"))
    hashed = F.xxhash64("place", "token").bitwiseAND(F.lit((1 << HASHED) - 1))
    ranks = (
        tokens.groupBy("leaf", "place", "token").agg(F.sum("n").alias("seen"), F.count("*").alias("kinds"))
        .where(F.col("seen") >= RECURRING)
        .select("leaf", "place", "token", (F.shiftleft(F.floor(F.log2("kinds")), HASHED) + hashed).alias("ranked"))
    )
    least = F.ceil(F.col("size") * FIXED).cast("int")
    lowest = F.shiftleft(F.shiftright(F.get("ranked", least - 1), HASHED), HASHED)
    fixed = (
        tokens.join(ranks, ["leaf", "place", "token"])
        .groupBy(*about, "size")
        .agg(F.sort_array(F.collect_list("ranked"), asc=False).alias("ranked"))
        .where(F.size("ranked") >= least)
        .withColumn("lowest", lowest)
        .select(*about, F.xxhash64(F.filter("ranked", lambda token: token >= F.col("lowest"))).alias("template"))
    )
    return fixed.unionByName(kinds.where(whole).select(*about, F.col("line_hash").alias("template")))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """Masked lines that follow a recurring template: ``line_hash`` and ``keeper``, the smallest ``doc_id`` with it."""
    lines = (
        docs.select("doc_id", F.explode(F.array_distinct(F.transform(lines_of(F.col("text")), masked))).alias("line"))
        .where("line != ''")
        .withColumn("leaf", leaf(F.col("line")))
    )
    ends = [F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")]
    shared = f"low < high and n >= {RECURRING}"
    line_hash = F.xxhash64("line")
    leaves = lines.groupBy("leaf").agg(*ends, F.min(line_hash).alias("line_hash"), F.max(line_hash).alias("other"))
    leaves = stored(leaves.where(shared), "line-leaves")
    # A line alone in its leaf is its own template.  Only other leaves need the text of their lines.
    alone = leaves.where("line_hash = other").select("line_hash", F.col("low").alias("keeper"))
    varied = stored(leaves.where("line_hash != other").select("leaf"), "varied-leaves")
    kinds = stored(lines.join(varied, "leaf").groupBy("leaf", "line").agg(*ends), "line-kinds")
    templates = stored(line_templates(kinds), "line-templates")
    found = (
        templates.groupBy("leaf", "template")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
        .where(shared)
        .select("leaf", "template", F.col("low").alias("keeper"))
    )
    return templates.join(found, ["leaf", "template"]).select("line_hash", "keeper").unionByName(alone)


def remove_template_lines(docs: DataFrame) -> DataFrame:
    """Drop lines whose template recurs in other documents.

    Returns for each row ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``,
    the text of the other lines.  The document with the smallest id keeps them.

    A null text has one empty line; empty lines are never dropped; lines that
    recur only within a document stay; rows with a null id keep all lines.
    """
    docs = docs.select("doc_id", "text")
    recurring = stored(recurring_lines(docs.where("doc_id is not null")), "recurring-lines")
    lines = lines_of(F.col("text"))
    text_hash = F.xxhash64("text").alias("text_hash")
    # The places of dropped lines are short, so few documents need a shuffle to get them.
    dropped = (
        docs.select("doc_id", text_hash, F.posexplode(F.transform(lines, lambda line: F.xxhash64(masked(line)))).alias("place", "line_hash"))
        .join(recurring, "line_hash")
        .where("doc_id != keeper")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("drop"))
    )
    kept = F.filter(lines, lambda line, place: ~F.array_contains("drop", place))
    return (
        docs.withColumn("text_hash", text_hash)
        .join(stored(dropped, "dropped-lines"), ["doc_id", "text_hash"], "left")
        .withColumn("kept", F.when(F.col("drop").isNull(), lines).otherwise(kept))
        .select(
            "doc_id", F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size("kept")).cast("long").alias("n_dropped"),
            F.array_join("kept", "\n").alias("kept"),
        )
    )
