"""Preparing a training corpus: a few stages over the ``documents`` table, each stored before the next reads it.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.contamination import find_passages
from keyflow.llm.languages import UNKNOWN, identified, learn_languages
from keyflow.llm.mixing import mix
from keyflow.llm.neardups import near_duplicates
from keyflow.llm.queries import SHARDS
from keyflow.llm.sharding import corpus_shards
from keyflow.llm.storage import stored
from keyflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: those without text or letters."""
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(identified(F.col("text"), model)["lang"] != UNKNOWN)


def row_key() -> Column:
    """A number for each row; rows that share their id and text share it."""
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose key is not in the one column of ``keys``."""
    return docs.join(keys.toDF("of"), row_key() == F.col("of"), "left_anti")


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that is linked by sharing 80% of its 5-word shingles.

    Rows are told apart by id and text, so a null or repeated id is no obstacle.
    Of rows that repeat both, one stays.
    """
    groups = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), words=5, percent=80)
    groups = groups.groupBy("doc_id", "component_id").agg(F.count("*").alias("n")).where("doc_id != component_id or n > 1")
    # Few rows go; the others pass without a shuffle of their texts.
    found = stored(groups, "near-duplicate-rows")
    copied = found.where("doc_id = component_id").select(F.col("doc_id").alias("of"))
    repeated = docs.join(copied, row_key() == F.col("of"), "left_semi").dropDuplicates(["doc_id", "text"])
    return without(docs, found.select("doc_id")).unionByName(repeated)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, row by row as ``distinct`` does."""
    exact, _ = find_passages(docs.select(row_key().alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    return without(docs, stored(exact.select("doc_id").distinct(), "contaminated"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring sources to their target weights; a document taken twice stands there twice."""
    return mix(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def sharded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard and slot of each row."""
    return corpus_shards(docs, SHARDS)


STAGES = [
    ("language", known_language),
    ("near-duplicates", distinct),
    ("decontamination", uncontaminated),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to the sharded corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
