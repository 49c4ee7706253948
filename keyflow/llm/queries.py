"""One query per operator, over a whole table: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.collocations import collocations
from keyflow.llm.contamination import covered_words, find_passages
from keyflow.llm.languages import identified, learn_languages
from keyflow.llm.lines import remove_template_lines
from keyflow.llm.mixing import mixing_plan, times_taken, word_count
from keyflow.llm.neardups import near_duplicates
from keyflow.llm.passages import remove_repeats
from keyflow.llm.secrets import BASE_KINDS, secrets, span_list
from keyflow.llm.sharding import corpus_shards
from keyflow.llm.storage import stored
from keyflow.llm.tokens import read_vocabulary, token_count
from keyflow.llm.vectors import near_vectors
from keyflow.llm.warc import archive_pages
from keyflow.sources.tables import read_table

SHARDS = 40
TOKEN_LIMIT = 1024
FOLDED_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighed 5, 2, 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    plan = stored(mixing_plan(sizes, weights=(5, 2, 1), share=1.5, most=2.0), "mix-plan").withColumnRenamed("source", "of")
    copies = times_taken(F.col("doc_id"), F.col("whole"), F.col("threshold"), F.col("closing"))
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken")
    )


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, its stored size and a checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "lang", "source", "n_chars",
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return corpus_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in each document: counts by pattern, a checksum of the patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", secrets(F.col("text")).alias("found"))
    by_pattern = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return docs.select(
        "doc_id", *counts, F.sha2(span_list(by_pattern), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by profiles learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = learn_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page as read back from the web archives it was written to, with what it revisits."""
    chunks = archive_pages(read_table(spark, tables_dir, "pages")).where("last")
    revisit = F.col("record_type") == "revisit"
    return chunks.select(
        "page_id",
        F.when(revisit, F.col("payload_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type", "refers_to",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in an earlier one, and a checksum of those that are kept."""
    whole, changed = remove_repeats(read_table(spark, tables_dir, "documents"))
    changed = changed.drop("kept").dropDuplicates(["doc_id", "text_sha256"])
    return whole.join(changed, ["doc_id", "text_sha256"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in how many; ``n_near`` counts near matches too."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    exact, near = find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    exact = stored(exact, "passage-matches")
    names = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    items = exact.groupBy("doc_id").agg(names.alias("items"))
    words = F.coalesce(F.regexp_count("text", F.lit(FOLDED_WORD)), F.lit(0)).cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        docs.select("doc_id", words.alias("n_words"))
        .join(stored(covered_words(exact).join(items, "doc_id"), "passage-hits"), "doc_id", "left")
        .join(stored(near.groupBy("doc_id").agg(F.count("*").alias("near")), "passage-near"), "doc_id", "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"),
            F.coalesce(F.array_size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"), F.coalesce("near", F.lit(0)).alias("n_near"),
        )
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their 3-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"), least=0.93)


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document follow a template of other documents, and a checksum of the rest."""
    docs = remove_template_lines(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1,024 tokens.

    ``vocabulary`` is the path of a byte-level BPE vocabulary; by default it is
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    known = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), known).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations(read_table(spark, tables_dir, "documents"))
