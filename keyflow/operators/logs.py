"""Broker authorizer log lines parsed into typed access decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.timebuckets import hour_of, parse_utc_millis
from keyflow.operators.sequence import running_total

AUTHORIZER_LOGGER = "(kafka.authorizer.logger)"

# [time] LEVEL Principal = P is Allowed|Denied Operation = O from host = H on resource = T:PT:N (kafka.authorizer.logger)
DECISION_LINE = (
    r"(?s)^\[(\d{4}-\d{2}-\d{2}) (\d{2}:\d{2}:\d{2},\d{3})\] ([A-Z]+) Principal = ([^ ]+) is (Allowed|Denied)"
    r" Operation = ([^ ]+) from host = ([^ ]+) on resource = ([^ :]+):([^ :]+):(.*)"
    r" \(kafka\.authorizer\.logger\)\z"
)
FIELDS = ["day", "time", "level", "principal", "decision", "operation", "host", "resource_type", "pattern_type", "resource_name"]


def parse_decisions(lines: DataFrame) -> DataFrame:
    """Every input row with the decision fields, null where the line is no decision line."""
    matched = F.col("line").rlike(DECISION_LINE)
    # No field but the last can hold a space, so one replacement lists them all.
    listed = F.regexp_replace("line", DECISION_LINE, " ".join(f"${i + 1}" for i in range(len(FIELDS))))
    parsed = lines.withColumn("_fields", F.when(matched, F.split(listed, " ", len(FIELDS))))
    parsed = parsed.select("*", *[F.get("_fields", F.lit(i)).alias(f"_{n}" if i < 2 else n) for i, n in enumerate(FIELDS)])
    at = parse_utc_millis(F.concat_ws(" ", "_day", "_time"))
    return parsed.withColumn("at", at).withColumn("is_decision", F.col("at").isNotNull()).drop("_fields", "_day", "_time")


def first_copies(lines: DataFrame) -> DataFrame:
    """Lines resent by the shipper: of lines equal in broker and text keep the lowest line_id."""
    return lines.groupBy("broker", "line").agg(
        F.min_by(F.struct("line_id", "file"), F.col("line_id")).alias("_first")
    ).select(F.col("_first.line_id").alias("line_id"), "broker", F.col("_first.file").alias("file"), "line")


def decision_rows(lines: DataFrame) -> DataFrame:
    """Typed decisions, one per distinct (broker, line) decision line."""
    parsed = parse_decisions(first_copies(lines)).where("is_decision")
    return parsed.select(
        "line_id", "at", "level", "principal", "decision", "operation", "host",
        "resource_type", "pattern_type", "resource_name", "broker", "file",
    )


def broken_authorizer_lines(lines: DataFrame) -> DataFrame:
    """Lines of the authorizer logger that do not parse as a decision."""
    parsed = parse_decisions(lines)
    return parsed.where(F.col("line").endswith(AUTHORIZER_LOGGER) & ~F.col("is_decision")).select(
        "line_id", "broker", "file", F.lit("unparsed_decision").alias("reason")
    )


def denial_spells(decisions: DataFrame) -> DataFrame:
    """Unbroken runs of denials of one principal, operation and resource, in order of time and ``line_id``.

    Denials with the same number of allowed decisions before them form a
    spell, and the next allowed decision, which has that number too, ends it.
    These numbers are counted hour by hour, so a busy principal is spread over
    many tasks.
    """
    access = ["principal", "operation", "resource_type", "resource_name"]
    allowed = (F.col("decision") == "Allowed").cast("long")
    counted = running_total(decisions, access, hour_of(F.col("at")), ["at", "line_id"], allowed, "allowed_before")
    denied = F.col("decision") == "Denied"
    order = F.struct("at", "line_id")
    return (
        counted.groupBy(*access, "allowed_before")
        .agg(
            F.min(F.when(denied, order)).alias("first"), F.max(F.when(denied, F.col("at"))).alias("last_denied_at"),
            F.count_if(denied).alias("denied"), F.min(F.when(~denied, F.col("at"))).alias("restored_at"),
        )
        .where("denied > 0")
        .select(
            F.col("first.line_id").alias("first_line_id"), *access, F.col("first.at").alias("started_at"), "last_denied_at",
            "denied", (F.col("allowed_before") > 0).alias("had_access"), "restored_at",
        )
    )
