"""Sharding along a Hilbert curve.

Documents near each other on the curve are alike in all chosen dimensions at
once, so a run of the curve covers a small box of metadata.  Shards are runs of
equal length, and a reader that wants some languages, sources or lengths can
skip most of the files by their column statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

CELL_BITS = 5


def curve_steps(dims: int) -> list[int]:
    """Transition table of the Hilbert curve in ``dims`` dimensions.

    A state is an entry corner and a direction.  Entry ``state << dims |
    corner`` holds ``next state << dims | digit``, where ``corner`` has one bit
    of each coordinate and ``digit`` is the next digit of the curve index.
    """
    size, mask = 1 << dims, (1 << dims) - 1

    def rotate(x: int, by: int) -> int:
        by %= dims
        return (x << by | x >> (dims - by)) & mask

    def gray(i: int) -> int:
        return i ^ i >> 1

    digit_of = {gray(i): i for i in range(size)}
    steps = []
    for state in range(size * dims):
        entry, direction = divmod(state, dims)
        for corner in range(size):
            digit = digit_of[rotate(corner ^ entry, -(direction + 1))]
            start = gray((digit - 1) // 2 * 2) if digit else 0
            odd = digit if digit % 2 else digit - 1
            turn = (~odd & odd + 1).bit_length() - 1 if digit else 0
            after = entry ^ rotate(start, direction + 1)
            steps.append((after * dims + (direction + turn + 1) % dims) << dims | digit)
    return steps


def curve_index(coordinates: Sequence[Column], bits: int = CELL_BITS) -> Column:
    """Position on the Hilbert curve of a cell given by integers of ``bits`` bits."""
    dims = len(coordinates)
    steps = F.array(*[F.lit(s) for s in curve_steps(dims)])
    state_bits = ((dims << dims) - 1).bit_length()

    def corner(bit: int) -> Column:
        return sum((F.shiftleft(F.shiftright(c, bit).bitwiseAND(1), i) for i, c in enumerate(coordinates)), F.lit(0))

    def forward(done: Column, at: Column) -> Column:
        state = done.bitwiseAND((1 << state_bits) - 1)
        step = F.get(steps, (F.shiftleft(state, dims) + at).cast("int"))
        index = F.shiftleft(F.shiftright(done, state_bits), dims) + step.bitwiseAND((1 << dims) - 1)
        return F.shiftleft(index, state_bits) + F.shiftright(step, dims)

    corners = F.array(*[corner(bit) for bit in reversed(range(bits))])
    return F.aggregate(corners, F.lit(0).cast("long"), forward, lambda done: F.shiftright(done, state_bits))


def text_code(value: Column) -> Column:
    """A number that orders texts by their first seven bytes; null comes first."""
    head = F.rpad(F.hex(F.substring(value.cast("binary"), 1, 7)), 14, "0")
    return F.coalesce(F.conv(head, 16, 10).cast("long"), F.lit(-1))


def assign_shards(
    docs: DataFrame, dimensions: Sequence[Column], ties: Sequence[Column], shards: int, run_rows: int = 1000
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard) to ``docs``.

    ``dimensions`` are numeric and not null.  Each is cut at its quantiles into
    cells; documents are ordered by their cell's place on the curve and, within
    a cell, by a hash of ``ties`` and then ``ties``.  Shards take equal runs of
    that order, so their row counts differ by one at most.

    Full cells are split by the hash into parts of about ``run_rows`` rows,
    which are ranked in parallel.  Columns named ``shard`` or ``slot`` are
    replaced.  Rows with equal ties may change places; an empty table stays
    empty.
    """
    cuts = [i / 2**CELL_BITS for i in range(1, 2**CELL_BITS)]
    edges = docs.agg(*[F.percentile_approx(d, cuts, 2000).alias(f"d{i}") for i, d in enumerate(dimensions)]).first()

    def coordinate(dimension: Column, at: Sequence[int] | None) -> Column:
        """How many of the cuts lie below the value."""
        cuts = F.array(*[F.lit(int(x)) for x in at or []]).cast("array<bigint>")
        return F.array_position(F.sort_array(F.array_append(cuts, dimension)), dimension) - 1

    values = F.array(*[d.cast("long") for d in dimensions])
    places = [F.col("curve__at")[i] for i in range(len(dimensions))]
    rows = (
        docs.withColumn("curve__at", values)
        .withColumn("curve__at", F.array(*[coordinate(p, edges[i]) for i, p in enumerate(places)]))
        .withColumns({"curve__cell": curve_index(places), "curve__draw": F.xxhash64(*ties)})
    )

    # At most 2 ** (CELL_BITS * dimensions) rows, whatever the input.
    cells = stored(
        rows.groupBy("curve__cell").agg(F.count("*").alias("held")).select(
            F.col("curve__cell").alias("cell"), F.ceil(F.col("held") / run_rows).alias("parts"), "held"
        ),
        "shard-cells",
    )
    split = cells.select(F.struct("cell", "parts").alias("curve__split"))
    placed = rows.join(F.broadcast(split), F.col("curve__cell") == F.col("curve__split.cell")).withColumn(
        "curve__part", F.pmod("curve__draw", F.col("curve__split.parts"))
    )
    parts = stored(placed.groupBy(F.col("curve__cell").alias("cell"), F.col("curve__part").alias("part")).agg(F.count("*").alias("rows")), "shard-parts")
    whole = Window.partitionBy(F.lit(0))
    starts = cells.select(
        F.col("cell").alias("of"),
        (F.sum("held").over(whole.orderBy("cell")) - F.col("held")).alias("start"),
        F.sum("held").over(whole).alias("total"),
    )
    within = F.sum("rows").over(Window.partitionBy("cell").orderBy("part")) - F.col("rows")
    runs = stored(
        parts.withColumn("within", within)
        .join(F.broadcast(starts), F.col("cell") == F.col("of"))
        .select(F.struct("cell", "part", (F.col("start") + F.col("within")).alias("first"), "total").alias("curve__run")),
        "shard-runs",
    )
    order = Window.partitionBy("curve__cell", "curve__part").orderBy("curve__draw", *ties)
    rank = F.col("curve__run.first") + F.row_number().over(order) - 1
    shard = F.expr(f"curve__rank * {int(shards)} div curve__run.total")
    first = F.expr(f"(shard * curve__run.total + {int(shards) - 1}) div {int(shards)}")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    return (
        placed.select(*kept, "curve__cell", "curve__part", "curve__draw")
        .join(runs, (F.col("curve__cell") == F.col("curve__run.cell")) & (F.col("curve__part") == F.col("curve__run.part")))
        .withColumn("curve__rank", rank)
        .select(*kept, "curve__rank", "curve__run", shard.cast("int").alias("shard"))
        .select(*kept, "shard", (F.col("curve__rank") - first).alias("slot"))
    )


def corpus_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``assign_shards`` of a documents table by language, source and length."""
    dimensions = [text_code(F.col("lang")), text_code(F.col("source")), F.coalesce(F.col("n_chars"), F.lit(0))]
    return assign_shards(docs, dimensions, [F.col("doc_id"), F.col("n_chars")], shards)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=<n>`` for each shard, its rows in slot order."""
    files = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    files.write.partitionBy("shard").parquet(path)
