"""Near-duplicate documents by a grouped prefix join on word shingles.

A document is its set of shingle hashes.  Sets that link differ in few shingles,
at most ``d`` for their sizes.  The hash range is cut into more than ``d`` equal
parts, and starting the order of shingles at each part in turn gives a set as
many prefixes: its shingles in that part.  Linked sets have more of them
in common than they need, so each leaves out its emptiest ones.  Small sets are
too thin for this and use the first shingles of the one hash order instead.
Large sets need only their first PARTS parts: that two linked ones differ in all
of these is less likely than that two shingles have the same 64-bit hash.
Sets with identical prefixes and size form a group.  Each member is compared
with the centre of its group and with that of all groups of its prefix: the set
that shares most prefixes, which links with most others.  Only what is still
unconnected after this is compared pair by pair, and bitmaps of the sets tell
most of those pairs apart before whole sets are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.llm.storage import stored
from keyflow.llm.words import run_hashes, words_of

# Sizes up to this ratio are cut into prefixes alike.
CLASS_RATIO = 1.6
# Classes that start below this size take single shingles as prefixes.
SMALL = 30
# Share of the parts that a set leaves out.
SPARE = 0.25
# Parts that a large set uses, if they hold two shingles or more.
PARTS = 96
# 64-bit words of a set's bitmap: while pairs are formed, and before their whole sets are compared.
COARSE, FINE = 16, 64
# Sets of one prefix that are compared with each other in one go.
BLOCK = 2000
# Standard deviations by which the bitmaps of linked sets may differ more than expected.
SLACK = 9


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z lower-cased; a shorter text is one run."""
    found = words_of(text, fold=True)
    runs = np.sort(run_hashes(found, min(words, len(found))).view(np.uint64)) if found else np.zeros(0, np.uint64)
    return runs[np.append(True, runs[1:] != runs[:-1])] if found else runs


def size_classes(size: int, percent: int) -> list[tuple[int, int]]:
    """Classes of sizes that a set of this size may link in: the smallest size, and by how much linked sets may differ.

    A set belongs to its own class and to those of larger sets that it may link with.
    """
    found, low = [], 1
    while low * percent <= size * 100:
        high = max(low + 1, int(low * CLASS_RATIO))
        if high > size:
            found.append((low, (100 - percent) * 2 * (high - 1) // (100 + percent)))
        low = high
    return found


def prefixes(hashes: np.ndarray, percent: int) -> np.ndarray:
    """A hash for each prefix of a set, given its sorted shingle hashes."""
    mixed = hashes * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    keys = [np.zeros(0, np.uint64)]
    for low, differ in size_classes(len(hashes), percent):
        if not differ:
            continue  # only equal sets link
        if low < SMALL:
            part = mixed[: len(hashes) - -(-len(hashes) * percent // 100) + 1]
            name = np.array([low << 32], np.uint64)
        else:
            spare = int(differ * SPARE) + 1
            parts = differ + 1 + 2 * spare
            large = parts > PARTS * 1.25
            if large:
                parts = differ * 6 // 5
            edges = np.arange((PARTS if large else parts) + 1, dtype=np.uint64)
            ends = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), edges)
            held = np.diff(ends)
            kept = np.flatnonzero(held > 1) if large else np.argsort(held, kind="stable")[spare:]
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
            part = (total[ends[1:]] - total[ends[:-1]])[kept]
            name = edges[kept] + np.uint64(low << 32)
        keys.append((part ^ name * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9))
    return np.concatenate(keys)


def set_name(hashes: np.ndarray) -> int:
    """One hash for a whole set; equal sets have equal names."""
    mixed = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(29)
    return int(np.array([mixed.sum(dtype=np.uint64) + np.uint64(len(hashes))]).view(np.int64)[0])


def bitmaps(hashes: np.ndarray, words: int) -> bytes:
    """Two bitmaps of a set, each the parity of its shingles by bucket.

    Sets with more shingles than buckets use a half, a quarter, and so on, of
    them.  The second bitmap halves once more, to compare with larger sets.
    """
    level = halvings(len(hashes), words)
    found = []
    for used in (level, level + 1):
        part = hashes[(hashes >> np.uint64(32)) & np.uint64((1 << used) - 1) == 0]
        counts = np.bincount((part & np.uint64(0xFFFFFFFF)).astype(np.int64) % (64 * words), minlength=64 * words)
        found.append(np.packbits((counts & 1).astype(np.uint8)).tobytes())
    return b"".join(found)


def halvings(size: int, words: int) -> int:
    """How often the shingles of a set are halved for its first bitmap."""
    return max(0, (size // (64 * words)).bit_length() - 1)


class Sketches(NamedTuple):
    """Sizes of some sets, how often their first bitmaps are halved, and both bitmaps of each."""

    size: np.ndarray
    level: np.ndarray
    bits: np.ndarray

    @classmethod
    def of(cls, sets: pd.DataFrame, words: int) -> Sketches:
        bits = np.frombuffer(b"".join(sets["bits"]), np.uint64).reshape(-1, 2, words)
        return cls(sets["size"].to_numpy(np.int64), sets["level"].to_numpy(np.int64), bits)

    def take(self, rows: np.ndarray) -> Sketches:
        return Sketches(self.size[rows], self.level[rows], self.bits[rows])


def may_link(a: Sketches, b: Sketches, percent: int) -> np.ndarray:
    """Whether the bitmaps of each set in ``a`` and its partner in ``b`` allow a link.

    Sets of the largest difference allowed set a binomial number of bits apart;
    more than SLACK deviations above its mean don't occur in practice.
    """
    words = a.bits.shape[2]
    differ = (a.size + b.size) * (100 - percent) / (100 + percent)
    used = np.maximum(a.level, b.level)
    rows = np.arange(len(used))
    left, right = (s.bits[rows, np.minimum(used - s.level, 1)] for s in (a, b))
    apart = np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)
    odd = (1 - np.exp(-differ / 2.0**used / (32 * words))) / 2
    mean = 64 * words * odd
    most = np.minimum(differ, mean + SLACK * np.sqrt(mean * (1 - odd)) + SLACK)
    # Sizes too far apart have no bitmap in common.
    return (apart <= most) | (used - np.minimum(a.level, b.level) > 1)


def pairs_in_runs(keys: np.ndarray, most: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of positions with equal keys, which stand together, about ``most`` pairs at a time."""
    rows = np.arange(len(keys))
    last = np.append(np.flatnonzero(keys[1:] != keys[:-1]), len(keys) - 1)
    after = last[np.searchsorted(last, rows)] - rows
    for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(after) // most)) + 1):
        each = after[part]
        first = np.repeat(part, each)
        yield first, first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(each) - each, each)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their shingle sets.

    Two documents link when their sets have at least ``percent`` % of their
    union in common.  Returns for each row ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that it reaches by links.

    Null texts and texts without words have empty sets and link with nothing.
    Rows that share an id are documents of their own.
    """
    docs = docs.select("doc_id", "text")

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            about = {"n_shingles": map(len, sets), "name": map(set_name, sets), "level": [halvings(len(s), COARSE) for s in sets]}
            yield pd.DataFrame({"doc_id": batch["doc_id"], **about, "bits": [bitmaps(s, COARSE) for s in sets]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                sets = [s for text in batch["text"][at : at + 500] if len(s := shingles(text, words))]
                if sets:
                    keys = [prefixes(s, percent) for s in sets]
                    each = [len(k) for k in keys]
                    yield pd.DataFrame(
                        {
                            "prefix": np.concatenate(keys).view(np.int64),
                            "size": np.repeat([len(s) for s in sets], each),
                            "name": np.repeat([set_name(s) for s in sets], each),
                        }
                    )

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                sets = [shingles(text, words) for text in batch["text"][at : at + 500]]
                about = {"name": map(set_name, sets), "size": map(len, sets), "level": [halvings(len(s), FINE) for s in sets]}
                about["bits"] = [bitmaps(s, FINE) for s in sets]
                yield pd.DataFrame(about | {"shingles": [s.view(np.int64) for s in sets]})

    names = stored(docs.mapInPandas(named, "doc_id long, n_shingles long, name long, level int, bits binary"), "shingle-sets")
    same = Window.partitionBy("prefix")
    groups = stored(
        docs.mapInPandas(cut, "prefix long, size int, name long")
        .distinct()  # copies of one text don't meet in the window
        .withColumns({"first": F.min("name").over(same), "last": F.max("name").over(same)})
        .where("first < last")
        .select("prefix", "size", "name"),
        "prefix-groups",
    )
    about = stored(
        names.join(groups.select("name").distinct(), "name", "left_semi")
        .groupBy("name")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), *(F.first(c).alias(c) for c in ("level", "bits"))),
        "grouped-sets",
    )

    def likely(pairs: DataFrame, sets: DataFrame, words: int) -> DataFrame:
        """Those of the pairs (``a``, ``b``) whose bitmaps, of so many words, allow a link."""

        @F.pandas_udf("boolean")
        def alike(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
            return pd.Series(may_link(Sketches.of(a, words), Sketches.of(b, words), percent))

        ends = [sets.select(F.col("name").alias(end), F.struct("size", "level", "bits").alias(f"of_{end}")) for end in "ab"]
        return pairs.join(ends[0], "a").join(ends[1], "b").where(alike("of_a", "of_b")).select("a", "b")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Pairs of unconnected sets whose bitmaps allow a link, from rows sorted by ``prefix`` and ``cell``."""
        rest = None
        for batch in chain(batches, [None]):
            if batch is None:
                rows, rest = rest, None
            else:
                rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
                # The last cell may go on in the next batch.
                ended = (rows["prefix"] != rows["prefix"].iat[-1]) | (rows["cell"] != rows["cell"].iat[-1])
                rows, rest = rows[ended], rows[~ended]
            if rows is None or rows.empty:
                continue
            sets = Sketches.of(rows, COARSE)
            name, root, block, within = (rows[c].to_numpy() for c in ("name", "root", "block", "within"))
            cells = rows[["prefix", "cell"]].to_numpy()
            changes = (cells[1:] != cells[:-1]).any(axis=1)
            for a, b in pairs_in_runs(np.append(0, changes.cumsum())):
                small, large = np.minimum(sets.size[a], sets.size[b]), np.maximum(sets.size[a], sets.size[b])
                open_ = (root[a] != root[b]) & (within[a] | (block[a] != block[b])) & (small * 100 >= large * percent)
                a, b = a[open_], b[open_]
                found = may_link(sets.take(a), sets.take(b), percent)
                a, b = name[a[found]], name[b[found]]
                yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (``a``, ``b``) whose sets are similar enough; reads only the texts of these sets again."""
        ends = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
        ids = stored(about.join(ends, "name", "left_semi").select("doc_id"), "paired-documents")
        whole_sets = docs.join(ids, "doc_id", "left_semi").mapInPandas(
            whole, "name long, size int, level int, bits binary, shingles array<long>"
        )
        sets = stored(whole_sets.dropDuplicates(["name"]), "sets")
        pairs = stored(likely(pairs, sets, FINE), "likely-pairs")
        left = sets.select(F.col("name").alias("a"), F.col("shingles").alias("of_a"))
        right = sets.select(F.col("name").alias("b"), F.col("shingles").alias("of_b"))
        both = F.size(F.array_intersect("of_a", "of_b"))
        union = F.size("of_a") + F.size("of_b") - both
        return pairs.join(left, "a").join(right, "b").where(both * 100 >= union * percent).select("a", "b")

    def near_size(a: str, b: str) -> Column:
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    # How many sets each set shares prefixes with; the centre of a family has most.
    shared = groups.withColumn("n", F.count("*").over(same)).groupBy(F.col("name").alias("of")).agg(F.sum("n").alias("shared"))
    ranked = groups.join(shared, F.col("name") == F.col("of")).withColumn("rank", F.struct(-F.col("shared"), "name", "size"))
    centres = ranked.withColumns(
        {"of_prefix": F.min("rank").over(same), "of_group": F.min("rank").over(Window.partitionBy("prefix", "size"))}
    ).select("name", "size", F.explode(F.array("of_prefix", "of_group")).alias("centre"))
    pairs = centres.where(near_size("size", "centre.size")).select(F.col("name").alias("a"), F.col("centre.name").alias("b"))
    pairs = likely(pairs.where("a != b").distinct(), about, COARSE)
    links = stored(linked(stored(pairs, "centre-pairs")), "first-links")

    found = components(links)
    apart = (
        groups.join(found.withColumnRenamed("node", "name"), "name", "left")
        .withColumn("root", F.coalesce("root", "name"))
        .withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same), "n": F.count("*").over(same)})
        .where("low < high")
        # The sets of a frequent prefix are dealt into blocks, and each two blocks meet in a cell of their own.
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK))
        .withColumn("block", F.pmod("name", "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .select("prefix", "cell", "block", (F.col("block") == F.col("other")).alias("within"), "name", "root")
        .join(about.select("name", "size", "level", "bits"), "name")
        .repartition("prefix", "cell")
        .sortWithinPartitions("prefix", "cell")
    )
    more = linked(stored(apart.mapInPandas(compared, "a long, b long").distinct(), "open-pairs"))
    found = components(links.unionByName(more))

    # Equal sets link as well, so a component is named by its smallest document.
    rooted = names.join(found.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    smallest = stored(
        rooted.where("n_shingles > 0")
        .groupBy("root")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "least-documents",
    )
    component = F.when(F.col("n_shingles") > 0, F.col("least"))
    return rooted.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce(component, F.col("doc_id")).alias("component_id")
    )
