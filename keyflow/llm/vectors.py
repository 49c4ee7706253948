"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors of a label at the median of a random projection,
again and again until the leaves are small.  Vectors near the median go to both
sides, so that close pairs are seldom parted.  Vectors are compared within the
leaves, and what links in any tree is joined.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.components import components
from keyflow.llm.storage import stored

TREES = 8
LEAF = 1000
# Share of a node's vectors on each side of the median that go both ways.
SPILL = 0.06
LEVELS = 32
BLOCK = 1000

PLACE = ["tree", "label", "dims", "node"]


def projections(vectors: pd.Series) -> np.ndarray:
    """Each vector's projection for every tree and level: the directions are random, but always the same."""
    out = np.zeros((len(vectors), TREES * LEVELS), np.float32)
    lengths = vectors.map(len).to_numpy()
    for dims in np.unique(lengths):
        directions = np.random.default_rng(int(dims)).standard_normal((dims, TREES * LEVELS))
        rows = np.flatnonzero(lengths == dims)
        out[rows] = np.stack(vectors.iloc[rows].to_list()) @ directions
    return out


def in_trees(vectors: DataFrame) -> DataFrame:
    """One row per vector and tree: ``tree``, ``label``, ``dims``, ``node`` (the root), ``vec`` and its projections."""

    @F.pandas_udf("array<array<float>>")
    def project(v: pd.Series) -> pd.Series:
        return pd.Series(list(projections(v).reshape(len(v), TREES, LEVELS).tolist()))

    return vectors.select("vec", "label", "dims", F.posexplode(project("unit")).alias("tree", "along")).withColumn(
        "node", F.lit(1).cast("long")
    )


def forest_leaves(vectors: DataFrame) -> DataFrame:
    """The leaves that each vector belongs to: ``tree``, ``label``, ``dims``, ``node``, ``vec``.

    Splitting goes on, level by level, where a node holds more than LEAF
    vectors.  Only the nodes' medians are computed from all their vectors.
    """
    rows, leaves = stored(in_trees(vectors), "forest"), []
    for level in range(LEVELS):
        at = F.col("along")[level]
        cuts = F.percentile_approx(at, [0.5 - SPILL, 0.5 + SPILL], 1000)
        full = stored(rows.groupBy(*PLACE).agg(F.count("*").alias("n"), cuts.alias("cuts")).where(f"n > {LEAF}").drop("n"), "nodes")
        placed = rows.join(full, PLACE, "left")
        leaves.append(placed.where("cuts is null").select(*PLACE, "vec"))
        if full.isEmpty():
            break
        left, right = F.when(at <= F.col("cuts")[1], F.col("node") * 2), F.when(at > F.col("cuts")[0], F.col("node") * 2 + 1)
        sides = placed.where("cuts is not null").withColumn("node", F.explode(F.array_compact(F.array(left, right))))
        rows = stored(sides.select(*rows.columns), "forest")
    else:
        leaves.append(rows.select(*PLACE, "vec"))
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out


def similar(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b``, of length 1, have a cosine of ``least`` or more."""
    return a @ b.T >= least


def leaf_links(least: float):
    """A function that links each vector of a leaf to the first of those it is connected with."""

    def link(leaf: pd.DataFrame) -> pd.DataFrame:
        vec, units = leaf["vec"].to_numpy(), np.stack(leaf["unit"].to_list())
        root = np.arange(len(vec))
        pairs = []
        for at in range(0, len(vec), BLOCK):
            a, b = np.nonzero(similar(units[at : at + BLOCK], units, least))
            pairs.append(np.stack([a + at, b])[:, a + at < b])
        a, b = np.concatenate(pairs, axis=1)
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            root = root[root]
        linked = root != np.arange(len(vec))
        return pd.DataFrame({"a": vec[linked], "b": vec[root[linked]]})

    return link


def block_links(least: float):
    """A function that counts the links between two blocks of a component's vectors."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        first, second = rows["block"].to_numpy() == rows["low"].to_numpy(), rows["block"].to_numpy() == rows["high"].to_numpy()
        units, copies = np.stack(rows["unit"].to_list()), rows["copies"].to_numpy()
        near = similar(units[first], units[second], least)
        links = np.zeros(len(rows), np.int64)
        links[first] += near @ copies[second]
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            links -= copies  # a vector is no link of itself; its copies are counted elsewhere
        else:
            links[second] += near.T @ copies[first]
        return pd.DataFrame({"vec": rows["vec"], "links": links})

    return count


def near_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors (``vec_id``, ``embedding``, ``label``) of equal label and length.

    Two vectors link when a tree brings them together and their cosine is
    ``least`` or more.  Returns for each row ``vec_id``, ``n_links`` (vectors
    linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (whether it is that one).

    Vectors that are null, zero, or hold null or non-finite numbers link with
    nothing, and so do those without a label.  Equal vectors count one by one,
    but are compared only once.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    usable = F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (length > 0)
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    classes = stored(
        rows.where("v is not null").groupBy("label", "v").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"))
        .select("label", "v", "vec", "copies", F.size("v").alias("dims"), F.transform("v", lambda x: x / length).alias("unit")),
        "vectors",
    )
    leaves = forest_leaves(classes).join(classes.select("vec", "unit"), "vec")
    found = components(leaves.groupBy(*PLACE).applyInPandas(leaf_links(least), "a long, b long"))

    members = found.select("node", "root").unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    members = stored(members, "vector-components")
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec"), F.col("blocks")).cast("int")
    paired = (
        classes.join(members.join(blocks, "root").withColumnRenamed("node", "vec"), "vec")
        .withColumn("block", block)
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("root", "vec", "copies", "unit", "block", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))
    )
    links = paired.groupBy("root", "low", "high").applyInPandas(block_links(least), "vec long, links long")
    links = links.groupBy("vec").agg(F.sum("links").alias("links"))

    known = classes.select("vec", "copies").join(members.withColumnRenamed("node", "vec"), "vec", "left").join(links, "vec", "left")
    return rows.join(classes.select("label", "v", "vec"), ["label", "v"], "left").join(known, "vec", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("root", "vec", "vec_id").alias("component_id"),
        (F.coalesce("root", "vec", "vec_id") == F.col("vec_id")).alias("kept"),
    )
