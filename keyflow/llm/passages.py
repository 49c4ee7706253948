"""Removal of passages that stand in an earlier document, found by difference-cover anchors.

Anchors are runs of ANCHOR words that start at cover positions: those whose
remainder by PERIOD is in COVER.  Any two numbers can be moved by one offset
below PERIOD so that both are cover positions, so two copies of a passage of
ANCHOR + PERIOD - 1 words share an anchor wherever they stand.  Only around
shared anchors are whole windows compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.llm.words import joined_hashes, run_hashes, word_hashes, words_of

PERIOD = 7
COVER = (0, 1, 3)
WINDOW = 13
ANCHOR = WINDOW - PERIOD + 1
# Runs that are handed to Spark at once, about.
TOGETHER = 50_000


def cover_positions(count: int) -> np.ndarray:
    """Cover positions below ``count``."""
    positions = (np.arange(0, count, PERIOD)[:, None] + COVER).ravel()
    return positions[positions < count]


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def run_table(found: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    """One row for each run of each document."""
    ids, runs = zip(*found)
    return pd.DataFrame({"doc_id": np.repeat(ids, [len(r) for r in runs]), "run": np.concatenate(runs)})


def run_tables(documents: Iterable[tuple[int, np.ndarray]]) -> Iterator[pd.DataFrame]:
    """Documents' runs as tables of many documents: a table for each would cost more than to find its runs."""
    found, count = [], 0
    for doc_id, runs in documents:
        found.append((doc_id, runs))
        count += len(runs)
        if count >= TOGETHER:
            yield run_table(found)
            found, count = [], 0
    if found:
        yield run_table(found)


def anchors_of(text: str | None) -> np.ndarray:
    hashes = run_hashes(words_of(text), ANCHOR)
    return np.unique(hashes[cover_positions(len(hashes))])


def document_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct anchors of each document."""
    for batch in batches:
        yield from run_tables((doc_id, anchors_of(text)) for doc_id, text in zip(batch["doc_id"], batch["text"]))


def windows_around(text: str | None, shared: np.ndarray) -> np.ndarray:
    """The distinct windows of a text that hold one of the ``shared`` anchors."""
    words = word_hashes(words_of(text))
    anchors = joined_hashes(words, ANCHOR)
    hits = cover_positions(len(anchors))
    hits = hits[np.isin(anchors[hits], shared)]
    windows = joined_hashes(words, WINDOW)
    # The windows that hold the anchor at p start from p - PERIOD + 1 to p.
    starts = np.unique(hits[:, None] - np.arange(PERIOD))
    return np.unique(windows[starts[(starts >= 0) & (starts < len(windows))]])


def anchored_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct windows of each document that hold one of its shared anchors."""
    for batch in batches:
        documents = zip(batch["doc_id"], batch["text"], batch["runs"])
        yield from run_tables((doc_id, windows_around(text, shared)) for doc_id, text, shared in documents)


def without_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each document without the words that its repeated windows cover."""
    for batch in batches:
        rows = []
        for doc_id, text, repeated in zip(batch["doc_id"], batch["text"], batch["runs"]):
            words = words_of(text)
            starts = np.flatnonzero(np.isin(run_hashes(words, WINDOW), repeated))
            edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + WINDOW, minlength=len(words) + 1)
            kept = list(compress(words, (np.cumsum(edges) == 0).tolist()))
            rows.append((doc_id, digest(words), len(words) - len(kept), b" ".join(kept).decode(), digest(kept)))
        yield pd.DataFrame(rows, columns=["doc_id", "text_sha256", "n_removed", "kept", "kept_sha256"])


def whole_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The word count and digest of each document."""
    for batch in batches:
        words = [words_of(text) for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": map(len, words), "text_sha256": map(digest, words)})


def runs_by_document(runs: DataFrame, held: str) -> DataFrame:
    """Runs (``doc_id``, ``run``) that meet the condition ``held`` on ``first`` and ``last``, the
    smallest and largest id that has the run, as one array for each document."""
    same = Window.partitionBy("run")
    shared = runs.withColumns({"first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)}).where(held)
    return shared.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))


def remove_repeats(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove passages that an earlier document has.

    Removes each word that is covered by a window of WINDOW words which also
    starts in a document with a smaller ``doc_id``, judged on the texts as
    given.  Returns all documents (``doc_id``, ``n_words``, ``text_sha256`` of
    the words joined by spaces) and those that change (``doc_id``,
    ``text_sha256``, ``n_removed``, ``kept`` text and its digest).

    A null text has no words.  Rows with a null ``doc_id`` never change.  Rows
    that share a ``doc_id`` don't remove each other's words.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    anchors = known.mapInPandas(document_anchors, "doc_id long, run long")
    suspects = stored(known.join(runs_by_document(anchors, "first < last"), "doc_id"), "passage-suspects")
    windows = suspects.mapInPandas(anchored_windows, "doc_id long, run long")
    repeated = runs_by_document(windows, "first < doc_id")
    changed = suspects.drop("runs").join(repeated, "doc_id").mapInPandas(
        without_repeats, "doc_id long, text_sha256 string, n_removed long, kept string, kept_sha256 string"
    )
    return docs.mapInPandas(whole_texts, "doc_id long, n_words long, text_sha256 string"), changed
