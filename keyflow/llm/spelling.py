"""Spelling variants of words, found with a bit-sliced position index.

Words are near when one inserted, deleted or replaced letter turns one into the
other.  Such words share their first or their second half, so the vocabulary is
cut into groups of words with a half in common.  Within a group, the index has
for each position and letter the set of words with that letter there, as bits of
one number.  Reading a word letter by letter, a few operations on whole sets
keep the words that agree with it so far and, by shifted positions, those that
differ by one error; no two words are ever compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.storage import stored

WORD = r"[A-Za-zÀ-ÿ]+"
SHORTEST, RAREST = 6, 5
# A word is a form of a near one that is this many times as frequent.
MORE = 5
# About how many words an index has; larger groups have several.
BLOCK = 4096


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of at least SHORTEST letters that occur RAREST times or more, A-Z lower-cased: ``word``, ``n``."""
    lower = F.translate(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(f"({WORD})"))).alias("word"))
    return words.where(F.length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= RAREST)


class PositionIndex:
    """Sets of words by position and letter; the word at place ``i`` of the list is bit ``i`` of a set."""

    def __init__(self, words: list[str]):
        self.words = words
        self.having: dict[tuple[int, str], int] = defaultdict(int)
        self.of_length: dict[int, int] = defaultdict(int)
        for place, word in enumerate(words):
            bit = 1 << place
            self.of_length[len(word)] |= bit
            for at in enumerate(word):
                self.having[at] |= bit

    def near(self, word: str, shared: int = 0) -> int:
        """The set of words that differ from ``word`` by one letter replaced, inserted or deleted.

        Words that have the first ``shared`` letters in common with it are left out, unless that is 0.
        """
        having = self.having.get
        same = (1 << len(self.words)) - 1  # no error so far
        replaced = longer = shorter = left_out = 0
        for at, letter in enumerate(word):
            here = having((at, letter), 0)
            after, before = having((at + 1, letter), 0), having((at - 1, letter), 0)
            replaced = replaced & here | same & ~here
            longer = (longer | same) & after
            shorter = shorter & before | same
            same &= here
            if at + 1 == shared:
                left_out = same
        size = self.of_length.get
        found = replaced & size(len(word), 0) | (longer | same) & size(len(word) + 1, 0) | shorter & size(len(word) - 1, 0)
        return found & ~left_out


def near_in_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many words of its cell's index each word is near to, and the most frequent of them.

    Rows come sorted by cell, those of the index first and the most frequent
    first among them, so only the index and one batch are held in memory.
    """

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c] for c in ("half", "size", "suffix", "block", "indexed", "word", "n")))

    def found(index: PositionIndex, counts: list[int], word: str, size: int, suffix: bool) -> tuple | None:
        near = index.near(word, size // 2 if suffix else 0)
        if len(word) > size:  # words longer than the group's size meet each other in the next group
            near &= index.of_length.get(size, 0)
        if near:
            first = (near & -near).bit_length() - 1
            return word, near.bit_count(), counts[first], index.words[first]
        return None

    def results() -> Iterator[tuple | None]:
        for (_, size, suffix, _), cell in groupby(rows(), lambda row: row[:4]):
            words, counts, index = [], [], None
            for *_, indexed, word, n in cell:
                if indexed:
                    words.append(word)
                    counts.append(n)
                    continue
                if index is None:
                    index = PositionIndex(words)
                yield found(index, counts, word, size, suffix)
            index = index or PositionIndex(words)
            for word in words:
                yield found(index, counts, word, size, suffix)

    out = []
    for result in results():
        if result:
            out.append(result)
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=["word", "near", "form_n", "form"])
            out = []
    yield pd.DataFrame(out, columns=["word", "near", "form_n", "form"])


def near_words(counts: DataFrame) -> DataFrame:
    """Near words of each word that has any: ``word``, ``n_near``, and the most frequent one as ``form``, ``form_n``."""
    # A pair of words whose shorter one has ``size`` letters shares its first size // 2 letters or the rest.
    length = F.length("word")
    halves = (
        counts.withColumn("size", F.explode(F.array(length, length - 1)))
        .withColumn("suffix", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("half", F.expr("if(suffix, right(word, size - size div 2), left(word, size div 2))"))
    )
    group = ["half", "size", "suffix"]
    blocks = halves.groupBy(*group).agg(F.count("*").alias("words")).where("words > 1").withColumn("blocks", F.ceil(F.col("words") / BLOCK))
    cells = (
        halves.join(blocks, group)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
        .withColumn("indexed", F.pmod(F.xxhash64("word"), "blocks") == F.col("block"))
        .select(*group, "block", "indexed", "word", "n")
        .repartition(*group, "block")
        .sortWithinPartitions(*group, "block", F.desc("indexed"), F.desc("n"), "word")
    )
    found = cells.mapInPandas(near_in_cells, "word string, near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """The last word that each word reaches by following ``form``: ``word``, ``root``.

    Every round doubles the steps taken.  Forms get more frequent by MORE at each
    step, so few rounds are needed whatever the vocabulary.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of ``docs`` (``text``) by what they are probably a variant of.

    Returns for each word ``word``, ``n``, ``n_near`` (how many words are near),
    ``form`` (the most frequent near word, the first in code-point order of
    several, if it is MORE times as frequent), ``form_n``, and ``root``, where
    following forms ends.

    Null texts have no words; repeated rows count each time; words without a
    frequent near word are their own root; an empty table gives none.
    """
    counts = stored(word_counts(docs), "spelling-words")
    near = stored(near_words(counts), "spelling-near")
    forms = near.join(counts, "word").where(F.col("form_n") >= F.col("n") * MORE).select("word", "form", "form_n")
    forms = stored(forms, "spelling-forms")
    return (
        counts.join(near.select("word", "n_near"), "word", "left")
        .join(forms, "word", "left")
        .join(last_forms(forms), "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form", "form_n", F.coalesce("root", "word").alias("root"))
    )
