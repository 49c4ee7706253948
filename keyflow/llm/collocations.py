"""Phrases whose words stand together more often than apart, counted with an FM-index for each shard.

A shard is about SHARD_WORDS words of one language, as word ids.  Its index is
the Burrows-Wheeler transform (BWT) of these ids: the word before each suffix,
with the suffixes sorted.  A phrase is an interval of suffixes.  Extending it to
the left by a word leads to another interval, found from the BWT alone, and
extending it to the right to a part of its own interval; the length of an
interval is the phrase's count.  Suffixes are sorted by their first three words,
which is all that phrases of up to four words need.

Counts are summed across shards in two steps: pairs of words first, then longer
phrases made of frequent pairs only, as no phrase is more frequent than its parts.
The shards learn the frequent pairs from a bitmap of fixed size.  It may take a rare
pair for a frequent one, which costs time but changes no count: rare phrases are
dropped by their own counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from keyflow.llm.storage import stored

LONGEST = 4
SHARD_WORDS = 1 << 20
# Indexes are large values; each gets a page of its own, so that none is read or written with many others.
SMALL_PAGES = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
# Rows that a task hands over at once.
ROWS = 100_000
# Texts are read in pieces of about this many bytes, cut where no phrase goes on.
PIECE = 1 << 22

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
PIECE_END = re.compile(b"[" + SEPARATORS + b"]")
# No UTF-8 text has this byte; it stands for a separator between words.
BREAK = b"\xff"
BLANKS = bytes.maketrans(SEPARATORS + b"\t", b"\n" * len(SEPARATORS) + b" ")

INDEX = "lang string, words array<string>, ids array<long>, counts array<long>, bwt binary"
PARTS = 256
# The bitmap of frequent pairs has 2 ** PAIR_BITS bits (8 MB), built in pages of 2 ** PAGE_BITS.
PAIR_BITS, PAGE_BITS = 26, 15
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


def phrase_words(text: str) -> Iterator[list[bytes]]:
    """The words of a text, A-Z lower-cased, with BREAK where phrases end; long texts come in several lists."""
    data, at = text.encode("utf-8", "replace"), 0
    while at < len(data):
        cut = PIECE_END.search(data, at + PIECE)
        end = cut.start() if cut else len(data)
        yield data[at:end].lower().translate(BLANKS).replace(b"\n", b" " + BREAK + b" ").split()
        at = end


class ShardText:
    """The words of some texts of one language as numbers; 0 separates phrases."""

    def __init__(self) -> None:
        self.number: dict[bytes, int] = defaultdict(count().__next__)
        self.number[BREAK]
        self.runs: list[np.ndarray] = []
        self.length = 0

    def add(self, words: list[bytes]) -> None:
        self.runs += [np.fromiter(map(self.number.__getitem__, words), np.int32, len(words))]
        self.length += len(words) + 1

    def index(self, lang: str) -> dict[str, object]:
        """The row of the index."""
        break_ = np.zeros(1, np.int32)
        text = np.concatenate([part for run in self.runs for part in (run, break_)])
        counts = np.bincount(text, minlength=len(self.number))[1:]
        words = list(self.number)[1:]
        ids = np.fromiter((xxh3_64_intdigest(w, xxh3_64_intdigest(lang)) for w in words), np.uint64, len(words)).view(np.int64)
        return {
            "lang": lang, "words": [w.decode() for w in words], "ids": ids, "counts": counts,
            "bwt": transformed(text).tobytes(),
        }


def transformed(text: np.ndarray) -> np.ndarray:
    """The BWT of a text that ends with a separator, its suffixes sorted by three words."""
    return text[np.lexsort([np.roll(text, -2), np.roll(text, -1), text]) - 1]


class Phrases:
    """The phrases of an index, longer by one word at each step.

    ``interval`` has for each suffix the phrase that it starts with, or -1 if
    that is not followed up.  ``words`` and ``counts`` describe the phrases.
    """

    def __init__(self, bwt: np.ndarray):
        # Suffixes in the order of their first words: where each one's rest stands.
        self.rest = np.argsort(bwt, kind="stable").astype(np.int32)
        self.first = bwt[self.rest]
        self.interval = self.first - 1
        self.words = np.arange(1, self.first[-1] + 1)[:, None]
        self.counts = np.bincount(self.first)[1:]

    def extend(self) -> None:
        """Extend the phrases by one word to the left, where both the old phrase and the new one without its end are followed up."""
        shorter = self.interval[self.rest]
        held = np.flatnonzero((self.interval >= 0) & (shorter >= 0))
        first, shorter = self.first[held], shorter[held]
        new = np.ones(len(held), bool)
        new[1:] = (first[1:] != first[:-1]) | (shorter[1:] != shorter[:-1])
        self.words = np.column_stack([first[new], self.words[shorter[new]]])
        self.counts = np.diff(np.append(np.flatnonzero(new), len(held)))
        self.interval = np.full(len(self.first), -1, np.int32)
        self.interval[held] = np.cumsum(new) - 1

    def keep(self, which: np.ndarray) -> None:
        """Follow up these phrases only."""
        self.interval[~np.append(which, False)[self.interval]] = -1

    def rows(self, ids: np.ndarray) -> pd.DataFrame:
        """The phrases with the ids of their words."""
        words = {w: ids[self.words[:, i] - 1] for i, w in enumerate(WORDS[: self.words.shape[1]])}
        return pd.DataFrame(words | {"n": self.counts})


def shard_indexes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index the texts of a task by language, the longest first whenever SHARD_WORDS words have come together."""
    texts: dict[str, ShardText] = defaultdict(ShardText)
    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            for words in phrase_words(text):
                if held and held + len(words) > SHARD_WORDS:
                    longest = max(texts, key=lambda lang: texts[lang].length)
                    held -= texts[longest].length
                    yield pd.DataFrame([texts.pop(longest).index(longest)])
                texts[lang].add(words)
                held += len(words) + 1
    for lang, whole in texts.items():
        yield pd.DataFrame([whole.index(lang)])


def pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for each pair of words, at its ``pair_places``."""
    place = F.expr(f"(w1 ^ shiftright(w2, 20)) & {(1 << PAIR_BITS) - 1}")
    pages = pairs.groupBy(F.shiftright(place, PAGE_BITS).alias("page")).agg(
        F.bitmap_construct_agg(place.bitwiseAND((1 << PAGE_BITS) - 1)).alias("bits")
    )
    bitmap = np.zeros((1 << PAIR_BITS - PAGE_BITS, 1 << PAGE_BITS - 3), np.uint8)
    for page, bits in pages.toLocalIterator():
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bits of pairs of words in the bitmap, mixed from their ids, which are hashes already."""
    return (first ^ (second >> 20)) & ((1 << PAIR_BITS) - 1)


def shard_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs of words in each shard."""
    for batch in batches:
        for ids, bwt in zip(batch["ids"], batch["bwt"]):
            phrases = Phrases(np.frombuffer(bwt, np.int32))
            phrases.extend()
            pairs = phrases.rows(ids)
            yield from (pairs[at : at + ROWS] for at in range(0, len(pairs), ROWS))


def longer_phrases(batches: Iterator[pd.DataFrame], frequent: Broadcast) -> Iterator[pd.DataFrame]:
    """The phrases of three words or more in each shard whose pairs are in the bitmap of frequent ones."""
    for batch in batches:
        for ids, bwt in zip(batch["ids"], batch["bwt"]):
            phrases = Phrases(np.frombuffer(bwt, np.int32))
            phrases.extend()
            place = pair_places(*ids[phrases.words - 1].T)
            phrases.keep((frequent.value[place >> 3] >> (place & 7) & 1).astype(bool))
            for _ in range(LONGEST - 2):
                phrases.extend()
                found = phrases.rows(ids)
                for at in range(0, len(found), ROWS):
                    # ids need all 64 bits beside nulls
                    yield found[at : at + ROWS].astype("Int64").reindex(columns=[*WORDS, "n"])


def parts(words: Column, shortest: int) -> Column:
    """The shorter phrases that stand in a phrase, from ``shortest`` words on."""
    starts = F.sequence(F.lit(1), F.size(words) - shortest + 1)
    lengths = lambda at: F.sequence(F.lit(shortest), F.size(words) - at + 1)
    every = F.flatten(F.transform(starts, lambda at: F.transform(lengths(at), lambda n: F.slice(words, at, n))))
    return F.filter(every, lambda part: F.size(part) < F.size(words))


def frequent_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words and phrases of up to LONGEST words that occur ``least`` times or more in the texts of a language.

    Returns the words (``id``, ``lang``, ``word``, ``f``), all of these phrases
    (``words``, an array of ids, and ``f``) and the size of each language
    (``lang``, ``n``).
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    index = stored(texts.mapInPandas(shard_indexes, INDEX), "phrase-indexes", **SMALL_PAGES)
    sizes = index.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    words = (
        index.select("lang", F.inline(F.arrays_zip("words", "ids", "counts")))
        .groupBy("lang", F.col("words").alias("word"), F.col("ids").alias("id"))
        .agg(F.sum("counts").alias("f"))
        .where(F.col("f") >= least)
    )
    words = stored(words, "phrase-words")
    pairs = (
        index.select("ids", "bwt").mapInPandas(shard_pairs, "w1 long, w2 long, n long")
        .groupBy("w1", "w2").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    )
    pairs = stored(pairs, "phrase-pairs")
    frequent = docs.sparkSession.sparkContext.broadcast(pair_bitmap(pairs))
    longer = (
        index.select("ids", "bwt")
        .mapInPandas(partial(longer_phrases, frequent=frequent), ", ".join(f"{w} long" for w in WORDS) + ", n long")
        .groupBy(*WORDS).agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    )
    phrases = (
        words.select(F.array("id").alias("words"), "f")
        .unionByName(pairs.select(F.array("w1", "w2").alias("words"), "f"))
        .unionByName(longer.select(F.array_compact(F.array(*WORDS)).alias("words"), "f"))
    )
    return words, stored(phrases, "frequent-phrases"), sizes


def collocations(docs: DataFrame, least: int = 30, most: int = 2000, absorbed: int = 80) -> DataFrame:
    """The phrases of two to four words in ``docs`` (``text``, ``lang``) that hold together best, by language.

    A phrase that occurs ``a`` times may be cut into two parts that occur ``l``
    and ``r`` times.  Its score is 2,000,000 * a / (l + r), rounded down, at its
    weakest cut, the first of several.  Phrases that occur fewer than ``least``
    times are left out, and so are those with ``absorbed`` % of their
    occurrences, or more, in one longer phrase.

    Returns the first ``most`` of each language: ``lang``, ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    Words are separated by blanks and tabs, phrases end at punctuation and line
    breaks.  A null text has no words and a null language is ``und``; repeated
    rows count each time.  Words are told apart by 64-bit hashes.
    """
    words, phrases, sizes = frequent_phrases(docs, least)
    candidates = phrases.where(F.size("words") > 1)
    longest = (
        candidates.where(F.size("words") > 2)
        .select(F.explode(parts(F.col("words"), 2)).alias("words"), F.col("f").alias("longer"))
        .groupBy("words").agg(F.max("longer").alias("longer"))
    )
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    kept = candidates.join(longest, "words", "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("f") * absorbed)
    )
    cuts = kept.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")).withColumns(
        {"left": F.slice("words", 1, F.col("cut")), "right": F.slice("words", F.col("cut") + 1, F.lit(LONGEST))}
    )
    ends = [phrases.select(F.col("words").alias(side), F.col("f").alias(f)) for side, f in (("left", "l"), ("right", "r"))]
    weakest = (
        cuts.join(ends[0], "left").join(ends[1], "right")
        .withColumn("score", F.expr("2000000bd * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)"))
        .groupBy("words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    )
    spelt = (
        weakest.select("words", "a", "at.*", F.posexplode("words").alias("place", "id")).join(words.drop("f"), "id")
        .groupBy("words", "a", "l", "r", "score", "lang")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each of many parts first, so that no task ranks all phrases of a language.
    first = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("words"), F.lit(PARTS))).orderBy(*order))
    ranked = spelt.withColumn("rank", first).where(F.col("rank") <= most)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return (
        ranked.withColumn("rank", rank).where(F.col("rank") <= most).join(sizes, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
