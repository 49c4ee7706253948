"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is the product
of its letters' vectors, each rotated by its place.  The mean of a text's
trigram vectors is its profile; a language's prototype is the mean profile of
its texts.  A text belongs to the language with the nearest prototype by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
# Texts are read in pieces of this many characters, so memory does not grow with their length.
PIECE = 500_000
# Profiles of so many texts are held at once.
TEXTS = 500
# Cells of the largest table of texts by trigrams, and how many trigram vectors are held at once.
TABLE, AT_ONCE = 1 << 22, 1 << 12


@cache
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(codes: np.ndarray) -> np.ndarray:
    """The random vector of each code point, always the same, as +1 and -1."""
    x = codes.astype(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    bits = np.unpackbits((x ^ x >> np.uint64(31)).view(np.uint8), axis=1)
    return bits.astype(np.float32) * 2 - 1


def numbered(values: np.ndarray, below: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and the place of each value among them."""
    if below > 1 << 21:
        return np.unique(values, return_inverse=True)
    held = np.bincount(values, minlength=below) > 0
    return np.flatnonzero(held), (np.cumsum(held) - 1)[values]


def pieces(texts: pd.Series) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts cut and grouped into batches of about PIECE characters, with the place of each in ``texts``."""
    rows, held, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            rows.append(row)
            held.append(text[at : at + PIECE])
            size += len(held[-1])
            if size >= PIECE:
                yield np.array(rows), held
                rows, held, size = [], [], 0
    if rows:
        yield np.array(rows), held


def profiles(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the trigram vectors of each text, and how many trigrams it has.

    Letters are lower-cased; anything between letters counts as one space.
    """
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    count = np.zeros(len(texts))
    for rows, held in pieces(texts):
        held = [f" {t.lower()} " for t in held]
        codes = np.frombuffer("".join(held).encode("utf-32-le", "replace"), np.uint32)
        owner = np.repeat(np.arange(len(held)), [len(t) for t in held])
        letter = letters()[codes]
        # Each text keeps its first space, whatever precedes it.
        kept = letter | np.concatenate([[True], letter[:-1] | (owner[1:] != owner[:-1])])
        codes, owner = np.where(letter, codes, 32)[kept], owner[kept]
        if len(codes) < 3:
            continue
        alphabet, code = numbered(codes, 0x110000)
        n = len(alphabet)
        trigram = (code[:-2] * n + code[1:-1]) * n + code[2:]
        same = owner[:-2] == owner[2:]
        kinds, kind = numbered(trigram[same], n**3)
        owner = owner[:-2][same]
        np.add.at(count, rows, np.bincount(owner, minlength=len(held)))
        vectors = letter_vectors(alphabet)
        rolled = np.roll(vectors, 2, 1), np.roll(vectors, 1, 1)

        def bound(kinds: np.ndarray) -> np.ndarray:
            return rolled[0][kinds // (n * n)] * rolled[1][kinds // n % n] * vectors[kinds % n]

        if len(held) * len(kinds) <= TABLE:
            seen = np.bincount(owner * len(kinds) + kind, minlength=len(held) * len(kinds)).reshape(len(held), -1).astype(np.float32)
            for at in range(0, len(kinds), AT_ONCE):
                np.add.at(total, rows, seen[:, at : at + AT_ONCE] @ bound(kinds[at : at + AT_ONCE]))
            continue
        # Scripts with many letters have too many trigrams for a table.
        for at in range(0, len(owner), AT_ONCE):
            part = owner[at : at + AT_ONCE]
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            np.add.at(total, rows[part[starts]], np.add.reduceat(bound(kinds[kind[at : at + AT_ONCE]]), starts))
    return total, count


@dataclass(frozen=True)
class LanguageModel:
    """Prototypes of the learned languages, and the mean profile of them all."""

    languages: list[str]
    prototypes: np.ndarray
    mean: np.ndarray


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of all rows that have both.

    Each task adds up profiles by language; only these sums are shuffled, and
    one prototype per language reaches the driver.
    """

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in (batch[at : at + TEXTS] for batch in batches for at in range(0, len(batch), TEXTS)):
            total, count = profiles(batch["text"])
            unit = total / np.maximum(count, 1)[:, None]
            for lang, rows in batch.groupby("lang").indices.items():
                rows = rows[count[rows] > 0]
                sums[lang] = sums.get(lang, 0) + np.append(unit[rows].sum(0), len(rows)).astype(float)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS + 1), "value": vector})

    rows = (
        labelled.where("lang is not null and text is not null")
        .select("lang", "text")
        .mapInPandas(summed, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    table = rows.pivot(index="lang", columns="place", values="value").sort_index()
    table = table[table[DIMENSIONS] > 0] if len(table) else table
    if not len(table):
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(DIMENSIONS))
    means = table.to_numpy()[:, :DIMENSIONS] / table[[DIMENSIONS]].to_numpy()
    mean = means.mean(0) if len(means) > 1 else np.zeros(DIMENSIONS)
    return LanguageModel(list(table.index), means - mean, mean)


def nearest(texts: pd.Series, model: LanguageModel) -> pd.DataFrame:
    """The language and score of each text, found for ``TEXTS`` texts at a time."""
    lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    for at in range(0, len(texts) if model.languages else 0, TEXTS):
        total, count = profiles(texts[at : at + TEXTS])
        known = count > 0
        profile = total[known] / count[known, None] - model.mean
        lengths = np.linalg.norm(profile, axis=1)[:, None] * np.linalg.norm(model.prototypes, axis=1)
        cosine = profile @ model.prototypes.T / np.maximum(lengths, 1e-12)
        rows = at + np.flatnonzero(known)
        lang[rows] = np.array(model.languages, object)[cosine.argmax(1)]
        score[rows] = cosine.max(1).clip(0, 1)
    return pd.DataFrame({"lang": lang, "score": score})


def identified(text: Column, model: LanguageModel) -> Column:
    """``struct(lang, score)`` of a text; the score is the cosine, from 0 to 1.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model knows no language.  Ties go to the first name.
    """

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return nearest(texts, model)

    return identify(text)
