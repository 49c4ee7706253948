"""Token counts of texts without tokenizing them, by heap-and-linked-list byte-pair merging.

A word starts as one symbol per byte.  A heap holds the adjacent pairs that the
vocabulary merges, lowest rank first, and a linked list holds the symbols that
are left.  Each merge removes one symbol, so a word has as many tokens as it has
bytes, less the merges; no token is ever looked up.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, pairwise
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Byte-level vocabularies split texts into these words before they merge bytes.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
# All symbols are smaller; GONE pairs with none.
RANGE = 1 << 24
GONE = -(RANGE**2)
# Counts of words up to this many characters are remembered, for so many words.
REMEMBERED_LENGTH, REMEMBERED_WORDS = 64, 1 << 18
# Texts are split in pieces of about this many characters, so memory does not grow with their length.
PIECE = 1_000_000
# No word goes on from here.
WORD_END = re.compile(r"(?<=\S)(?=\s)")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible characters stand for themselves, the others take the letters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters = map(chr, range(0x100, 0x200))
    return [chr(b) if b in visible else next(letters) for b in range(256)]


def newer_characters(tokenizer: Tokenizer) -> str:
    """Letters and numbers of later Unicode versions than the tokenizer's, as ranges for a character class."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    marked = "!" + "!".join(regex.findall(r"[\p{L}\p{N}]", every))
    # A "!" and what follows it are one word unless that is a letter or number.
    spans = [span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(marked)]
    codes = sorted(ord(c) for start, end in spans if end - start > 1 for c in marked[start:end] if c != "!")
    runs = [[code for _, code in run] for _, run in groupby(enumerate(codes), lambda at: at[1] - at[0])]
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


@dataclass(frozen=True)
class Vocabulary:
    """What counting needs of a byte-level vocabulary.

    ``symbols`` has the first symbol of each byte.  ``merges`` has, for each
    pair ``a * RANGE + b`` that merges, ``rank * RANGE + result``.  ``special``
    has the strings that are one token each, and ``newer`` the characters that
    the tokenizer takes for neither letters nor numbers, though later Unicode
    versions do.
    """

    symbols: list[int]
    merges: dict[int, int]
    special: list[str]
    newer: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library."""
    text = Path(path).read_text(encoding="utf-8")
    about = json.loads(text)
    model, splitter, added = about["model"], about["pre_tokenizer"] or {}, about["added_tokens"]
    plain = (
        model["type"] == "BPE" and not about["normalizer"] and splitter.get("type") == "ByteLevel" and splitter["use_regex"]
        and not splitter["add_prefix_space"] and not model.get("ignore_merges") and not model.get("dropout")
        and not any(token[how] for token in added for how in ("single_word", "lstrip", "rstrip"))
    )
    if not plain:
        raise ValueError(f"{path} is no plain byte-level BPE vocabulary")
    number = model["vocab"]
    pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    return Vocabulary(
        [number[letter] for letter in byte_letters()],
        {number[a] * RANGE + number[b]: rank * RANGE + number[a + b] for rank, (a, b) in enumerate(pairs)},
        [token["content"] for token in added],
        newer_characters(Tokenizer.from_str(text)),
    )


def merged_length(symbols: list[int], merges: dict[int, int]) -> int:
    """How many symbols are left when no adjacent pair merges any more."""
    left = len(symbols)
    after, before = list(range(1, left + 1)), list(range(-1, left))
    heap = [(merges[pair], at) for at, (a, b) in enumerate(pairwise(symbols)) if (pair := a * RANGE + b) in merges]
    heapq.heapify(heap)
    symbols.append(GONE)
    while heap:
        merge, at = heapq.heappop(heap)
        other = after[at]
        # The pair may have changed since it was put there.
        if merges.get(symbols[at] * RANGE + symbols[other]) != merge:
            continue
        left -= 1
        merged = merge % RANGE
        symbols[at], symbols[other] = merged, GONE
        following, previous = after[other], before[at]
        after[at], before[following] = following, at
        if (merge := merges.get(merged * RANGE + symbols[following])) is not None:
            heapq.heappush(heap, (merge, at))
        if previous >= 0 and (merge := merges.get(symbols[previous] * RANGE + merged)) is not None:
            heapq.heappush(heap, (merge, previous))
    return left


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of common words."""

    def __init__(self, vocabulary: Vocabulary):
        newer = vocabulary.newer
        self.special = re.compile("|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True))) or r"(?!)")
        self.newer = re.compile(f"[{newer}]" if newer else r"(?!)")
        self.words = regex.compile(WORD)
        self.exact_words = self.words
        if newer:
            exact = WORD.replace(r"[^\s\p{L}\p{N}]", rf"[[^\s\p{{L}}\p{{N}}]{newer}]")
            for kind in (r"\p{L}", r"\p{N}"):
                exact = exact.replace(f" ?{kind}++", f" ?[{kind}--[{newer}]]++")
            self.exact_words = regex.compile(exact, regex.V1)

        def length(word: str) -> int:
            return merged_length([vocabulary.symbols[b] for b in word.encode("utf-8", "replace")], vocabulary.merges)

        self.length = length
        self.remembered = lru_cache(REMEMBERED_WORDS)(length)

    def pieces(self, text: str) -> Iterator[str]:
        """The text between special strings, cut between words."""
        for part in self.special.split(text):
            at = 0
            while len(part) - at > PIECE:
                cut = WORD_END.search(part, at + PIECE)
                if not cut:
                    break
                yield part[at : cut.start()]
                at = cut.start()
            yield part[at:]

    def count(self, text: str | None) -> int:
        """Tokens of a text; a null text has none."""
        total = sum(1 for _ in self.special.finditer(text or ""))
        for piece in self.pieces(text or ""):
            found = (self.exact_words if self.newer.search(piece) else self.words).findall(piece)
            total += sum(self.remembered(w) if len(w) <= REMEMBERED_LENGTH else self.length(w) for w in found)
        return total


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Number of tokens of each text, without special tokens at its ends.

    Special strings within a text are one token each.  Null and empty texts
    have none; texts of any length are counted whole.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield texts.map(counter.count, na_action=None).astype("int64")

    return count(text)
