"""Token counts, spelling variants and phrases against brute force.  All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyflow.llm import collocations, spelling, tokens

ODD = ["", None, " \n ", "...", "é" * 3000, "ab" * 20_000, "\U00010940\U00010941 1\U00010940"]


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(spark, vocabulary_path, monkeypatch):
    monkeypatch.setattr(tokens, "PIECE", 40)
    draw = random.Random(1)
    letters = ["a", "b", " the", "ing", " ", "\n", "\t", "'s", "!?", "é", "漢", "0", "١", "\x85", "<|endoftext|>", "<|endof"]
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(1, 60))) for _ in range(400)] + ODD
    whole = Tokenizer.from_file(vocabulary_path)
    known = tokens.read_vocabulary(vocabulary_path)
    counter = tokens.TokenCounter(known)
    wanted = [len(whole.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [counter.count(t) for t in texts] == wanted
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = table.select("doc_id", tokens.token_count(F.col("text"), known).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == dict(enumerate(wanted))
    assert table.limit(0).select(tokens.token_count(F.col("text"), known)).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else a[at:] == b[at + 1 :])


@pytest.mark.parametrize("block", [7, 4096])
def test_spelling_variants_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    draw = random.Random(2)
    stems = ["".join(draw.choice("abé") for _ in range(draw.randint(6, 9))) for _ in range(60)]
    texts = [" ".join(draw.choices(stems, [1.3**-i for i in range(60)], k=200)).upper() + "1abc" for _ in range(40)] + ODD
    table = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}
    wanted = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        wanted[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    got = spelling.spelling_variants(table).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(got) == len(wanted) and {r.word: tuple(r)[1:] for r in got} == wanted
    assert any(form.values()) and spelling.spelling_variants(table.limit(0)).count() == 0


def phrases_by_hand(rows, least, most):
    """Every phrase counted one by one."""
    counts, sizes = {}, Counter()
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    for text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            of.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * of[p[i:j]]
        }
        ranked = []
        for p in frequent.keys() - inside:
            score, cut = min((2_000_000 * of[p] // (of[p[:k]] + of[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -of[p], " ".join(p).encode(), of[p[:cut]], of[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("shard_words", [50, 1 << 20])
def test_phrases_equal_those_counted_one_by_one(spark, monkeypatch, shard_words):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    monkeypatch.setattr(collocations, "PIECE", 100)
    draw = random.Random(3)
    words = ["the", "New", "york", "City", "of", "é", "a\x85b", "x\ty", "end.", "so,", "?!"]
    texts = [" ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(0, 80))) for _ in range(60)]
    texts += ["the new york city hall"] * 12 + ODD
    rows = [(t, draw.choice(["en", "de", None])) for t in texts]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, words int").repartition(3)
    got = collocations.collocations(table, least=8, most=40).collect()
    assert sorted(tuple(r) for r in got) == phrases_by_hand(rows, 8, 40)
    assert collocations.collocations(table.limit(0)).count() == 0


def test_rare_pairs_taken_for_frequent_ones_change_no_phrase(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 50)
    draw = random.Random(5)
    table = spark.createDataFrame([(" ".join(draw.choices("abcdefgh", range(8, 0, -1), k=40)), "en") for _ in range(50)], "text string, lang string")
    wanted = phrases_by_hand(table.collect(), 8, 100)
    monkeypatch.setattr(collocations, "pair_bitmap", lambda pairs: np.full(1 << collocations.PAIR_BITS - 3, 255, np.uint8))
    assert sorted(tuple(r) for r in collocations.collocations(table, least=8, most=100).collect()) == wanted


def test_each_shard_finds_its_frequent_pairs_without_a_row_for_each(spark):
    ids = np.random.default_rng(7).integers(-(1 << 63), 1 << 63, (3000, 2))
    pairs = spark.createDataFrame(pd.DataFrame(ids, columns=["w1", "w2"]))
    bits = np.unpackbits(collocations.pair_bitmap(pairs), bitorder="little")
    places = collocations.pair_places(*ids.T)
    assert bits[places].all() and bits.sum() == len(set(places.tolist()))
