"""Corpus operators against brute force, on small tables that hold odd rows.  All texts are made up for the tests."""

import hashlib
import random
import tracemalloc
from base64 import b64encode

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import contamination, languages, lines, mixing, neardups, passages, secrets, sharding, vectors, warc
from keyflow.llm.words import run_hashes

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 4)))
    base = [[word() for _ in range(draw.choice([3, 12, 60, 200]))] for _ in range(25)]
    found = [" ".join(w) for w in base]
    for w in base:
        edited = list(w)
        for _ in range(draw.randint(0, 4)):
            edited[draw.randrange(len(w))] = word()
        found.append("\t".join(edited))
        found.append(" ".join(draw.choice(base)[:20] + edited[5:40]))
    return [*found, found[3], found[3], "", None, " \n ", "x", "123 !", "Z" * 40_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or ""), "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(text):
    return (text or "").encode().split()


def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch):
    for length, percent, block in ((3, 90, 2000), (5, 80, 2), (1, 60, 3)):
        monkeypatch.setattr(neardups, "BLOCK", block)
        sets = []
        for text in texts:
            w = [x.lower() for x in words(text)]
            sets.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
        root = list(range(len(sets)))
        for _ in sets:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets[:i]):
                    if a and len(a & b) * 100 >= percent * len(a | b):
                        root[i] = root[j] = min(root[i], root[j])
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardups.near_duplicates(docs, length, percent).collect()}
        assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_large_linked_sets_share_prefixes_and_have_near_bitmaps():
    draw = np.random.default_rng(1)
    for percent, size in [(80, 700), (80, 1500), (80, 9000), (90, 1400), (90, 5000), (80, 30_000)] * 6:
        # As unlike as linked sets can be.
        union = np.unique(draw.integers(0, 2**64, size, np.uint64))
        drawn = draw.permutation(len(union))
        own = len(union) * (100 - percent) // 200
        a, b = np.sort(union[drawn[own:]]), np.sort(union[drawn[: len(union) - own]])
        assert len(np.intersect1d(a, b)) * 100 >= percent * len(union)
        assert len(np.intersect1d(neardups.prefixes(a, percent), neardups.prefixes(b, percent))) > 9
        for words in (neardups.COARSE, neardups.FINE):
            one, other = (
                neardups.Sketches.of(
                    pd.DataFrame({"size": [len(s)], "level": [neardups.halvings(len(s), words)], "bits": [neardups.bitmaps(s, words)]}),
                    words,
                )
                for s in (a, b)
            )
            assert neardups.may_link(one, other, percent).all()


def test_pairs_in_runs_are_all_pairs_of_equal_keys():
    keys = np.repeat([4, 1, 7, 4], [1, 5, 2, 30])
    found = [pair for part in neardups.pairs_in_runs(keys, most=20) for pair in zip(*(p.tolist() for p in part), strict=True)]
    runs = np.repeat(range(4), [1, 5, 2, 30])
    assert found == [(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys)) if runs[i] == runs[j]]


def test_any_two_positions_share_a_cover_offset():
    for i in range(passages.PERIOD):
        for j in range(passages.PERIOD):
            assert any({(i + k) % passages.PERIOD, (j + k) % passages.PERIOD} <= set(passages.COVER) for k in range(passages.PERIOD))


def test_repeated_passages_equal_brute_force(docs, texts):
    first = {}
    for i, text in enumerate(texts):
        w = words(text)
        for at in range(len(w) - 12):
            first.setdefault(tuple(w[at : at + 13]), i)
    whole, changed = passages.remove_repeats(docs)
    assert whole.count() == len(texts)
    got = {r.doc_id: r.kept for r in changed.collect()}
    for i, text in enumerate(texts):
        w = words(text)
        gone = {at + k for at in range(len(w) - 12) if first[tuple(w[at : at + 13])] < i for k in range(13)}
        kept = b" ".join(x for at, x in enumerate(w) if at not in gone).decode()
        assert got.get(i, kept) == kept and (i in got or not gone)


def test_runs_of_many_documents_are_handed_on_together(monkeypatch):
    passage = [b"w%d" % i for i in range(20)]
    held = run_hashes(passage, passages.ANCHOR)[:1]
    texts = [None, "", "too short", b" ".join(passage).decode()] * 50
    batch = pd.DataFrame({"doc_id": range(len(texts)), "text": texts, "runs": [held] * len(texts)})
    for find, runs in ((passages.document_anchors, 6), (passages.anchored_windows, 1)):
        table, = find(iter([batch]))
        assert table["doc_id"].tolist() == [i for i in range(3, len(texts), 4) for _ in range(runs)]
        assert set(table["run"]) <= set(run_hashes(passage, passages.ANCHOR if runs > 1 else passages.WINDOW))
        assert not list(find(iter([batch[:0]])))
        with monkeypatch.context() as few:
            few.setattr(passages, "TOGETHER", 10)
            assert pd.concat(find(iter([batch])), ignore_index=True).equals(table)
            assert max(map(len, find(iter([batch])))) < 10 + runs


def test_benchmark_passages_are_found_where_they_stand(spark, docs, texts):
    item = " ".join(t.decode() for t in words(texts[2])[:12])
    items = spark.createDataFrame([(1, item.upper() + "!"), (2, "x"), (3, None), (4, ""), (5, "never seen")], "item_id long, text string")
    exact, near = contamination.find_passages(docs, items)
    fold = lambda t: [r.decode() for r in words((t or "").translate({33: 32}).translate({c: c + 32 for c in range(65, 91)}))]
    wanted = set()
    for name, text in ((1, item.upper()), (2, "x")):
        w = fold(text)
        for k in range(max(1, len(w) - 9)):
            part = w[k : k + 10]
            wanted |= {(i, at, name) for i, t in enumerate(texts) for at in range(len(fold(t))) if fold(t)[at : at + len(part)] == part}
    assert {(r.doc_id, r.start, r.item_id) for r in exact.collect()} == wanted
    assert {(i, name) for i, _, name in wanted} <= {(r.doc_id, r.item_id) for r in near.collect()}
    spans = spark.createDataFrame([(1, 0, 10), (1, 3, 10), (1, 20, 2), (1, 4, 2)], "doc_id long, start int, length int")
    assert contamination.covered_words(spans).first().n_hit == 15


def test_repeated_rows_are_contaminated_too(spark):
    item = "one two three four five six seven eight nine ten eleven"
    table = spark.createDataFrame([(1, f"so {item}"), (1, f"so {item}"), (2, item), (3, "one two")], "doc_id long, text string")
    exact, _ = contamination.find_passages(table, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.start) for r in exact.collect()) == [(1, 1), (1, 2), (2, 0), (2, 1)]


def test_vectors_link_as_all_pairs_do(spark):
    draw = np.random.default_rng(3)
    base = draw.standard_normal((40, 16))
    rows = [(i, [float(x) for x in base[i % 40] + draw.standard_normal(16) * 0.1 * (i % 5)], i % 2) for i in range(400)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1), (404, rows[0][1], None), (405, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    v = np.array([r[1] for r in rows])
    v /= np.linalg.norm(v, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    near = (v @ v.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    got = vectors.near_vectors(table).toPandas().set_index("vec_id").sort_index()
    assert len(got) == 406 and (got.n_links[:400] == near.sum(1)).mean() > 0.9
    assert (got.n_links[400:] == 0).all() and got.kept[400:].all()


def test_small_leaves_still_find_most_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 40)
    draw = np.random.default_rng(4)
    base = draw.standard_normal((150, 32))
    rows = [(i, [float(x) for x in base[i % 150] + draw.standard_normal(32) * 0.1], 0) for i in range(300)]
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert got.where("n_links > 0").count() >= 270


def test_mix_meets_targets(spark, docs):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    plan = {r.source: r for r in mixing.mixing_plan(sizes).collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(total * 1.5)
    assert all(r.target <= 2 * r.source_size for r in plan.values())
    taken = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    for source, row in plan.items():
        assert abs(taken[source] - row.target) <= 0.1 * row.target
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(docs.limit(0)).count() == 0


def test_curve_steps_from_cell_to_neighbouring_cell(spark):
    cells = spark.range(512).select((F.col("id") % 8).alias("a"), (F.floor(F.col("id") / 8) % 8).alias("b"), F.floor(F.col("id") / 64).alias("c"))
    on_curve = cells.select("a", "b", "c", sharding.curve_index([F.col(c) for c in "abc"], 3).alias("at")).orderBy("at").collect()
    assert [r["at"] for r in on_curve] == list(range(512))
    for r, s in zip(on_curve, on_curve[1:]):
        assert abs(r.a - s.a) + abs(r.b - s.b) + abs(r.c - s.c) == 1


def test_shards_are_even_and_slots_gapless(docs, texts):
    slots = {}
    for r in sharding.corpus_shards(docs.union(docs.where("doc_id < 5")), 7).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.corpus_shards(docs.limit(0), 7).count() == 0


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    sounds = {"aa": "ka lo mi ta".split(), "bb": "sch ung er ich".split()}
    text = lambda s: " ".join("".join(draw.choice(s) for _ in range(3)) for _ in range(12))
    rows = [(text(s), lang) for lang, s in sounds.items() for _ in range(30)] + [(None, "aa"), ("", None), ("12 .", "bb")]
    table = spark.createDataFrame(rows, "text string, lang string")
    model = languages.learn_languages(table)
    got = table.select("lang", "text", languages.identified(F.col("text"), model).alias("found")).collect()
    assert all(r.found.lang == r.lang and 0 < r.found.score <= 1 for r in got[:60])
    assert [tuple(r.found) for r in got[60:]] == [("und", 0.0)] * 3
    nothing = languages.learn_languages(table.limit(0))
    assert table.select(languages.identified(F.col("text"), nothing)["lang"]).distinct().collect() == [("und",)]


def test_memory_does_not_grow_with_a_batch_of_texts():
    ones = np.ones((2, languages.DIMENSIONS))
    model = languages.LanguageModel(["aa", "bb"], ones, ones[0] * 0)
    languages.nearest(pd.Series(["ka lo"]), model)
    tracemalloc.start()
    found = languages.nearest(pd.Series(["ka lo", None] * 10_000), model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 20_000 and set(found["lang"][1::2]) == {"und"} and "und" not in set(found["lang"][::2])
    assert peak < 60e6


def test_profiles_do_not_depend_on_the_texts_before():
    batch = pd.Series(["some words", "A.", "12 .", "b", None, "other words"])
    total, count = languages.profiles(batch)
    assert list(count[[1, 2, 3, 4]]) == [1, 0, 1, 0]
    for at in range(len(batch)):
        alone = languages.profiles(batch[at : at + 1])
        assert count[at] == alone[1][0] and (total[at] == alone[0][0]).all()


def test_unlabelled_documents_stay_if_they_have_letters(spark):
    rows = [(0, "some words", None), (1, "é", None), (2, "12 .", None), (3, "", None), (4, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.known_language(spark, table, "").collect()) == [0, 1]


def test_secrets_are_found_and_confirmed(spark):
    # Made-up credentials: the key is nine small integers in the form of an RSA key.
    key = b"\x30\x1b" + b"\x02\x01\x00" + b"\x02\x01\x05" * 8
    padded = b"\x30\x3b" + b"\x02\x01\x00" + b"\x02\x05\x01\x02\x03\x04\x05" * 8
    token = ".".join(b64encode(p).decode().rstrip("=") for p in (b'{"alg":"HS256"}', b'{"sub":"made-up"}', b"signature"))
    cases = {
        'password = "abc"': [], 'é Api_Key: "abcdef"': ["assign:2:18"], "secret=token: abcdef": [],
        "AKIA" + "A" * 15: [], "AKIA" + "A" * 16 + "b": ["access:0:20"], "ab" * 12: ["hex:0:24"], "ab" * 11 + "A": [],
        b64encode(padded).decode(): [f"private_key:0:{len(b64encode(padded))}"],
        b64encode(padded[:-1] + b"").decode(): [], token: [f"signed_token:0:{len(token)}"],
        f"-----BEGIN PRIVATE KEY-----\n{b64encode(key).decode()}\n-----END PRIVATE KEY-----": None, None: [], "": [],
        # In a JSON file, line breaks are written out.
        f'-----BEGIN PRIVATE KEY-----\\n{b64encode(key).decode()}\\n-----END PRIVATE KEY-----\\n': None, "eyJ" * 100_000: [],
    }
    table = spark.createDataFrame([(t,) for t in cases], "text string")
    for row in table.select("text", secrets.span_list(secrets.secrets(F.col("text"))).alias("spans")).collect():
        wanted = cases[row.text]
        assert row.spans == ",".join(wanted) if wanted is not None else row.spans.startswith("private_key:0:"), row


def test_archives_give_back_every_page(spark):
    bodies = ["a" * 150, "é" * 5000, "a" * 150, None, "", "short", "short", "a" * 150]
    pages = spark.createDataFrame([(i, f"http://x.test/{i} \n", b, "extra") for i, b in enumerate(bodies)], "page_id long, url string, html string, chunk string")
    chunks = warc.archive_pages(pages, chunk=1000).orderBy("page_id", "chunk").collect()
    for i, body in enumerate(bodies):
        mine = [c for c in chunks if c.page_id == i]
        data = b"".join(bytes(c.data) for c in mine)
        whole = (body or "").encode()
        assert mine[-1]["last"] and max(len(c.data) for c in mine) <= 1000
        assert mine[-1].payload_digest == hashlib.sha256(whole).hexdigest() and mine[-1].payload_bytes == len(whole)
        if i in (2, 7):
            assert (mine[0].record_type, mine[0].refers_to, data) == ("revisit", 0, b"")
        else:
            assert (mine[0].record_type, mine[0].refers_to, data) == ("response", None, whole)
            assert mine[-1].digest_so_far == mine[-1].payload_digest
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_archives_keep_large_and_missing_page_ids(spark):
    large = 2**60 + 3
    rows = [(large, "a" * 150), (large + 2, "a" * 150), (None, "a" * 150), (None, "b" * 150), (None, "b" * 150), (5, None)]
    pages = spark.createDataFrame([(i, None, b) for i, b in rows], "page_id long, url string, html string").coalesce(1)
    got = [(r.page_id, r.refers_to, r.payload_digest) for r in warc.archive_pages(pages).collect()]
    refers = [None, large, large, None, None, None]
    wanted = [(i, r, hashlib.sha256((b or "").encode()).hexdigest()) for (i, b), r in zip(rows, refers)]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_template_lines_go_from_all_but_the_first(spark):
    rows = [(i, f"own words of text {chr(97 + i) * 5} here\nPage {i} of 9 was printed by the machine\n", ) for i in range(5)]
    table = spark.createDataFrame([*rows, (5, None), (6, "")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in lines.remove_template_lines(table).collect()}
    assert "Page 0" in got[0] and got[5] == got[6] == ""
    assert all(got[i].startswith("own words") or i for i in range(5)) and all("Page" not in got[i] for i in range(1, 5))


def test_templates_are_found_among_any_number_of_lines(spark):
    draw = random.Random(4)
    name = lambda kind: kind + "".join(chr(97 + int(d)) for d in str(draw.randrange(400)))
    started = [f"This thread was started by {name('u')} in {name('b')} today" for _ in range(2000)]
    # A rarer template of the same leaf.
    closed = [f"This thread was closed because {name('u')} left {name('b')} yesterday" for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(started + closed)), "doc_id long, text string")
    kept = [r.doc_id for r in lines.remove_template_lines(table).where("n_dropped = 0").collect()]
    assert sorted(kept) == [0, 2000]


def test_short_lines_go_only_if_they_recur(spark):
    page = [f"Page {i} of 10\n(c) 2024\n7 8 9\n{i} | {i + 1} | 0 | 0 | 0 | 0" for i in range(4)]
    clean = ["Was it that. One two.", "Was it that. Are for.", "Was it that. Of. Rest."]
    table = spark.createDataFrame(list(enumerate(page + clean)), "doc_id long, text string")
    got = {r.doc_id: r.kept for r in lines.remove_template_lines(table).collect()}
    assert got[0] == page[0] and [got[i] for i in (4, 5, 6)] == clean
    assert [got[i] for i in (1, 2, 3)] == [page[i].split("\n")[-1] for i in (1, 2, 3)]
