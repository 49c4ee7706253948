"""The corpus pipeline on rows with null and repeated ids.  All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import languages

DOCS = "doc_id long, text string, lang string, source string, n_chars long, cell long, held long, parts long"


def text(seed, n=80):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def item():
    return text(99, 12)


@pytest.fixture(scope="module")
def docs(spark, item):
    rows = [
        (3, text(1)), (7, text(1)), (7, text(2)), (None, text(3)), (None, text(4)), (None, text(4)),
        (8, text(5)), (8, text(5)), (9, f"{text(6)} {item}"), (9, text(7)), (None, f"{text(8)} {item}"), (10, text(9) + " end"), (11, text(9)),
    ]
    return spark.createDataFrame([(i, t, "en", "s", len(t), 1, 2, 3) for i, t in rows], DOCS)


def test_one_row_of_each_group_stays_whatever_its_id(spark, docs):
    kept = corpus_pipeline.distinct(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(r.text.removesuffix(" end") for r in kept.collect())
    assert texts == sorted({r.text.removesuffix(" end") for r in docs.collect()})
    assert corpus_pipeline.distinct(spark, docs.limit(0), "").count() == 0


def test_contaminated_rows_go_and_others_of_their_id_stay(spark, docs, item, tmp_dir):
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    kept = corpus_pipeline.uncontaminated(spark, docs, tmp_dir)
    assert sorted(r.text for r in kept.collect()) == sorted(r.text for r in docs.collect() if item not in r.text)


def test_whole_pipeline_keeps_clean_documents(spark, docs, item, tmp_dir):
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    corpus = corpus_pipeline.run(spark, tmp_dir)
    assert corpus.columns == [*docs.columns, "shard", "slot"]
    wanted = {r.text.removesuffix(" end") for r in docs.collect() if item not in r.text}
    assert {r.text.removesuffix(" end") for r in corpus.collect()} == wanted
    assert corpus.groupBy("shard").agg((F.max("slot") - F.count("*") == -1).alias("gapless")).where("not gapless").count() == 0


def test_profiles_of_many_trigrams_are_added_in_parts(monkeypatch):
    draw = random.Random(6)
    batch = languages.pd.Series(["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(50)) for _ in range(30)] + ["a", "", None])
    total, count = languages.profiles(batch)
    monkeypatch.setattr(languages, "TABLE", 0)
    monkeypatch.setattr(languages, "AT_ONCE", 17)
    in_parts = languages.profiles(batch)
    assert (total == in_parts[0]).all() and (count == in_parts[1]).all()
