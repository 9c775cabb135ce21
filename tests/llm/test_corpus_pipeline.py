"""The stages from raw documents to token ids, on small tables with odd rows. All texts and labels are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, row string, times long, share int"
PASSAGE = "it was on the third floor that the old clock struck thirteen times"


def story(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices([a + b for a in "bdfgklmnprst" for b in ("a", "or", "in", "une")], k=words))


NEAR = story(1)
ROWS = [
    (5, NEAR), (3, NEAR + " end"), (4, NEAR), (4, NEAR), (3, NEAR + " end"),  # one group, with repeated rows
    (7, story(2)), (7, story(3)), (None, story(4)), (None, story(5)),  # ids that say nothing about the text
    (8, f"{story(6)} {PASSAGE}"), (9, PASSAGE.upper()), (None, f"{PASSAGE} {story(7)}"), (7, f"{story(8)} {PASSAGE}"),
    (10, None), (11, ""), (12, " \n"), (13, None), (14, story(9, 40_000)), (None, None), (15, "short"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if n % 3 else "en", None if n % 4 == 0 else f"s{n % 2}", "mine", n, 1) for n, (i, text) in enumerate(ROWS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    path = f"{scratch_dir}/made-up-corpus"
    spark.createDataFrame([("b1", PASSAGE), (None, "never seen anywhere"), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(400)] + [(5, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def kept(frame) -> Counter:
    return Counter((r["doc_id"], r["text"]) for r in frame.collect())


def test_toxic_documents_go_and_all_others_stay(spark, docs, folder):
    labelled = [(i, story(i, 20) + (" vile" if i % 2 else ""), None, None, "mine", i, 1) for i in range(400)]
    both = docs.where("doc_id is null or doc_id >= 10").union(spark.createDataFrame(labelled, COLUMNS).where("doc_id not between 10 and 15"))
    got = corpus_pipeline.drop_toxic(spark, both, folder)
    assert got.columns == docs.columns
    assert kept(got) == kept(both.where("text is null or text not like '% vile'"))


def test_one_of_each_group_stays(spark, docs, folder):
    got = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert got.columns == docs.columns
    assert kept(got) == Counter([(3, NEAR + " end"), *ROWS[5:]])


def test_only_texts_with_a_passage_go(spark, docs, folder):
    got = corpus_pipeline.drop_leaked(spark, docs, folder)
    assert got.columns == docs.columns
    assert kept(got) == Counter(r for r in ROWS if PASSAGE not in (r[1] or "").lower())


def test_rows_are_taken_up_to_three_times(spark, docs, folder):
    got = corpus_pipeline.mix_sources(spark, docs, folder)
    assert got.columns == docs.columns
    times, had = kept(got), kept(docs)
    assert set(times) <= set(had) and all(times[r] <= 3 * had[r] for r in times)
    assert times == kept(corpus_pipeline.mix_sources(spark, docs.repartition(7), folder))


def test_stages_leave_an_empty_table_empty(spark, docs, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
