"""The stages of the corpus pipeline, on the smallest data folder."""

import corpus_pipeline
from tests.llm.brute import shingles
from tests.llm.conftest import edited, prose


def test_each_stage_keeps_columns_and_drops_what_it_should(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001).checkpoint()
        assert after.columns == docs.columns and 0.5 * before < after.count() <= before, name
        docs, before = after, after.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}


def test_one_of_many_copies_survives(spark, sf0001):
    texts = {i: prose(50, 120) if i < 12 else prose(i, 120) for i in range(20)}  # made up for the test
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
    assert {r.doc_id: r.text for r in docs.collect()} == {i: texts[i] for i in (0, *range(12, 20))}


def test_texts_that_share_four_fifths_are_near_duplicates(spark, sf0001):
    text = prose(60, 200)  # made up for the test
    near = edited(text, 1, 4)
    a, b = shingles(text), shingles(near)
    assert 0.8 <= len(a & b) / len(a | b) < 0.85
    docs = spark.createDataFrame([(1, text), (2, near)], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf0001).collect()] == [1]


def test_run_returns_the_packed_corpus(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0


def through_filters(spark, rows, columns, folder):
    docs = spark.createDataFrame(rows, columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    return docs


def test_one_whole_text_of_many_near_copies_survives(spark, sf0001):
    lines = [" ".join(prose(70 + i, 12).split()) for i in range(12)]  # made up for the test
    texts = {i: "\n".join([*lines, " ".join(prose(90 + i, 12).split())]) for i in range(12)}
    kept = through_filters(spark, list(texts.items()), "doc_id long, text string", sf0001).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(0, texts[0])]


def test_odd_rows_pass_all_stages(spark, sf0001):
    text = prose(81, 80)  # made up for the test
    rows = [(1, None), (2, ""), (3, " \n\n"), (4, text), (4, text), (5, "one"), (None, None)]
    columns = "doc_id long, text string"
    kept = through_filters(spark, rows, columns, sf0001).collect()
    assert {r.doc_id for r in kept} == {None, 1, 2, 3, 4, 5} and [r.text for r in kept if r.doc_id == 4] == [text] * 2
    assert corpus_pipeline.pack(spark, through_filters(spark, rows, columns, sf0001), sf0001).count() >= 7
    none = through_filters(spark, [], columns, sf0001)
    assert none.columns == ["doc_id", "text"] and corpus_pipeline.pack(spark, none, sf0001).count() == 0
