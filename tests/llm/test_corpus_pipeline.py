"""The pipeline from raw documents to packed sequences, stage by stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm.texts import read_documents


def test_each_stage_keeps_the_columns_and_the_last_one_packs(spark, odd_dir):
    docs, sizes = read_documents(spark, odd_dir), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > 0.9 * read_documents(spark, odd_dir).count() and sizes[0] > sizes[1] > sizes[2]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.where("piece = 0").count() == sizes[-1]


def test_run_returns_the_packed_pieces(spark, odd_dir):
    got = corpus_pipeline.run(spark, odd_dir)
    assert {"doc_id", "sequence_id", "offset"} <= set(got.columns) and got.count() > 0


# Made-up texts in no labelled language, one of them without a letter and one missing.
TEXTS = ["xalo mi kure", "ΑΒΓ δεζ", "日本語の文", "ab", "123 !!", "", None, "xalo mi kure"]


@pytest.fixture(scope="module")
def unlabelled(spark):
    rows = [(i, t, None, "web", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_texts_stay_in_a_corpus_without_labels(spark, unlabelled):
    kept = corpus_pipeline.known_languages(spark, unlabelled, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 7]


def test_columns_of_any_name_pass_all_stages(spark, odd_dir, unlabelled):
    names = ("score", "distance", "target", "copies", "source_size", "document", "kept", "size", "hash_of_text", "a.b")
    for table in (unlabelled, read_documents(spark, odd_dir)):
        docs = table.withColumns({n: F.lit(n) for n in names})
        columns = docs.columns
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, odd_dir).checkpoint()
            assert docs.columns == columns
        assert docs.count() > 3 and {docs.first()[n] for n in names} == set(names)
        assert corpus_pipeline.packed(spark, docs, odd_dir).count() >= docs.count()


def test_an_empty_corpus_gives_no_sequences(spark, unlabelled):
    docs = unlabelled.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
    assert docs.count() == 0
