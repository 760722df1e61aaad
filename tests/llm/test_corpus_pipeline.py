"""The pipeline's stages on made-up documents with missing ids, repeated ids and no rows at all."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import KEY, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    """Labels that tell prose from symbols, and one benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(100, 160)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(40, 77))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def documents(spark):
    learnt = [(i, prose(80, i) + "." if i % 2 else "#$ % " * 60, "en", "a", 1) for i in range(100, 160)]
    # The credential is made up for this test.
    odd = [(None, prose(90, 1), None, None, None), (None, prose(90, 2) + f" {KEY}", "en", "a", 1), (None, "#$ % " * 61, "en", "a", 1),
           (None, prose(90, 3) + " " + prose(40, 77), "en", "a", 1), (5, prose(90, 4) + f" {KEY}", "en", None, 1), (5, f"{KEY} " + prose(90, 5), "en", "a", 1)]
    return spark.createDataFrame(learnt + odd, SCHEMA)


def test_rows_without_an_id_are_judged_by_their_text(spark, tables_dir):
    docs = documents(spark)
    good = corpus_pipeline.good_documents(spark, docs, tables_dir)
    assert good.where("doc_id is null").count() == 3 and good.where("doc_id >= 100").count() == 30
    assert corpus_pipeline.one_of_each(spark, good, tables_dir).where("doc_id is null").count() == 3
    clean = corpus_pipeline.without_benchmark(spark, good, tables_dir)
    assert clean.where("doc_id is null").count() == 2 and clean.count() == good.count() - 1
    masked = corpus_pipeline.without_secrets(spark, clean, tables_dir)
    assert masked.count() == clean.count() and masked.columns == docs.columns
    assert masked.where(F.col("text").contains("AKIA")).count() == 0
    assert masked.where("doc_id = 5 and text like '%[secret]%'").count() == 2


def test_stages_take_an_empty_table(spark, tables_dir):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables_dir).count() == 0


def test_one_class_of_labels_rejects_nothing(spark, tables_dir):
    from trendlab.llm import quality

    docs, labels = documents(spark), spark.read.parquet(f"{tables_dir}/labels.parquet")
    assert quality.keep_good(docs, labels.where("quality = 1")).count() == docs.count() == quality.keep_good(docs, labels.limit(0)).count()
