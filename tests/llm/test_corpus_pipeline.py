import pytest

import corpus_pipeline
from tests.llm.samples import no_documents, odd_documents


@pytest.fixture
def folder(spark, tmp_path):
    documents = odd_documents(spark)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    documents.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_the_columns_and_take_odd_documents(spark, folder):
    for docs in (spark.read.parquet(f"{folder}/documents.parquet"), no_documents(spark)):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, folder)
            assert result.columns == docs.columns or name == "packing"
            assert (result.count() > 0) == (docs.count() > 0), name


def test_one_document_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()]
    assert kept.count(5) == 1 and 3 in kept and 45 not in kept and 40 in kept


def test_whole_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and sum(p["length"] for p in pieces) > 1000
