"""The stages from raw documents to tokens, on rows made up for these tests and on the small tables."""

import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline

TEXT = " ".join(f"word{i}" for i in range(40))
OTHER = " ".join(f"thing{i}" for i in range(40))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, TEXT), (1, TEXT), (None, TEXT), (3, OTHER), (3, OTHER), (4, None), (5, ""), (None, "alone in its group")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(1, TEXT), (3, OTHER), (4, None), (None, "alone in its group")], key=str)
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.limit(0), "").count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_stage_passes_its_documents_on(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy beside the scale folders")
    known = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id"]).column("doc_id").to_pylist()
    left = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert set(left) <= set(known) and len(known) / 4 < len(left) < len(known)
