"""What the pipeline's stages do with odd rows, and that they leave other columns alone."""

import os
from collections import Counter

import pytest

import corpus_pipeline

PASSAGE = " ".join(f"word{k}" for k in range(80))
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words int, n_removed string, score double"


@pytest.fixture
def docs(spark):
    # Made-up rows: nulls everywhere, a repeated row, a shared id, and columns named as the operators' own.
    rows = [(1, f"first {PASSAGE}"), (2, f"second {PASSAGE} end"), (2, f"second {PASSAGE} end"), (2, "another text"), (3, PASSAGE),
            (4, None), (5, ""), (None, f"nameless {PASSAGE}"), (None, None)]
    return spark.createDataFrame([(i, t, None, None, len(t or ""), 7, "own", 0.5) for i, t in rows], COLUMNS)


def test_only_text_and_its_length_change(spark, docs, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.schema.simpleString() == docs.schema.simpleString(), name
        assert {(r.n_words, r.n_removed, r.score) for r in left.collect()} <= {(7, "own", 0.5)}, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_cutting_passages(spark, docs, data_root):
    left = corpus_pipeline.cut_repeated_passages(spark, docs, data_root)
    want = [(1, f"first {PASSAGE}"), (2, "second end"), (2, "second end"), (2, "another text"), (4, None), (5, ""), (None, f"nameless {PASSAGE}"), (None, None)]
    assert Counter((r.doc_id, r.text, r.n_chars) for r in left.collect()) == Counter((i, t, None if t is None else len(t)) for i, t in want)


def test_tokens_of_every_row(spark, docs):
    got = corpus_pipeline.tokenize(spark, docs, "").collect()
    assert Counter(r.doc_id for r in got) == Counter(r.doc_id for r in docs.collect())
    assert all(bool(r.ids) == (r.doc_id not in (4, 5)) for r in got if r.doc_id is not None)
