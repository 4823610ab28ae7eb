"""From raw documents to token ids, as five stages.

Each stage takes the documents that the one before it kept. All but the last return documents with
the columns they came with; the last returns the tokens. Only ``text`` and ``n_chars`` ever change: columns that
an operator adds are dropped, and documents' own columns of the same names stay as they are.

Every stage takes an empty table, and rows with nulls in any column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm import benchmarks, repeats, simhash
from cartflow.llm.queries import GOOD_SCORE, encode_documents, scored_documents
from cartflow.operators.joins import materialize
from cartflow.sources.dataset import read_table


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns of these names renamed, and how to name them back."""
    held = {c: f"_own_{c}" for c in names if c in docs.columns}
    return docs.withColumnsRenamed(held), {new: old for old, new in held.items()}


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that their labelled neighbours call good.

    A null text counts as an empty one, and all empty texts get one score. Repeated rows stay or go together.
    """
    free, names = _set_aside(docs, "score")
    good = scored_documents(spark, free, data_dir).filter(F.col("score") >= GOOD_SCORE)
    return good.select(*free.columns).withColumnsRenamed(names)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or any id before none.

    Rows that share an id are told apart by their texts; of rows that share both, one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    named = docs.withColumn("_row", row)
    found = materialize(simhash.near_duplicates(named, "_row"))
    left = named.join(found.filter("component_id < _row").select("_row"), "_row", "left_anti")
    # Few rows are repeated in full, if any; only those are shuffled.
    twice = found.groupBy("_row").count().filter("count > 1").select("_row")
    repeated = left.join(twice, "_row", "left_semi").dropDuplicates(["_row"])
    return left.join(twice, "_row", "left_anti").unionByName(repeated).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those that lose all their words go.

    Null and empty texts stay. Rows that share an id are judged each by its own text, and rows without
    an id stay whole. ``n_chars``, where documents have it, follows the text.
    """
    free, names = _set_aside(docs, "n_words", "n_removed")
    left = repeats.remove_repeated_passages(free)
    left = left.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*free.columns).withColumnsRenamed(names)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark, word for word or edited.

    Null and empty texts hold none. Rows that share an id, or have none, are judged each by its own text.
    """
    return benchmarks.remove_test_items(docs, read_table(spark, data_dir, "benchmark", spread_out=False))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id`` and token ``ids`` of each row, repeated ones included; none for a null or empty text."""
    return encode_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("test_items", drop_test_items),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents", spread_out=False)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
