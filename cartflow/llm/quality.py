"""Document quality by the votes of similar labelled documents.

Texts become latent-semantic vectors: counts of hashed three-byte terms, weighted by how few documents
hold the term, projected on the main directions of the labelled texts. One more term counts words that
repeat the word before them, which no three bytes can show. Each document is compared with
every labelled vector, and its nearest neighbours vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.words import in_blocks, words_of

HASHED = 1024
#: The hashed terms and, last, the repeated words, which count this many times as much.
TERMS = HASHED + 1
REPEAT_WEIGHT = 8


def term_counts(text: bytes | None, block: int = 1 << 20) -> np.ndarray:
    """Occurrences of each hashed three-byte term in the whole text."""
    raw = np.frombuffer(text or b"", dtype=np.uint8)
    counts = np.zeros(HASHED, dtype=np.int64)
    for lo in range(0, len(raw) - 2, block):
        b = raw[lo : lo + block + 2].astype(np.uint32)
        code = (b[:-2] * np.uint32(65536) + b[1:-1] * np.uint32(256) + b[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(22), minlength=HASHED)
    return counts


def term_rows(texts: list[bytes | None]) -> np.ndarray:
    """The counts of all terms, one row for each text."""
    rows = np.zeros((len(texts), TERMS), dtype=np.float32)
    for lo, hi in in_blocks(texts):
        words = words_of(texts[lo:hi])
        owner = words.owner()
        again = (words.code[1:] == words.code[:-1]) & (owner[1:] == owner[:-1])
        rows[lo:hi, HASHED] = np.bincount(owner[1:][again], minlength=hi - lo)
        for row in range(lo, hi):
            rows[row, :HASHED] = term_counts(texts[row])
    return rows


def _present(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of a partition that hold each term; the last cell counts the documents."""
    total = np.zeros(TERMS + 1, dtype=np.int64)
    for batch in batches:
        for lo in range(0, batch.num_rows, 1000):
            total[:TERMS] += (term_rows(batch.column("text").slice(lo, 1000).to_pylist()) > 0).sum(axis=0)
        total[TERMS] += batch.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(total)], names=["term", "n"])


def _weighted(texts: list[bytes | None], rarity: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(term_rows(texts)) * rarity)


def _unit(rows: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    return (rows / np.where(size > 0, size, 1)).astype(np.float32)


@dataclass
class Voters:
    """Labelled vectors and what it takes to compare a text with them; sent to every task.

    At most ``voters`` of :func:`fit` rows of ``directions`` numbers, whatever the corpus holds.
    """

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int
    sharpness: int

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """The weighted share of good neighbours; without any likeness, the share of good labels."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        k = min(self.neighbours, len(self.labels))
        if k == 0:
            return np.full(len(texts), prior)
        near = _unit(_weighted(texts, self.rarity) @ self.axes) @ self.vectors.T
        top = np.argpartition(near, len(self.labels) - k, axis=1)[:, len(self.labels) - k :]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 0).astype(np.float64) ** self.sharpness
        return ((weight * self.labels[top]).sum(axis=1) + 0.01 * prior) / (weight.sum(axis=1) + 0.01)


def _weigh(rarity: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _weighted(batch.column("text").to_pylist(), rarity)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary()), batch.column("label")], names=["row", "label"])

    return run


def fit(corpus: DataFrame, labelled: DataFrame, text_column: str = "text", label_column: str = "quality",
        voters: int = 8_192, directions: int = 64, neighbours: int = 15, sharpness: int = 8) -> Voters:
    """Learn from ``labelled`` texts (label 1 is good), with term statistics of the whole ``corpus``.

    At most ``voters`` labelled texts vote, chosen by a hash of the text so that a run repeats. Rows
    with a null label are left out. A vote weighs the cosine to the power of ``sharpness``.
    """
    cells = corpus.select(F.col(text_column).cast("binary").alias("text")).mapInArrow(_present, "term long, n long")
    held = np.zeros(TERMS + 1)
    for row in cells.groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row["term"]] = row["n"]
    rarity = np.log((1 + held[TERMS]) / (1 + held[:TERMS])).astype(np.float32) + np.float32(0.1)
    rarity[HASHED] *= REPEAT_WEIGHT
    chosen = (
        labelled.select(F.col(text_column).cast("binary").alias("text"), F.col(label_column).cast("double").alias("label"))
        .filter("label is not null").withColumn("order", F.xxhash64("text", "label"))
    )
    # The hashes alone are ranked first, so that no more texts move than vote.
    last = chosen.select("order").orderBy("order").limit(voters).agg(F.max("order")).first()[0]
    rows = chosen.filter(F.col("order") <= F.lit(last)).mapInArrow(_weigh(rarity), "row binary, label double").limit(voters).collect()
    terms = np.array([np.frombuffer(r["row"], dtype=np.float32) for r in rows], dtype=np.float32).reshape(-1, TERMS)
    axes = np.linalg.eigh(terms.T @ terms)[1][:, ::-1][:, :directions].astype(np.float32)
    return Voters(rarity, axes, _unit(terms @ axes), np.array([r["label"] for r in rows], dtype=np.float64), neighbours, sharpness)


def score(docs: DataFrame, model: Voters, text_column: str = "text", block: int = 500) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1: how likely the whole text is a good one.

    A null or empty text is like no other and gets the share of good labels (0.5 without labels).
    Equal texts get equal scores. An input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")
    columns = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, block):
                batch = whole.slice(lo, block)
                points = shared.value.score(batch.column(text_column).cast(pa.binary()).to_pylist())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(points)], names=[*columns, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
