"""Byte-level BPE of whole texts by a given vocabulary, and its inverse.

A text is first split into pre-tokens by a pattern, then each pre-token into tokens. A very long text
is not left to one task: its chunks are pre-tokenised in parallel, each reaching a little into the
next. Where the boundaries that two neighbours found fall together, the text is cut, and the pieces
are encoded in parallel.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.operators.joins import materialize

#: The split pattern of the public 50k vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding("vocabulary", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def read_ranks(path: str) -> bytes:
    """The rank file at ``path``; its size is that of the vocabulary, so it can be sent to all tasks."""
    with open(path, "rb") as f:
        return f.read()


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def _encode(ranks, pattern: str, columns: list[str], text_column: str, rows: int = 500):
    """Append ``ids`` to each row, a few hundred rows at a time."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for whole in batches:
            for lo in range(0, whole.num_rows, rows):
                batch = whole.slice(lo, rows)
                ids = [encoding.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in batch.column(text_column)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), _lists(ids)], names=[*columns, "ids"])

    return run


def boundaries(text: str, pattern: str) -> list[int]:
    """Where pre-tokens end in ``text`` between a character and white space.

    The pattern looks ahead only from within white space, so a cut at these places changes no match.
    """
    found = (m.end() for m in regex.finditer(pattern, text))
    return [e for e in found if e < len(text) and text[e] in " \n\t" and not text[e - 1].isspace()]


def _proposals(pattern: str, chunk: int, overlap: int):
    """Boundaries of each chunk where it overlaps with its neighbours, as (seam, position)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, seam, place = [], [], []
            for i, (number, text) in enumerate(zip(batch.column("chunk").to_pylist(), batch.column("part").to_pylist(), strict=True)):
                for end in boundaries(text, pattern):
                    for side in (0, 1):
                        if side * chunk <= end < side * chunk + overlap:
                            row.append(i)
                            seam.append(number + side)
                            place.append(number * chunk + end)
            yield pa.RecordBatch.from_arrays(
                [batch.column("sha").take(pa.array(row, pa.int64())), pa.array(seam, pa.int64()), pa.array(place, pa.int64())],
                names=["sha", "seam", "place"])

    return run


def cut_places(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """For each text (``sha``, ``text``), where its chunks' boundaries resynchronise: sorted ``cuts``.

    A seam where no boundary falls together, as within one very long word, gets no cut: its chunks
    stay one piece.
    """
    last = F.ceil(F.char_length("text") / F.lit(chunk)).cast("long") - 1
    chunks = texts.select("sha", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("chunk"), "text")
    chunks = chunks.select("sha", "chunk", F.substring("text", F.col("chunk").cast("int") * chunk + 1, F.lit(chunk + overlap)).alias("part"))
    proposed = chunks.repartition("sha", "chunk").mapInArrow(_proposals(pattern, chunk, overlap), "sha string, seam long, place long")
    agreed = proposed.groupBy("sha", "seam", "place").count().filter("count = 2")
    cuts = agreed.groupBy("sha", "seam").agg(F.min("place").alias("cut"))
    return cuts.groupBy("sha").agg(F.sort_array(F.collect_list("cut")).alias("cuts"))


def encode(
    docs: DataFrame,
    ranks_path: str,
    text_column: str = "text",
    pattern: str = PATTERN,
    chunk: int = 65_536,
    overlap: int = 1_024,
) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids``.

    The ids equal those of encoding the text in one go, without special tokens: their strings are
    ordinary text. A null or empty text has no ids. Repeated rows are all returned. An input column
    named ``ids`` is replaced. ``chunk`` and ``overlap`` (characters) do not change the result.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop("ids")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    size = F.coalesce(F.char_length(text_column), F.lit(0))
    whole = docs.filter(size <= chunk).mapInArrow(_encode(ranks, pattern, docs.columns, text_column), schema)

    long = docs.filter(size > chunk)
    texts = materialize(long.select(F.sha2(text_column, 256).alias("sha"), F.col(text_column).alias("text")).dropDuplicates(["sha"]))
    cuts = cut_places(texts, pattern, chunk, overlap)
    end = F.array(F.char_length("text").cast("long"))
    ends = F.concat(F.coalesce("cuts", F.array().cast("array<long>")), end)
    pieces = texts.join(cuts, "sha", "left").select("sha", "text", ends.alias("ends")).select("sha", "text", "ends", F.posexplode("ends").alias("piece", "end"))
    begin = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.get("ends", F.col("piece") - 1)).cast("int")
    pieces = pieces.select("sha", "piece", F.substring("text", begin + 1, F.col("end").cast("int") - begin).alias("part")).repartition("sha", "piece")
    coded = pieces.mapInArrow(_encode(ranks, pattern, ["sha", "piece"], "part"), "sha string, piece int, ids array<int>")
    joined = coded.groupBy("sha").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    joined = joined.select(F.col("sha").alias("_sha"), F.flatten("pieces.ids").alias("ids"))
    return whole.unionByName(long.join(joined, F.sha2(long[text_column], 256) == F.col("_sha")).drop("_sha"))


def _decode(ranks, pattern: str, columns: list[str], ids_column: str, rows: int = 500):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pattern)
        for whole in batches:
            for lo in range(0, whole.num_rows, rows):
                batch = whole.slice(lo, rows)
                data = [None if t.values is None else encoding.decode_bytes(t.values.to_numpy().tolist()) for t in batch.column(ids_column)]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(data, pa.binary())], names=[*columns, "decoded"])

    return run


def decode(coded: DataFrame, ranks_path: str, ids_column: str = "ids") -> DataFrame:
    """``coded`` with the raw bytes of its tokens, one after another, in ``decoded``.

    Bytes and not text, since a token may hold part of a character. Null ids give null; an input
    column named ``decoded`` is replaced.
    """
    ranks = coded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    coded = coded.drop("decoded")
    schema = T.StructType([*coded.schema.fields, T.StructField("decoded", T.BinaryType())])
    return coded.mapInArrow(_decode(ranks, PATTERN, coded.columns, ids_column), schema)
