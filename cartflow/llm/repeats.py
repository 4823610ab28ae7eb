"""Removal of passages that an earlier document already holds.

A window of ``window`` consecutive words is a repeat when the same words also start in a document
with a smaller id. Every word that a repeated window covers is removed; the first document keeps it.

How it scales: equal windows hold the same *anchor*, the word group (of ``gram`` words) with the
least hash. Documents are cut into runs of windows that share an anchor, only anchors of two or more
documents go on, and all runs of an anchor meet in one shard. Each shard builds a compressed
full-text index (``fm_index``) of its runs and streams them through it by backward search.

Runs of an anchor that very many documents hold, such as a notice on every page, are thinned out first. Runs
with the same words fold into one. Where too many different ones are left, because the notice stands in
different surroundings, each run is halved and its halves meet by the words that all their windows
hold. The half inside the notice is the same everywhere and folds; the half at its edge is halved again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.llm.fm_index import FMIndex
from cartflow.llm.words import gram_codes, in_blocks, words_of
from cartflow.operators.joins import materialize

ALL_WORDS = 2**31 - 1


def _window_minimum(code: np.ndarray, span: int) -> np.ndarray:
    """The least of each ``span`` consecutive values."""
    size = 1
    while size * 2 <= span:
        code, size = np.minimum(code[:-size], code[size:]), size * 2
    return code if size == span else np.minimum(code[: len(code) - (span - size)], code[span - size :])


def anchored_runs(code: np.ndarray, owner: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor, as (first word, number of windows, anchor)."""
    if len(code) < window:
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0, dtype=np.uint64),)
    least = _window_minimum(gram_codes(code, gram), window - gram + 1)
    at = np.flatnonzero(owner[: len(least)] == owner[window - 1 :])
    least = least[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[at[1:]] != owner[at[:-1]])
    begin = np.flatnonzero(new)
    return at[begin], np.diff(np.append(begin, len(at))), least[begin]


def _runs(window: int, gram: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in in_blocks(texts):
                words = words_of(texts[lo:hi])
                owner = words.owner()
                at, windows, anchor = anchored_runs(words.code, owner, window, gram)
                row = owner[at] if len(at) else np.empty(0, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row + lo)), batch.column("key").take(pa.array(row + lo)),
                     pa.array((at - words.first[row]).astype(np.int32)), pa.array(windows.astype(np.int32)),
                     pa.array(anchor.view(np.int64))],
                    names=["id", "key", "at", "windows", "anchor"])

    return run


def _passages(window: int, gram: int):
    """Cut the words of each run out of its text. Runs of crowded anchors say how many words stand ``before`` the anchor."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = batch.column("text").to_pylist(), batch.column("runs").to_pylist()
            for lo, hi in in_blocks(texts, 1 << 18):
                words = words_of(texts[lo:hi])
                out: dict[str, list] = {n: [] for n in ("row", "at", "windows", "anchor", "before", "words")}
                for row in range(lo, hi):
                    base = int(words.first[row - lo])
                    for r in runs[row]:
                        pieces = [(0, r["windows"], None)]
                        if r["crowded"]:
                            # An anchor that stands in the run more than once cuts it: its first place in a window counts.
                            code = words.code[base + r["at"] : base + r["at"] + r["windows"] + window - 1]
                            places = np.flatnonzero(gram_codes(code, gram).view(np.int64) == r["anchor"])
                            place = places[np.searchsorted(places, np.arange(r["windows"]))]
                            begin = np.flatnonzero(np.diff(place, prepend=-1))
                            pieces = [(i, n, p - i) for i, n, p in zip(
                                begin.tolist(), np.diff(np.append(begin, len(place))).tolist(), place[begin].tolist(), strict=True)]
                        for skip, n, before in pieces:
                            at = r["at"] + skip
                            piece = words.data[words.start[base + at] : words.end[base + at + n + window - 2]]
                            for k, v in zip(out, (row, at, n, r["anchor"], before, b" ".join(piece.split())), strict=True):
                                out[k].append(v)
                row = pa.array(out["row"], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("key").take(row), pa.array(out["at"], pa.int32()),
                     pa.array(out["windows"], pa.int32()), pa.array(out["anchor"], pa.int64()),
                     pa.array(out["before"], pa.int32()), pa.array(out["words"], pa.string())],
                    names=["id", "key", "at", "windows", "anchor", "before", "words"])

    return run


def _thin_out(runs: DataFrame, window: int, gram: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Settle runs of crowded anchors until at most ``crowd`` different ones meet.

    Equal windows have equally many words before the anchor. Runs are cut by that number, into ever smaller
    ranges, and meet by the words that all windows of a range hold. Returns spans known to be repeats, and
    the runs that are left to search, with new anchors.
    """
    columns = ["id", "key", "at", "windows", "words"]
    settled, calm = runs.limit(0).select(*columns[:4]), runs.limit(0).select(*columns, "anchor")
    most = window - gram  # words before an anchor
    span = 1 << most.bit_length()
    runs = runs.select(*columns, "before", F.lit(0).alias("low"))
    while not runs.isEmpty():
        words = F.split("words", " ")
        wide = F.least(F.col("low") + span - 1, F.greatest(F.lit(most), F.col("low"))) - F.col("low")
        common = F.slice(words, F.col("before") - F.col("low") + 1, window - wide)
        parts = materialize(runs.withColumns({"anchor": F.xxhash64(common, "low"), "same": F.sha2(F.concat_ws(" ", "before", "words"), 256)}))
        first = parts.groupBy("anchor", "same").agg(F.min("id").alias("first"))
        kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
        # Written out, so that Spark can split the join where one run has a large share of the rows.
        first = materialize(first.join(kinds, "anchor", "left"))
        joined = parts.join(first, ["anchor", "same"])
        settled = settled.unionByName(joined.filter("id > first").select(*columns[:4]))
        own = joined.filter("id = first and kinds is not null")
        calm = calm.unionByName(own.filter(F.col("kinds") <= crowd).select(*columns, "anchor"))

        span //= 2
        upper = F.greatest(F.least(F.col("before") - F.col("low") - span + 1, F.col("windows")), F.lit(0))
        halves = F.array(
            F.struct("at", upper.alias("windows"), "before", (F.col("low") + span).alias("low"),
                     F.array_join(F.slice(words, 1, upper + window - 1), " ").alias("words")),
            F.struct((F.col("at") + upper).alias("at"), (F.col("windows") - upper).alias("windows"), (F.col("before") - upper).alias("before"), "low",
                     F.array_join(F.slice(words, upper + 1, F.size(words)), " ").alias("words")))
        crowded = own.filter(F.col("kinds") > crowd).select("id", "key", F.explode(F.filter(halves, lambda h: h["windows"] > 0)).alias("half"))
        runs = materialize(crowded.select("id", "key", "half.*"))
    return settled, calm


def repeated_windows(ids: np.ndarray, texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``texts`` that also start in a text with a smaller id, as (text, first word).

    All texts are indexed; each is then streamed through the index, and a match of ``window`` words
    counts when the least id among its places is smaller than the text's own.
    """
    words = words_of(texts)
    values, symbol, count = np.unique(words.code, return_inverse=True, return_counts=True)
    # A word seen once cannot be repeated: it separates, as the end of a text does.
    symbol = np.where(count > 1, np.cumsum(count > 1), 0)[symbol]
    owner, size = words.owner(), np.diff(words.first)
    place = np.arange(len(symbol)) + owner
    ends = np.cumsum(size + 1)
    text = np.zeros(int(ends[-1]), dtype=np.int64)
    text[place] = symbol
    index = FMIndex(text, window)
    holder = np.repeat(ids, size + 1)[index.suffixes]
    starts = np.flatnonzero(index.shared[:-1] < window)
    least = np.repeat(np.minimum.reduceat(holder, starts), np.diff(np.append(starts, len(holder))))
    length, first = index.matches(text, ends)
    length, first = length[place], first[place]
    hit = np.flatnonzero((length == window) & (least[first] < ids[owner]))
    return owner[hit], hit - words.first[owner[hit]]


def _search(window: int):
    def run(shard: pd.DataFrame) -> pd.DataFrame:
        # Runs with the same words fold into the first document's.
        earliest = shard.groupby("words")["id"].transform("min")
        copies = shard.loc[shard["id"] > earliest, ["id", "key", "at", "windows"]]
        own = shard[shard["id"] == earliest]
        once = own.drop_duplicates("words")
        text, at = repeated_windows(once["id"].to_numpy(), once["words"].str.encode("utf-8").tolist(), window)
        # Neighbouring windows become one row.
        new = np.ones(len(text), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (at[1:] != at[:-1] + 1)
        begin = np.flatnonzero(new)
        found = pd.DataFrame({"words": once["words"].to_numpy()[text[begin]], "within": at[begin], "windows": np.diff(np.append(begin, len(new)))})
        # The first document may hold the same run several times; what is found in one is in each.
        found = own[["id", "key", "at", "words"]].merge(found, on="words")
        found["at"] += found["within"]
        found = found[["id", "key", "at", "windows"]]
        return pd.concat([copies, found]) if len(found) else copies

    return run


def _cut(columns: list[str], text_column: str, window: int):
    """Apply the found spans: drop their words with the white space after them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column).cast(pa.binary()).to_pylist()
            spans = batch.column("_spans").to_pylist()
            total, removed = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
            for lo, hi in in_blocks(texts):
                words = words_of(texts[lo:hi])
                total[lo:hi] = size = np.diff(words.first)
                for row in range(lo, hi):
                    n = int(size[row - lo])
                    if spans[row] is None or n < window:
                        continue
                    drop = np.zeros(n + 2, dtype=np.int64)
                    for s in spans[row]:
                        drop[s["at"]] += 1
                        drop[min(n, s["at"] + s["windows"] + window - 1)] -= 1
                    drop = np.concatenate([[False], np.cumsum(drop[:n]) > 0, [False]])
                    removed[row] = drop.sum()
                    base, zero, begin = int(words.first[row - lo]), int(words.offset[row - lo]), 0
                    edge = np.flatnonzero(drop[1:] != drop[:-1])
                    kept = []
                    for i, j in zip(edge[0::2], edge[1::2], strict=True):
                        kept.append(texts[row][begin : words.start[base + i] - zero])
                        begin = int(words.start[base + j]) - zero if j < n else len(texts[row])
                    texts[row] = b"".join([*kept, texts[row][begin:]])
            new = {text_column: pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(total), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in columns], names=columns)

    return run


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 50,
    gram: int = 8,
    crowd: int = 1000,
    shard_words: int = 1_000_000,
) -> DataFrame:
    """``docs`` without the passages that documents with a smaller id hold, plus word counts.

    Adds ``n_words`` (before) and ``n_removed``; input columns of these names are replaced. Windows
    are judged on the texts as given, so a passage is kept once however many documents repeat it.
    Texts without a repeat come back unchanged.

    - A null text stays null and counts no words. A text of fewer than ``window`` words keeps all.
    - Rows with a null id are returned as they are and make nobody else's text a repeat.
    - Rows that repeat an id are judged each by its own text; none makes the other a repeat.
    - An empty table gives an empty result.

    ``gram`` is the length of an anchor in words and ``shard_words`` the size of an index; neither
    they nor ``crowd`` change the result.
    """
    rows = docs.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("key"), F.col(text_column).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    # Whole copies are settled by one hash for each text and take no further part.
    named = rows.select("id", "key", F.sha2("text", 256).alias("sha"))
    first = named.groupBy("sha").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copies = materialize(named.join(first, "sha").filter("id > first").select("id", "key").distinct())

    runs = rows.mapInArrow(_runs(window, gram), f"id {id_type}, key long, at int, windows int, anchor long")
    runs = materialize(runs.join(copies, ["id", "key"], "left_anti"))
    holders = runs.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n"))
    holders = holders.filter("first < last").select("anchor", (F.col("n") > crowd).alias("crowded"))
    wanted = runs.join(holders, "anchor").groupBy("id", "key").agg(F.collect_list(F.struct("at", "windows", "anchor", "crowded")).alias("runs"))
    passages = materialize(rows.join(wanted, ["id", "key"]).mapInArrow(
        _passages(window, gram), f"id {id_type}, key long, at int, windows int, anchor long, before int, words string"))
    settled, thinned = _thin_out(passages.filter("before is not null"), window, gram, crowd)

    single = passages.filter("before is null").drop("before").unionByName(thinned)
    volume = single.agg(F.sum(F.col("windows") + F.lit(window))).first()[0] or 0
    shards = max(int(volume // shard_words) + 1, 1)
    found = (
        single.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
        .groupBy("shard").applyInPandas(_search(window), f"id {id_type}, key long, at int, windows int")
    )

    whole = copies.select("id", "key", F.lit(0).alias("at"), F.lit(ALL_WORDS - window).alias("windows"))
    spans = settled.unionByName(found).unionByName(whole).groupBy("id", "key").agg(
        F.collect_list(F.struct("at", "windows")).alias("_spans"))
    spans = spans.select(F.col("id").alias("_id"), F.col("key").alias("_key"), "_spans")

    plain = docs.drop("n_words", "n_removed")
    schema = T.StructType([*plain.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    joined = plain.join(spans, (plain[id_column] == spans["_id"]) & (F.xxhash64(plain[text_column]) == spans["_key"]), "left")
    return joined.drop("_id", "_key").mapInArrow(_cut(schema.names, text_column, window), schema)
