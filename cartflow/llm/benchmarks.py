"""Training documents that hold test items, word for word or edited.

Rare word groups of a test item are its seeds. Passages of documents around seeds join the items that share
them, and a Smith-Waterman alignment of the words scores how much of the item the passage holds, changes
included.

A group is rare if it stands in few different surroundings. An item that many documents copy keeps its
seeds, since its groups always have the same neighbours, while a phrase such as "one of the" has none and is
left out. So edited copies are found however often the item itself was copied.
"""

from __future__ import annotations

import itertools
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.flags import flag_table, is_set
from cartflow.llm.words import gram_codes, in_blocks, mix, words_of
from cartflow.operators.joins import materialize

SLOT_BITS = 24
MATCH, CHANGE, GAP = 2, -1, -1
_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def _plain(text: str | None) -> bytes:
    """Lower case without punctuation, so that neither hides a copy."""
    return (text or "").lower().encode().translate(_PLAIN)


def _grams(texts: list[str | None], n: int):
    """Word groups that lie within one text: (words, place of each group, its hash)."""
    words = words_of([_plain(t) for t in texts])
    owner, code = words.owner(), gram_codes(words.code, n)
    at = np.flatnonzero(owner[: len(code)] == owner[n - 1 :]) if len(code) else np.empty(0, dtype=np.int64)
    return words, owner, at, code[at]


def _slot(code: np.ndarray) -> np.ndarray:
    return (code & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _item_grams(n: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, owner, at, code = _grams(batch.column("text").to_pylist(), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(owner[at])), pa.array(at - words.first[owner[at]]), pa.array(code.view(np.int64))],
                names=["item", "at", "gram"])

    return run


def _surroundings(known, n: int):
    """Word groups that items may hold, each with a hash of the words next to it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in in_blocks(texts):
                words, owner, at, code = _grams(texts[lo:hi], n)
                hit = is_set(known.value, _slot(code))
                at, code = at[hit], code[hit]
                inside = np.append(words.code, np.uint64(0))
                before = np.where(at > words.first[owner[at]], inside[at - 1], 0)
                after = np.where(at + n < words.first[owner[at] + 1], inside[np.minimum(at + n, len(words.code))], 0)
                pairs = np.unique(np.stack([code, mix(before ^ mix(after + np.uint64(1)))]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0].view(np.int64)), pa.array(pairs[1].view(np.int64))], names=["gram", "around"])

    return run


def _passages(known, n: int, reach: int):
    """Passages around possible seeds: those less than ``reach`` words apart share one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for lo, hi in in_blocks(texts):
                words, owner, at, code = _grams(texts[lo:hi], n)
                hit = is_set(known.value, _slot(code))
                at, code = at[hit], code[hit]
                new = np.flatnonzero(np.diff(at, prepend=-reach - 1) > reach) if len(at) else np.empty(0, dtype=np.int64)
                new = np.union1d(new, np.flatnonzero(np.diff(owner[at], prepend=-1))) if len(at) else new
                row, place, grams, passage = [], [], [], []
                for a, b in itertools.pairwise([*new.tolist(), len(at)]):
                    text = owner[at[a]]
                    begin = max(at[a] - reach, words.first[text])
                    end = min(at[b - 1] + n + reach, words.first[text + 1])
                    row.append(lo + text)
                    place.append(begin - words.first[text])
                    grams.append(np.unique(code[a:b]).view(np.int64).tolist())
                    passage.append(words.data[words.start[begin] : words.end[end - 1]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row, pa.int64())), pa.array(place, pa.int64()),
                     pa.array(grams, pa.list_(pa.int64())), pa.array(passage, pa.binary())],
                    names=["id", "at", "grams", "passage"])

    return run


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of word codes, each item with its passage, as a share of a full match.

    All pairs advance together, one item word at a time.
    """
    rows, cols = max(map(len, items), default=0), max(map(len, passages), default=0)
    item, passage = np.zeros((len(items), rows), dtype=np.uint64), np.zeros((len(items), cols), dtype=np.uint64)
    for k, (i, p) in enumerate(zip(items, passages, strict=True)):
        item[k, : len(i)], passage[k, : len(p)] = i, p
    ramp = np.arange(cols + 1) * -GAP
    above, best = np.zeros((len(items), cols + 1), dtype=np.int64), np.zeros(len(items), dtype=np.int64)
    for r in range(rows):
        same = (passage == item[:, r : r + 1]) & (item[:, r : r + 1] > 0)
        row = np.maximum(above + GAP, 0)
        row[:, 1:] = np.maximum(row[:, 1:], above[:, :-1] + np.where(same, MATCH, CHANGE))
        above = np.maximum.accumulate(row + ramp, axis=1) - ramp
        best = np.maximum(best, above.max(axis=1, initial=0))
    return best / np.maximum([MATCH * len(i) for i in items], 1)


def _scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [words_of([_plain(t), p]) for t, p in zip(batch.column("text").to_pylist(), batch.column("passage").to_pylist(), strict=True)]
        items, passages = [w.code[: w.first[1]] for w in pairs], [w.code[w.first[1] :] for w in pairs]
        out = np.zeros(len(pairs))
        # Pairs of like length go together, and no more than a few million cells at once.
        order, lo = np.argsort([len(p) for p in passages], kind="stable"), 0
        while lo < len(order):
            hi = lo + max(1, min(256, 2_000_000 // max(1, len(passages[order[min(lo + 255, len(order) - 1)]]))))
            some = order[lo:hi]
            out[some] = align([items[k] for k in some], [passages[k] for k in some])
            lo = hi
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("item"), batch.column("at"), pa.array(out)], names=["id", "item", "at", "score"])


def candidate_passages(texts: DataFrame, tests: DataFrame, gram: int = 3, rare: float = 0.001) -> DataFrame:
    """Passages that share a seed with an item: ``id``, ``item``, ``at``, ``passage`` and the item's ``text``.

    ``texts`` has ``id`` and ``text``, ``tests`` has ``item`` and ``text``. A word group in more different
    surroundings than the share ``rare`` of the documents, or than 100, is no seed.
    """
    context = texts.sparkSession.sparkContext
    id_type, item_type = texts.schema["id"].dataType.simpleString(), tests.schema["item"].dataType.simpleString()
    named = texts.limit(0).select("id", F.lit(None).cast(item_type).alias("item"), F.lit(0).cast("long").alias("at"), F.lit(b"").alias("passage"), "text")

    own = materialize(tests.mapInArrow(_item_grams(gram), f"item {item_type}, at long, gram long"))
    slot = F.col("gram").bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    flags = flag_table(own.select(slot.alias("flag")), SLOT_BITS)
    if flags is None:
        return named
    found = texts.mapInArrow(_surroundings(context.broadcast(flags), gram), "gram long, around long")
    found = found.groupBy("gram").agg(F.approx_count_distinct("around").alias("places"))
    seeds = materialize(own.select("item", "gram").distinct().join(found.filter(F.col("places") <= max(100, rare * texts.count())), "gram").select("item", "gram"))
    flags = flag_table(seeds.select(slot.alias("flag")), SLOT_BITS)
    if flags is None:
        return named

    # A passage reaches as far as the longest item could.
    reach = int(own.agg(F.max("at")).first()[0]) + gram
    passages = texts.mapInArrow(_passages(context.broadcast(flags), gram, reach), f"id {id_type}, at long, grams array<long>, passage binary")
    passages = materialize(passages.withColumn("number", F.monotonically_increasing_id()))
    # Only numbers meet; a passage is fetched once for each item that it may hold.
    pairs = passages.select("number", F.explode("grams").alias("gram")).join(seeds, "gram").select("number", "item").distinct()
    named = tests.select(F.col("item").alias("_item"), "text").distinct()
    paired = passages.join(materialize(pairs), "number").join(named, F.col("item").eqNullSafe(F.col("_item")))
    return paired.select("id", "item", "at", "passage", "text")


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    gram: int = 3,
    least_score: float = 0.6,
    rare: float = 0.001,
) -> DataFrame:
    """Pairs of a document and a test item that it holds: ids, ``score`` and ``at``.

    ``score`` is the alignment's share of a full match, at least ``least_score``; ``at`` is the word at
    which the best passage starts. A copy is found if any ``gram`` consecutive words of the item are left as
    they were and rare: in surroundings that are no more than the share ``rare`` of the documents, or 100. Case and
    ASCII punctuation are ignored.

    - Null and empty texts, and items of fewer than ``gram`` words, match nothing.
    - Repeated documents or items give one row for each pair of ids; null ids count as an id.
    - Other columns are ignored. An empty table on either side gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    tests = items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    id_type, item_type = texts.schema["id"].dataType.simpleString(), tests.schema["item"].dataType.simpleString()
    scored = candidate_passages(texts, tests, gram, rare).mapInArrow(_scores, f"id {id_type}, item {item_type}, at long, score double")
    best = scored.filter(F.col("score") >= least_score).groupBy("id", "item").agg(F.max(F.struct("score", (-F.col("at")).alias("at"))).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "best.score", (-F.col("best.at")).alias("at"))


def remove_test_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that hold a test item; options as for :func:`find_test_items`.

    Rows that share an id, or have none, are judged each by its own text.
    """
    rows = docs.withColumn("_row", F.struct(id_column, F.xxhash64(text_column).alias("text")))
    found = find_test_items(rows, items, "_row", text_column, **options).select("_row").distinct()
    return rows.join(found, "_row", "left_anti").select(*docs.columns)
