"""How far the sources of each language differ in the words they use.

Only terms that enough documents hold take part. They are found by their prefixes: the first pass
counts, for each prefix of a few bytes, the documents with a term that starts so. The next pass looks
only at terms whose prefix reached the threshold, at twice the length, and so on until every term that is
left is complete. A term can't be in more documents than its prefixes are, so none is lost.

Surviving prefixes are handed to the next pass as a table of flags whose size is fixed. Two prefixes may
share a flag; that lets a rare prefix through, to be counted exactly and discarded one pass later.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.llm.flags import flag_table, is_set
from cartflow.llm.words import in_blocks, mix, word_codes, words_of
from cartflow.operators.joins import materialize

#: Bytes between terms: all of ASCII but its letters.
BETWEEN = np.zeros(256, dtype=bool)
BETWEEN[[b for b in range(128) if not chr(b).isalpha()]] = True
FIRST_LENGTH = 4
FLAG_BITS = 27
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _flag(code: np.ndarray, lang: np.ndarray) -> np.ndarray:
    return (mix(code ^ mix(lang)) >> np.uint64(64 - FLAG_BITS)).astype(np.int64)


def _count_prefixes(flags: Broadcast | None, before: int, length: int):
    """Count prefixes of ``length`` bytes of the terms whose first ``before`` bytes are flagged.

    A term that ends within ``length`` is complete and counted for its source; other prefixes are
    counted for their language and have no source.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").translate(_LOWER) for t in batch.column("text").to_pylist()]
            langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
            lang, source = langs.indices.to_numpy(), sources.indices.to_numpy()
            lang_code = np.array([zlib.crc32(name.encode()) for name in langs.dictionary.to_pylist()], dtype=np.uint64)
            for lo, hi in in_blocks(texts):
                words = words_of(texts[lo:hi], BETWEEN, max(before, 1))
                row = words.owner() + lo
                if flags is None:
                    at = np.arange(len(row))
                else:
                    flag = _flag(words.code, lang_code[lang[row]])
                    at = np.flatnonzero((words.end - words.start > before) & is_set(flags.value, flag))
                row, start, size = row[at], words.start[at], (words.end - words.start)[at]
                whole, end = size <= length, start + np.minimum(size, length)
                code = word_codes(np.frombuffer(words.data, dtype=np.uint8), start, end) if len(at) else np.empty(0, np.uint64)
                # Each document counts once for a prefix, however many of its terms start so.
                _, one, times = np.unique(mix((code ^ whole) + row.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
                group = np.where(whole, lang[row] * len(sources.dictionary) + source[row] + 1, -lang[row].astype(np.int64))[one]
                _, first, member = np.unique(mix(code[one] + group.astype(np.uint64) * _STEP), return_index=True, return_inverse=True)
                pick = one[first]
                row, start, end, whole = row[pick], start[pick].tolist(), end[pick].tolist(), whole[pick]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(row)), batch.column("source").take(pa.array(row, mask=~whole)),
                     pa.array([words.data[a:b] for a, b in zip(start, end, strict=True)], pa.binary()),
                     pa.array(_flag(code[pick], lang_code[lang[row]]), mask=whole), pa.array(np.bincount(member, minlength=len(pick))),
                     pa.array(np.bincount(member, weights=times, minlength=len(pick)).astype(np.int64))],
                    names=["lang", "source", "term", "flag", "docs", "n"])

    return run


def frequent_terms(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """Terms that at least ``least_docs`` documents of a language hold, from ``lang``, ``source`` and ``text`` (bytes).

    Returns ``lang``, ``term``, ``docs``, ``n`` (occurrences) and ``by_source``, a list of ``source`` and ``n``.
    """
    context = docs.sparkSession.sparkContext
    flags, before, length, complete = None, 0, FIRST_LENGTH, None
    while True:
        counted = docs.mapInArrow(
            _count_prefixes(flags, before, length), "lang string, source string, term binary, flag long, docs long, n long")
        counted = materialize(counted.groupBy("lang", "source", "term", "flag").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")))
        terms = counted.filter("flag is null")
        complete = terms if complete is None else complete.unionByName(terms)
        bits = flag_table(counted.filter(F.col("flag").isNotNull() & (F.col("docs") >= least_docs)), FLAG_BITS)
        if bits is None:
            break
        flags, before, length = context.broadcast(bits), length, length * 2
    kept = complete.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("by_source"))
    return kept.filter(F.col("docs") >= least_docs).withColumn("term", F.col("term").cast("string"))


def _share(n: Column, total: Column, smoothing: int) -> Column:
    """Billionths of ``total`` that a term's smoothed count makes up, rounded down, plus one; exact at any size."""
    billions = F.lit(1_000_000_000).cast("decimal(10,0)") * (n + smoothing).cast("decimal(20,0)")
    return F.call_function("div", billions, total.cast("decimal(20,0)")) + 1


def _distances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each language, the summed differences between all its sources over the terms seen here."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        shares = batch.column("shares")
        width, values = np.asarray(shares.value_lengths()), shares.flatten().to_numpy()
        start = np.cumsum(width) - width
        rows: dict[str, list[int]] = {}
        for i, lang in enumerate(langs):
            rows.setdefault(lang, []).append(i)
        for lang, some in rows.items():
            table = values[start[some][:, None] + np.arange(width[some[0]])]
            total = sums.setdefault(lang, np.zeros((table.shape[1],) * 2, dtype=np.int64))
            for k in range(table.shape[1]):
                total[k] += np.abs(table - table[:, k : k + 1]).sum(axis=0)
    for lang, total in sums.items():
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * total.size), pa.array(a.ravel()), pa.array(b.ravel()), pa.array(total.ravel())], names=["lang", "a", "b", "value"])


def compare_sources(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    least_docs: int = 30,
    top: int = 50,
    smoothing: int = 5,
) -> DataFrame:
    """Differences between sources of a language, and the terms that set each source apart.

    A term is a run of letters (ASCII letters, and all characters beyond ASCII), A to Z lower-cased.
    Those in at least ``least_docs`` documents of a language get a share in each of its sources and in
    the language, in billionths, smoothed by ``smoothing`` occurrences. Columns: ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``.

    - ``part`` "pair": ``item`` is another source of the language, ``value`` the sum of all differences between their shares.
    - ``part`` "term": ``item`` is one of the ``top`` terms most over-represented in the source, ``value`` by how much.

    Null texts, languages and sources count as empty ones. A source without frequent terms still has its
    pairs. Every row is a document, repeated ones too. Other columns are ignored. An empty table gives
    an empty result.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"), F.col(text_column).cast("binary").alias("text"))
    terms = materialize(frequent_terms(texts, least_docs))
    used = terms.select("lang", "term", F.col("n").alias("all"), F.explode("by_source").alias("_s")).select("lang", "term", "all", "_s.*")

    langs = terms.groupBy("lang").agg((F.sum("n") + smoothing * F.count("*")).alias("lang_total"), F.count("*").alias("terms"))
    sizes = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = texts.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left")
    groups = materialize(groups.select(
        "lang", "source", "lang_total", (F.coalesce("words", F.lit(0)) + smoothing * F.coalesce("terms", F.lit(0))).alias("total")))

    # Each term becomes one list of shares, a source at a time; sums are made where the terms are.
    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"))
    share = F.transform("sources", lambda s: _share(
        F.coalesce(F.try_element_at(F.map_from_entries("by_source"), s["source"]), F.lit(0)), s["total"], smoothing))
    apart = terms.join(sources, "lang").select("lang", share.alias("shares")).mapInArrow(_distances, "lang string, a long, b long, value long")
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    one = sources.select("lang", "sources", F.posexplode("sources").alias("a", "_a"))
    two = one.select("lang", "a", F.col("_a.source").alias("source"), F.posexplode("sources").alias("b", "_b")).filter("a <> b")
    pairs = two.join(apart, ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("_b.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    more = _share(F.col("n"), F.col("total"), smoothing) - _share(F.col("all"), F.col("lang_total"), smoothing)
    marks = used.join(groups, ["lang", "source"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), more.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = marks.filter("value > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
