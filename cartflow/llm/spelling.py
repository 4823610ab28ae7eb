"""Groups of words that are spellings of one another.

Two words are near if one inserted, deleted or replaced character turns one into the other. Near words are
found through their variable-length grams: a gram starts at each letter and grows as long as it is frequent
among the words, so common beginnings do not make long lists. One edit can touch only the grams around it, and
each word knows how many at most. So a word need only look under its rarest grams, one more than an edit
can touch: a near word shares one of them. What meets there is compared exactly, inside the join.

Grams of a word are never longer than half of it, so that one edit always leaves some whole. As near words
may differ in length by one, a word is cut twice: for words of its own length, and for those one shorter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.operators.joins import materialize

SHORTEST, LONGEST = 3, 6  # characters in a gram
DICTIONARY = 100_000  # the gram dictionary holds fewer than this many grams of each length
LISTED = 20  # grams of no more words than this are not worth growing


def word_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_length: int = 7) -> DataFrame:
    """Every run of ``least_length`` or more Latin letters, A to Z lower-cased: columns ``id`` and ``word``, repeats included."""
    found = F.regexp_extract_all(F.col(text_column), F.lit("[A-Za-zÀ-ÿ]{%d,}" % least_length), F.lit(0))
    word = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(F.col(id_column).alias("id"), F.explode(found).alias("word")).withColumn("word", word)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that many words hold, with their counts: fewer than ``DICTIONARY`` of each length, whatever the data."""
    letters = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    least = max(LISTED, letters / DICTIONARY)
    out = {}
    for size in range(SHORTEST, LONGEST + 1):
        grams = F.transform(F.sequence(F.lit(1), F.char_length("word") - size + 1), lambda at: F.substring(F.col("word"), at, F.lit(size)))
        counted = words.filter(F.char_length("word") >= size).select(F.explode(grams).alias("gram")).groupBy("gram").count()
        out |= {r["gram"]: r["count"] for r in counted.filter(F.col("count") > least).collect()}
    return out


def cut_grams(word: str, longest: int, frequent: dict[str, int]) -> tuple[set[str], int]:
    """The distinct grams of ``word``, and how many of them one edit can touch.

    A gram grows while it is frequent. One that the end of the word cuts short is left out, so a gram
    depends on nothing but its own letters.
    """
    grams, cover = set(), [0] * len(word)
    for at in range(len(word) - SHORTEST + 1):
        end = at + SHORTEST
        while end - at < longest and word[at:end] in frequent:
            end += 1
        if end <= len(word):
            grams.add(word[at:end])
            for k in range(at, end):
                cover[k] += 1
    return grams, max(cover)


def _lists(frequent: Broadcast):
    """Rows for the gram lists: each word under its rarest grams, once for each of two lengths."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            row, kind, gram = [], [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                for length in (len(word), len(word) - 1):
                    grams, touched = cut_grams(word, min(length // 2, LONGEST), known)
                    rarest = sorted(grams, key=lambda g: (known.get(g, 0), g))[: touched + 1]
                    row += [i] * len(rarest)
                    kind += [length] * len(rarest)
                    gram += rarest
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(pa.array(row, pa.int64())), pa.array(kind, pa.int32()), pa.array(gram, pa.string())],
                names=["word", "length", "gram"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words among the distinct ``word`` of 2 * ``SHORTEST`` or more characters: columns ``a`` and ``b``, each pair once."""
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))
    lists = materialize(words.select("word").mapInArrow(_lists(frequent), "word string, length int, gram string"))
    # One edit leaves the first or the last half of a word as it was; that spares most exact comparisons.
    half = F.floor(F.col("length") / 2).cast("int")
    halves = lists.withColumns({"head": F.hash(F.left("word", half)), "tail": F.hash(F.right("word", half))})
    a = halves.filter(F.char_length("word") == F.col("length")).withColumnRenamed("word", "a")
    b = halves.select(F.col("word").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("length", "gram", "head", "tail")])
    listed = (F.col("length") == F.col("length_b")) & (F.col("gram") == F.col("gram_b"))
    likely = (F.col("head") == F.col("head_b")) | (F.col("tail") == F.col("tail_b"))
    # Of two words of one length the smaller comes first; otherwise the shorter.
    ordered = (F.char_length("b") > F.col("length")) | (F.col("a") < F.col("b"))
    return a.join(b, listed & likely & ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()


def group_spellings(runs: DataFrame, word_column: str = "word", least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Each distinct word with its usual spelling: ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``runs`` has a row for each occurrence. Words of ``least_length`` (6 at least) or more characters that occur
    ``least_count`` times take part; ``n`` counts a word and ``n_near`` the words near to it. ``form`` is its most
    frequent near word, the smallest of equals, if that is ``times`` as frequent or more, else null. ``root`` is
    where following the forms ends; a word without a form is its own.

    Null words are ignored, as are other columns. An empty table gives an empty result.
    """
    if least_length < 2 * SHORTEST:
        raise ValueError(f"words of {2 * SHORTEST} or more characters can be grouped")
    words = runs.groupBy(F.col(word_column).alias("word")).agg(F.count("*").alias("n"))
    words = materialize(words.filter((F.char_length("word") >= least_length) & (F.col("n") >= least_count)))
    pairs = materialize(near_words(words))
    links = pairs.union(pairs.select("b", "a")).join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = links.groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("b").alias("word"))).alias("best"))
    named = words.join(best, "word", "left")
    usual = -F.col("best.n") >= times * F.col("n")
    named = materialize(named.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))

    # A form is more frequent than its word, so chains end; each round doubles the steps taken.
    roots = materialize(named.filter("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            break
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
