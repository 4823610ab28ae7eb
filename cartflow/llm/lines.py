"""Quality rules that clean a document line by line and then judge what is left.

Punctuation and navigation are judged by the line alone. Boilerplate is what the corpus itself repeats: lines
that many documents hold amid text of their own, counted over all documents. Everything is a Spark expression,
and only hashes and lengths of lines are moved between tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.operators.joins import materialize

SPACES = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(bare, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \t-\r]+"))


def _count(text: Column, pattern: str) -> Column:
    """Characters of ``text`` that ``pattern`` (a run of a class) matches."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def repeated_words(found: Column, window: int = 5) -> Column:
    """Words covered by a group of ``window`` words that occurs more than once in ``found``."""
    groups = F.when(F.size(found) >= window, F.transform(
        F.sequence(F.lit(0), F.size(found) - window), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(window)]),
    )).otherwise(F.array().cast("array<bigint>"))

    def covered(codes: Column) -> Column:
        order = F.sort_array(F.transform(codes, lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
        twice = _let(order, lambda s: F.filter(s, lambda x, i: (
            F.coalesce(F.get(s, i - 1)["code"] == x["code"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["code"] == x["code"], F.lit(False)))))
        places = F.sort_array(F.transform(twice, lambda x: x["at"]))
        return _let(places, lambda p: F.aggregate(
            F.transform(p, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - at, F.lit(window)))),
            F.lit(0).cast("long"), lambda total, n: total + n))

    return _let(groups, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long")).otherwise(covered(g)))


def held_lines(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def line_code(line: Column) -> Column:
    """What tells lines apart, white space at their ends aside."""
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def common_lines(
    docs: DataFrame, text_column: str = "text", least_documents: int = 10, least_share: float = 0.002, own_text: float = 0.5
) -> DataFrame:
    """Codes of boilerplate lines: those that many documents hold, most of them otherwise different.

    Many are ``least_documents`` and the share ``least_share`` of all documents, so that a line means the same in
    a corpus of any size.

    A line repeated only because its document was copied is no boilerplate. So each document that holds a line is
    known by its other lines, through the least of their codes: copies, and most near copies, agree in it. There
    must be at least ``own_text`` as many different ones as documents with the line. A document of one line only
    counts as a copy.

    Returns one column, ``code``. Rows are counted for each line and companion first, so a line that very many
    documents hold is no burden to one task.
    """
    codes = docs.select(F.array_sort(F.array_distinct(F.transform(held_lines(F.col(text_column)), line_code))).alias("codes"))
    least, second = F.get("codes", F.lit(0)), F.get("codes", F.lit(1))
    pairs = codes.select(F.explode("codes").alias("code"), least.alias("least"), second.alias("second"))
    other = F.when(F.col("code") == F.col("least"), F.col("second")).otherwise(F.col("least"))
    amid = pairs.groupBy("code", other.alias("other")).agg(F.count(F.lit(1)).alias("documents"))
    lines = amid.groupBy("code").agg(F.sum("documents").alias("documents"), F.count("other").alias("different"))
    many = max(least_documents, least_share * docs.count())
    return lines.filter((F.col("documents") >= many) & (F.col("different") >= own_text * F.col("documents"))).select("code")


def clean_line(line: Column) -> Column:
    """Whether a line passes the rules that need no other document.

    Punctuation: it ends a sentence or is at least ten words long, and has no more than three marks for ten words.
    Navigation: it is not a row of entries between bars.
    """
    n = F.regexp_count(line, F.lit("[^ \t-\r]+"))
    ends = F.rlike(line, F.lit("[.!?…:;\"'”’»)\\]][ \t-\r]*$")) | (n >= 10)
    marks = _count(line, "[#*$%&|<>!?]+") * 10 <= 3 * n + 10
    navigation = F.regexp_count(line, F.lit(" [|»>·] ")) * 5 >= n
    return ends & marks & ~((n > 1) & navigation & F.rlike(line, F.lit(" [|»>·] ")))


def judge_lines(
    docs: DataFrame,
    text_column: str = "text",
    least_words: int = 10,
    repeated_percent: int = 20,
    most_lost: float = 0.5,
    least_documents: int = 10,
) -> DataFrame:
    """``docs`` with measures of the whole text, the cleaned text and a verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in five-word groups that recur), ``base_failed`` (too few words, or too
    many repeated), ``cleaned`` (the text without failing lines) and ``kept``. A line fails by :func:`clean_line`, or
    as one of the :func:`common_lines` of ``docs``. A document is kept if it passes the base rules and lost
    no more than the share ``most_lost`` of its characters with its lines.

    A null text has no words, so it fails; its ``cleaned`` is empty. Equal rows get equal results. Input
    columns of these names are replaced. An empty table gives an empty result.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned", "kept")
    df = docs.drop(*names)
    text = F.coalesce(F.col(text_column), F.lit(""))
    measured = _let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    # Lines that pass alone are kept as codes and lengths, so that texts need not move to be judged.
    by_line = _let(held_lines(text), lambda ls: F.struct(
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        F.char_length(F.array_join(ls, "")).alias("chars"),
        F.transform(F.filter(ls, clean_line), lambda x: F.struct(line_code(x).alias("code"), F.char_length(x).alias("chars"))).alias("passing")))
    base_failed = (F.col("_words.n_words") < least_words) | (100 * F.col("_words.n_repeat_words") > repeated_percent * F.col("_words.n_words"))
    judged = df.withColumns({"_words": measured, "_lines": by_line}).select(
        *df.columns, "_words.n_words", "_words.word_chars", _count(text, "[#*$%&|<>]+").cast("long").alias("n_symbols"),
        "_lines.n_dup_lines", "_words.n_repeat_words", base_failed.alias("base_failed"),
        F.col("_lines.chars").alias("_chars"), F.col("_lines.passing").alias("_passing"), F.xxhash64(text).alias("_text"))

    # The common lines of each distinct text that holds any.
    held = docs.select(F.xxhash64(text).alias("_text"), F.explode(F.array_distinct(F.transform(held_lines(text), line_code))).alias("code"))
    common = held.join(materialize(common_lines(docs, text_column, least_documents)), "code")
    common = materialize(common.groupBy("_text").agg(F.collect_set("code").alias("_common")))
    none = F.array().cast("array<bigint>")
    judged = judged.join(common, "_text", "left").withColumn("_common", F.coalesce("_common", none))
    left = F.aggregate(F.filter("_passing", lambda x: ~F.array_contains("_common", x["code"])), F.lit(0), lambda n, x: n + x["chars"])
    cleaned = F.array_join(F.filter(held_lines(text), lambda x: clean_line(x) & ~F.array_contains("_common", line_code(x))), "\n")
    return judged.select(
        *df.columns, *names[:6], cleaned.alias("cleaned"), (~F.col("base_failed") & (left >= (1 - most_lost) * F.col("_chars"))).alias("kept"))
