"""Verdicts on URLs: explicit rules first, then character models of accepted and rejected URLs.

Two variable-order Markov models are counted from URLs that are known to be good or bad. A URL gets the
mean, over its characters, of the log ratio of the two models' probabilities; the bar between the two
groups is set from known URLs that the models did not learn from. All steps are DataFrame expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.joins import materialize

#: Characters a model tells apart; digits count as 0 and all others as ~.
ALPHABET = string.ascii_lowercase + "0./-_?=&#:%~^$"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query, fragment or end; ASCII letters in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query, the fragment or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _spelled(url: Column, order: int) -> Column:
    """The URL after its scheme in the models' alphabet, with marks for its start and end."""
    rest = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^(?s:.*?)://", ""))
    plain = F.regexp_replace(F.regexp_replace(rest, r"\p{Nd}", "0"), r"[^a-z0./\-_?=&#:%]", "~")
    return F.concat(F.lit("^" * order), plain, F.lit("$"))


def _grams(urls: DataFrame, order: int) -> DataFrame:
    """Each character of each URL with the ``order`` characters before it."""
    spelled = urls.withColumn("spelled", _spelled(F.col("url"), order))
    at = F.explode(F.sequence(F.lit(1), F.char_length("spelled") - order)).alias("at")
    return spelled.select(*urls.columns, "spelled", at).withColumn("gram", F.substring("spelled", F.col("at"), F.lit(order + 1))).drop("spelled", "at")


def log_ratios(known: DataFrame, order: int, smoothing: float) -> DataFrame:
    """For each gram, the log ratio of its last character's probability in the two models.

    ``known`` has ``gram``, ``good`` and ``bad`` counts. A longer context counts in proportion to how
    often it was seen; for the rest, the next shorter one decides.
    """
    # All characters together are the context of size 0: two sums, not a window over the whole table.
    total = known.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    table = known
    chance = {"good": F.lit(1 / len(ALPHABET)), "bad": F.lit(1 / len(ALPHABET))}
    for size in range(1, order + 2):
        tail = F.right("gram", F.lit(size))
        seen, context = Window.partitionBy(tail), Window.partitionBy(F.substring(tail, 1, size - 1))
        for model in chance:
            ahead = F.sum(model).over(seen) + smoothing * chance[model]
            behind = F.sum(model).over(context) if size > 1 else F.lit(total[model])
            table = table.withColumn(f"{model}_{size}", ahead / (behind + smoothing))
            chance[model] = F.col(f"{model}_{size}")
    return table.select("gram", F.log(chance["good"] / chance["bad"]).alias("ratio"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_column: str = "url",
    order: int = 3,
    smoothing: float = 2.0,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the one that decided), ``verdict`` and ``score``.

    URLs that a rule allows or blocks teach the models, each distinct URL once, but for a fifth of them, chosen
    by a checksum, which set the bar. ``score`` is the mean log ratio, above 0 where accepted URLs are likelier.
    The bar lies equally many standard deviations from the mean scores of both groups held back, and at 0 if
    one of those is empty. If the models have no examples of one kind, URLs that no rule fits are allowed,
    and ``score`` is null.

    A null URL, or one without ``://``, has an empty host and path and fits no rule; the models judge it
    by its characters. Equal URLs get equal results. Input columns of the added names are replaced. An
    empty table gives an empty result.
    """
    df = pages.drop("host", "path", "rule", "verdict", "score")
    df = df.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    df = df.withColumn("_rule", apply_rules(F.col("host"), F.col("path"), rules))

    urls = materialize(df.groupBy(F.coalesce(url_column, F.lit("")).alias("url")).agg(F.first("_rule.verdict").alias("known")))
    held_back = F.crc32("url") % 5 == 0
    good, bad = (F.count(F.when((F.col("known") == v) & ~held_back, 1)) for v in ("allow", "block"))
    grams = _grams(urls, order).groupBy("gram").agg(good.alias("good"), bad.alias("bad"))
    # One row for each of at most len(ALPHABET) ** (order + 1) grams: a few dozen MB at most.
    ratios = F.broadcast(materialize(log_ratios(grams, order, smoothing)))
    scores = materialize(_grams(urls, order).join(ratios, "gram").groupBy("url", "known").agg(F.avg("ratio").alias("score")))

    known = scores.filter("known is not null").groupBy("known", held_back.alias("held_back"))
    groups = {(r["known"], r["held_back"]): r for r in known.agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()}
    score, judged = F.lit(None).cast("double"), F.lit("allow")
    if ("allow", False) in groups and ("block", False) in groups:
        bar, a, b = 0.0, groups.get(("allow", True)), groups.get(("block", True))
        if a and b:
            bar = (a["mean"] * (b["spread"] + 1e-9) + b["mean"] * (a["spread"] + 1e-9)) / (a["spread"] + b["spread"] + 2e-9)
        score, judged = F.col("score"), F.when(F.col("score") >= bar, "allow").otherwise("block")
    scores = scores.select(F.col("url").alias("_url"), score.alias("score"))
    joined = df.join(scores, F.coalesce(url_column, F.lit("")) == F.col("_url"))
    return joined.select(*[c for c in df.columns if c != "_rule"], "_rule.rule", F.coalesce("_rule.verdict", judged).alias("verdict"), "score")
