"""A training mix in which every source has its share, dealt into shards of like composition.

Each source's documents are put in a random order by a hash and cut into blocks. A source gives as many
blocks as its target asks for, whole passes over all of them first. A tree then splits all these blocks
among the shards: each node deals its blocks at random to its two halves, which is a multivariate
hypergeometric draw from the sources' quotas. So no block is lost or given twice, shards get equally many
blocks, and each gets its sources about as the whole mix has them. Only sizes are summed and moved to plan
this; texts move once, when the shards are written.

Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartflow.operators.joins import materialize

CODES = 1 << 32  # the random order of a source's documents
STRETCHES = 1 << 16  # parts of that order that are summed before one is looked at closely
LONG = 1000  # a document is long if it makes up more than one such part of its source
ORDERS = 64


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Words that each source should give: columns ``source``, ``words`` and ``target``.

    Sources in code point order, null last, weigh ``weights`` in turn and share all words by weight. A
    source gives at most ``most`` times its words; what it can't give is shared by the others.
    """
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(ordered) - 1) % len(weights) + 1))
    # Those with the fewest words for their weight reach their limit first, one after another.
    scarce = everything.orderBy(F.col("words") / F.col("weight"), F.col("source").isNull(), "source")
    earlier, later = scarce.rowsBetween(Window.unboundedPreceding, -1), scarce.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("words").over(everything) - most * F.coalesce(F.sum("words").over(earlier), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(later))
    full = most * F.col("words") <= F.col("weight") * F.col("level")
    # Once a source is below its limit, so are all after it, and its level holds for them.
    common = F.min(F.when(~full, F.struct(F.col("words") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(full, most * F.col("words")).otherwise(F.col("weight") * common)
    return level.select("source", "words", target.cast("double").alias("target"))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _long_ones(sized: DataFrame) -> DataFrame:
    """Codes of the long documents taken in the partial pass, and how many words they have.

    A source has fewer than ``LONG`` of them. In random order, each is taken if it fits into the long
    documents' part of what is wanted. Where short documents can't fill the gap that is left, as in a source of a
    few documents, the best of ``ORDERS`` random orders counts.
    """
    each = sized.filter("long").groupBy("source", "code").agg(F.sum("size").cast("double").alias("size"), F.first("wanted").alias("wanted"), F.first("words").alias("words"))
    lists = each.groupBy("source").agg(
        F.collect_list(F.struct("code", "size")).alias("found"), F.sum("size").alias("all"), F.first("wanted").alias("wanted"), F.first("words").alias("words"))
    part = F.col("wanted") / F.col("words")
    lists = lists.withColumns({"share": part * F.col("all"), "fill": (1 - part) * (F.col("words") - F.col("all"))})
    start = F.struct(F.col("share").alias("rest"), F.array().cast("array<bigint>").alias("codes"))

    def take(so_far: Column, x: Column) -> Column:
        # One that is too long may still bring the sum nearer.
        gap = F.greatest(so_far["rest"] - F.col("fill"), F.lit(0.0))
        fits = (x["size"] <= so_far["rest"]) | (x["size"] < 2 * gap)
        return F.when(fits, F.struct((so_far["rest"] - x["size"]).alias("rest"), F.concat(so_far["codes"], F.array(x["code"])).alias("codes"))).otherwise(so_far)

    def attempt(k: Column) -> Column:
        order = F.array_sort(F.transform("found", lambda x: F.struct(F.xxhash64(x["code"], k), x["code"].alias("code"), x["size"].alias("size"))))
        return F.aggregate(order, start, take)

    tried = F.transform(F.sequence(F.lit(1), F.lit(ORDERS)), lambda k: attempt(k))
    off = F.transform(tried, lambda t, k: F.struct(
        F.greatest(F.abs(t["rest"]) - F.when(t["rest"] > 0, F.col("fill")).otherwise(part * (F.col("words") - F.col("all"))), F.lit(0.0)), k, t.alias("taken")))
    best = lists.withColumn("taken", F.array_min(off)["taken"])
    return best.select(F.col("source").alias("_source"), F.col("taken.codes").alias("_long"), (F.col("share") - F.col("taken.rest")).alias("_used"))


def _stretch_sums(sized: DataFrame, stretch: Column) -> DataFrame:
    """Words of each stretch of the random order, and of all before it."""
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sized.groupBy("source", stretch.alias("stretch")).agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    return sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))


def _cuts(sized: DataFrame) -> DataFrame:
    """The code at which the partial pass over a source's short documents stops.

    The order is summed in stretches, then the one in which the cut falls again document by document.
    """
    wide = CODES // STRETCHES
    first = _stretch_sums(sized, F.floor(F.col("code") / wide)).filter("before < wanted").groupBy("source").agg(
        F.max(F.struct("stretch", "before", "wanted")).alias("last"))
    first = first.select(F.col("source").alias("_source"), F.col("last.stretch").alias("_stretch"), (F.col("last.wanted") - F.col("last.before")).alias("_rest"))
    inside = sized.join(first, _same("source", "_source") & (F.floor(F.col("code") / wide) == F.col("_stretch")))
    fine = _stretch_sums(inside.withColumn("wanted", F.col("_rest")), F.col("code"))
    # The document at the cut is taken if that comes nearer to the target than leaving it.
    nearer = F.col("before") + F.col("words") / 2 <= F.col("wanted")
    return fine.groupBy(F.col("source").alias("_source")).agg(
        F.coalesce(F.max(F.when(nearer, F.col("stretch") + 1)), F.min("stretch")).alias("_cut"))


def deal_blocks(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split all blocks among ``shards``: columns ``source``, ``block`` and ``shard``.

    ``quotas`` has the number of ``blocks`` of each ``source``.
    """
    blocks = quotas.filter("blocks > 0").select("source", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    nodes = blocks.withColumns({"first": F.lit(0), "size": F.lit(shards)})
    level = 0
    while (1 << level) < shards:
        node = Window.partitionBy("first")
        chance = node.orderBy(F.xxhash64("source", "block", F.lit(seed), F.lit(level)), "source", "block")
        half = F.floor(F.col("size") / 2).cast("int")
        left = F.row_number().over(chance) <= F.round(F.count("*").over(node) * half / F.col("size"))
        nodes = nodes.withColumn("_left", left).select(
            "source", "block", F.when(F.col("_left"), F.col("first")).otherwise(F.col("first") + half).alias("first"),
            F.when(F.col("_left"), half).otherwise(F.col("size") - half).alias("size"))
        level += 1
    return nodes.select("source", "block", F.col("first").alias("shard"))


def mix_sources(
    docs: DataFrame,
    size_column: str = "size",
    source_column: str = "source",
    id_column: str = "doc_id",
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    shards: int = 64,
    blocks_per_shard: int = 64,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with what the mix takes of each: ``source_size``, ``target`` and ``copies``.

    ``copies`` lists the ``pass`` and ``shard`` of each time that the document is taken, ``most`` times at most.
    ``source_size`` and ``target`` are those of its source, in units of ``size_column``. :func:`mixed_shards`
    turns the result into the mix. About ``shards * blocks_per_shard`` blocks are planned, whatever the data.

    A source comes as near to its target as its short documents allow. A null size counts as 0; such a
    document is taken like any other. Null is a source of its own. Rows that share an id are taken alike.
    Input columns of the added names are replaced. The same input gives the same mix. An empty table
    gives an empty result.
    """
    plain = docs.drop("source_size", "target", "copies")
    code = F.shiftrightunsigned(F.xxhash64(F.col(id_column), F.lit(seed)), 32)
    size = F.coalesce(F.col(size_column), F.lit(0)).cast("long")
    slim = plain.select(F.col(source_column).alias("source"), size.alias("size"), code.alias("code"))
    sources = source_targets(slim.groupBy("source").agg(F.sum("size").alias("words")), weights, most).withColumnRenamed("source", "_source")
    passes = F.floor(F.col("target") / F.greatest("words", F.lit(1))).cast("int")
    total = F.greatest(F.sum("words").over(Window.partitionBy(F.lit(0))), F.lit(1))
    sources = materialize(sources.withColumns({
        "_passes": passes, "_wanted": F.col("target") - passes * F.col("words"),
        "_blocks": F.greatest(F.ceil(F.col("words") / total * (shards * blocks_per_shard)), F.lit(1)).cast("int")}))

    # What is left after whole passes comes from some of the documents.
    partial = slim.join(sources.filter("_wanted > 0"), _same("source", "_source")).filter("size > 0").select(
        "source", "size", "code", "words", F.col("_wanted").alias("wanted"), (F.col("size") * LONG > F.col("words")).alias("long"))
    long_ones = materialize(_long_ones(partial))
    short = partial.filter("not long").join(long_ones, _same("source", "_source"), "left")
    cuts = _cuts(short.withColumn("wanted", F.col("wanted") - F.coalesce("_used", F.lit(0))).select("source", "size", "code", "wanted"))

    some = F.when(F.col("_wanted") > 0, F.ceil(F.col("_wanted") / F.col("words") * F.col("_blocks"))).otherwise(0).cast("int")
    for more in (long_ones.drop("_used"), cuts):
        more = more.withColumnRenamed("_source", "_its")
        sources = sources.join(more, _same("_source", "_its"), "left").drop("_its")
    sources = materialize(sources.withColumn("_some", some))
    quotas = sources.select(F.col("_source").alias("source"), (F.col("_passes") * F.col("_blocks") + F.col("_some")).alias("blocks"))
    dealt = deal_blocks(quotas, shards, seed).groupBy(F.col("source").alias("_its")).agg(
        F.sort_array(F.collect_list(F.struct("block", "shard")))["shard"].alias("_shards"))
    sources = materialize(sources.join(dealt, _same("_source", "_its"), "left").drop("_its"))

    # One row for each source meets the documents; their texts stay where they are.
    names = [c for c in sources.columns if c != "_source"]
    planned = sources.select("_source", F.struct(*names).alias("_plan"))
    joined = plain.withColumns({"_size": size, "_code": code}).join(planned, F.col(source_column).eqNullSafe(F.col("_source")))
    of = {c: F.col(f"_plan.{c}") for c in names}
    is_long = F.col("_size") * LONG > of["words"]
    again = F.coalesce(F.when(is_long, F.array_contains(of["_long"], F.col("_code"))).otherwise(F.col("_code") < of["_cut"]), F.lit(False))

    def copy(number: Column, blocks: Column, codes: Column) -> Column:
        block = (number - 1) * of["_blocks"] + F.floor(F.col("_code") / codes * blocks).cast("int")
        return F.struct(number.alias("pass"), F.get(of["_shards"], block).alias("shard"))

    whole = F.transform(F.sequence(F.lit(1), of["_passes"]), lambda k: copy(k, of["_blocks"], F.lit(CODES)))
    last = copy(of["_passes"] + 1, of["_some"], F.when(is_long, F.lit(CODES)).otherwise(of["_cut"]))
    none = F.array().cast("array<struct<pass:int,shard:int>>")
    copies = F.concat(F.when(of["_passes"] > 0, whole).otherwise(none), F.when(again & (of["_some"] > 0), F.array(last)).otherwise(none))
    return joined.select(*plain.columns, of["words"].alias("source_size"), of["target"].alias("target"), copies.alias("copies"))


def mixed_shards(mix: DataFrame, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """The mix itself: a row for each copy, with its ``pass`` and ``shard``, a shard's rows together in random order."""
    rows = mix.drop("pass", "shard").withColumn("_copy", F.explode("copies")).drop("copies")
    rows = rows.withColumns({"pass": F.col("_copy.pass"), "shard": F.col("_copy.shard")}).drop("_copy")
    return rows.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.col(id_column), "pass", F.lit(seed + 1)))
