"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints within a few bits of each other are found by the generalised pigeonhole principle. The
64 bits are split into parts, each with its own threshold, so that two fingerprints within the
distance must agree up to the threshold in at least one part. Correlated bits share a part, which
keeps the other parts selective, and the thresholds are those with the least estimated work.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.components import component_roots
from cartflow.operators.joins import materialize

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int, block: int = 1 << 16) -> int:
    """The SimHash of a text: each bit is set if more than half of its shingles' hashes set it.

    Words are split at ASCII white space, ``A`` to ``Z`` lower-cased, and ``shingle`` of them joined by
    one space. A shorter text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    end = np.cumsum(size + 1) - 1
    start, end = (end - size)[: max(1, len(words) - shingle + 1)].tolist(), end[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for lo in range(0, len(start), block):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(start[lo : lo + block], end[lo : lo + block])])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(start)).tobytes(), "big", signed=True)


def _fingerprints(shingle: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes, pa.int64())], names=["id", "code"])

    return run


def _agreement(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together, summed over a partition."""
    total = np.zeros((BITS, BITS))
    for batch in batches:
        raw = np.asarray(batch.column("code"), dtype=np.int64).astype(">i8")
        bits = np.unpackbits(raw.view(np.uint8)).reshape(-1, BITS)[:, ::-1].astype(np.float32)
        total += bits.T @ bits
    cell = np.arange(BITS * BITS)
    yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel().astype(np.int64))], names=["cell", "n"])


def correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` of near equal size, each bit next to those it correlates with."""
    left, out = set(range(len(correlation))), []
    for k in range(parts, 0, -1):
        part = [max(sorted(left), key=lambda b: correlation[b, sorted(left)].sum())]
        left.discard(part[0])
        while len(part) < (len(left) + len(part)) // k:
            part.append(max(sorted(left), key=lambda b: correlation[b, part].sum()))
            left.discard(part[-1])
        out.append(sorted(part))
    return out


def _work(part: list[int], rate: np.ndarray, correlation: np.ndarray, n: float, threshold: int) -> float:
    """Estimated probes and candidates of one part: correlated bits count as fewer free ones."""
    if threshold < 0:
        return 0.0
    free = len(part) ** 2 / (correlation[np.ix_(part, part)] ** 2).sum()
    differ = min(max(float(np.mean(2 * rate[part] * (1 - rate[part]))), 1e-9), 0.5)
    same, choose = 0.0, 1.0
    for k in range(threshold + 1):
        same += max(choose, 0.0) * differ**k * (1 - differ) ** max(free - k, 0.0)
        choose *= (free - k) / (k + 1)
    return n * sum(math.comb(len(part), k) for k in range(threshold + 1)) + n * n / 2 * min(same, 1.0)


def plan_parts(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with their thresholds, for the least estimated work.

    The thresholds of ``m`` parts add up to ``distance - m + 1``; -1 leaves a part out. Dynamic
    programming over parts and the sum spent so far finds the best allocation for each ``m``.
    """
    rate = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    correlation = np.abs((together / max(n, 1) - np.outer(rate, rate)) / np.outer(spread, spread)).clip(0, 1)
    np.fill_diagonal(correlation, 1)
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for m in range(1, distance + 3):
        spent: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for part in correlated_parts(correlation, m):
            after: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for total, (work, chosen) in spent.items():
                for t in range(-1, distance + 1):
                    new = work + _work(part, rate, correlation, n, t)
                    if total + t not in after or new < after[total + t][0]:
                        after[total + t] = new, [*chosen, (part, t)]
            spent = after
        if best is None or spent[distance - m + 1][0] < best[0]:
            best = spent[distance - m + 1]
    return [(part, t) for part, t in best[1] if t >= 0]


def _mask(bits: Iterable[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _flips(bits: Iterable[int], radius: int) -> list[int]:
    return [_mask(c) for k in range(radius + 1) for c in combinations(list(bits), k)]


def near_links(prints: DataFrame, distance: int, crowd: int = 1000) -> DataFrame:
    """Links between rows of ``prints`` (distinct ``code``, ``node``) that connect all within ``distance`` bits.

    Fingerprints that agree in a part meet in a bucket and are compared in pairs. A bucket of more than
    ``crowd`` is not: its fingerprints are spread over all codes within half the distance of them, and
    those that meet at a code are tied to one of them. Any two within the distance meet at some code,
    so the components are the same without a pair for each two of them.
    """
    cells = prints.mapInArrow(_agreement, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS)
    together[[c["cell"] for c in cells]] = [c["n"] for c in cells]
    plan = plan_parts(together.reshape(BITS, BITS), prints.count(), distance)

    rows = None
    for number, (part, threshold) in enumerate(plan):
        value = F.col("code").bitwiseAND(F.lit(_mask(part)))
        flip = F.explode(F.array(*[F.lit(f) for f in _flips(part, threshold)])).alias("flip")
        found = prints.select("code", "node", F.lit(number).alias("part"), value.alias("own"), flip)
        found = found.select("code", "node", "part", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).alias("home"))
        rows = found if rows is None else rows.unionByName(found)
    sizes = rows.groupBy("part", "value").agg(F.count("*").alias("n")).filter("n > 1")
    rows = materialize(rows.join(sizes, ["part", "value"]))

    small = rows.filter(F.col("n") <= crowd)
    a, b = small.filter("home").alias("a"), small.alias("b")
    pairs = a.join(b, ["part", "value"]).filter(
        (F.col("a.code") != F.col("b.code")) & (F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code"))) <= distance))
    pairs = pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))

    near, far = distance // 2, distance - distance // 2
    flips = F.explode(F.array(*[F.struct(F.lit(f).alias("flip"), F.lit(bin(f % 2**BITS).count("1") <= near).alias("near")) for f in _flips(range(BITS), far)]))
    spread = rows.filter(F.col("n") > crowd).select("code", "node").distinct().select("code", "node", flips.alias("x"))
    spread = spread.select("node", F.col("code").bitwiseXOR(F.col("x.flip")).alias("at"), "x.near")
    centre = spread.filter("near").groupBy("at").agg(F.min("node").alias("b"))
    ties = spread.join(centre, "at").filter("node <> b").select(F.col("node").alias("a"), "b")
    return pairs.union(ties).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 3,
    distance: int = 2,
    crowd: int = 1000,
) -> DataFrame:
    """One row for each document: its id, ``code`` (the fingerprint) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the
    smallest id that links lead to, the document's own included. Equal fingerprints fold into one node
    first, so thousands of copies cost no more than one.

    - Null and empty texts have fingerprint 0 and are linked like any other.
    - Repeated rows are returned as often as they occur; a null id has component null unless another
      document of its fingerprint has an id.
    - Other columns are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    coded = materialize(texts.mapInArrow(_fingerprints(shingle), f"id {kind}, code long"))
    prints = materialize(coded.groupBy("code").agg(F.min("id").alias("node")))
    roots = component_roots(near_links(prints.filter("node is not null"), distance, crowd))
    named = prints.join(roots, "node", "left").select("code", F.coalesce("root", "node").alias("component_id"))
    return coded.join(named, "code").select(F.col("id").alias(id_column), "code", "component_id")
