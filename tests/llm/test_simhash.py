import random
import re

import numpy as np
import pytest
import xxhash

from cartflow.llm.components import component_roots
from cartflow.llm.simhash import fingerprint, near_duplicates, near_links, plan_parts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_fingerprint(text, shingle):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(codes, distance):
    """Smallest reachable index for each code, by comparing all pairs."""
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= distance and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "ÄB c d\te F g a b c", "x " * 300])
def test_fingerprint_by_definition(text):
    assert fingerprint(None if text is None else text.encode(), 3, block=7) % 2**64 == plain_fingerprint(text, 3)


def clustered_codes(seed, n):
    r = random.Random(seed)
    codes = {0}
    while len(codes) < n:
        code = r.getrandbits(64)
        for _ in range(r.choice([1, 1, 2, 12])):
            codes.add(code)
            for _ in range(r.randint(1, 3)):
                code ^= 1 << r.randrange(64)
    return sorted(codes)


@pytest.mark.parametrize("crowd", [1000, 3])
@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance, crowd):
    codes = clustered_codes(distance, 150)
    prints = spark.createDataFrame([(c - 2**64 if c >> 63 else c, i) for i, c in enumerate(codes)], "code long, node long")
    links = near_links(prints, distance, crowd)
    assert all((codes[r.a] ^ codes[r.b]).bit_count() <= distance for r in links.collect())
    root = {r.node: r.root for r in component_roots(links).collect()}
    assert [root.get(i, i) for i in range(len(codes))] == components(codes, distance)


def test_parts_obey_the_pigeonhole_sum():
    r = np.random.default_rng(3)
    bits = (r.random((4000, 64)) < 0.5).astype(float)
    bits[:, 10:15] = bits[:, :1]
    for distance in (1, 2, 4):
        for n in (10, 10**10):
            plan = plan_parts(bits.T @ bits * (n / 4000), n, distance)
            used = [b for part, _ in plan for b in part]
            assert len(used) == len(set(used)) and all(t >= 0 for _, t in plan)
            # Parts that were left out have threshold -1, so what remains sums to distance - parts + 1.
            assert sum(t for _, t in plan) == distance - len(plan) + 1
            assert any(set(range(10, 15)) <= set(part) for part, _ in plan) or not set(range(10, 15)) & set(used)


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(7, text), (3, text.upper()), (9, text + " more"), (5, None), (6, ""), (8, "quite other"), (8, "quite other"), (None, "alone")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as code", "1 as node")
    got = sorted(((r.doc_id, r.code % 2**64, r.component_id) for r in near_duplicates(df).collect()), key=str)
    codes = [plain_fingerprint(t, 3) for _, t in rows]
    near = (codes[0] ^ codes[2]).bit_count() <= 2
    roots = [3, 3, 3 if near else 9, 5, 5, 8, 8, None]
    assert got == sorted(((i, c, r) for (i, _), c, r in zip(rows, codes, roots)), key=str)
    assert near_duplicates(df.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(1, 2), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in component_roots(links).collect()}
    assert got == {2: 1} | {i: 100 for i in range(101, 161)}
