import random
from collections import Counter

import numpy as np

from cartflow.llm.benchmarks import align, candidate_passages, find_test_items, remove_test_items
from cartflow.llm.words import words_of

ITEM = "Which of these seven grey stones did the old miller carry over the frozen river before dawn"


def test_copies_edits_and_clean_documents(spark):
    edited = ITEM.replace("grey", "dark").replace("carry over", "take across").upper()
    filler = " ".join(f"w{k}" for k in range(400))
    docs = [(1, f"{filler} {ITEM}? {filler}"), (2, f"{filler} {edited} {filler}"), (3, filler), (4, "which of these is the old one"), (5, None), (6, ""),
            (1, f"{filler} {ITEM}? {filler}"), (7, ITEM + " " + ITEM)]
    items = [(10, ITEM), (11, "two words"), (12, None), (13, ""), (10, ITEM)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item", "'x' as passage")
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as doc_id")
    got = {(r.doc_id, r.item_id): (round(r.score, 2), r.at) for r in find_test_items(df, bench).collect()}
    assert set(got) == {(1, 10), (2, 10), (7, 10)} and got[1, 10][0] == 1 and 0.6 <= got[2, 10][0] < 1
    kept = remove_test_items(df, bench)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6] and kept.columns == df.columns
    assert find_test_items(df.limit(0), bench).count() == 0 and find_test_items(df, bench.limit(0)).count() == 0


def test_copies_with_every_fifth_word_replaced(spark):
    """They are found wherever the edits fall, with or without a whole copy in the corpus."""
    items = [(k, " ".join(f"{w}{k}" for w in ITEM.split())) for k in range(5)]
    edited = [(k, " ".join("other" if n % 5 == k else w for n, w in enumerate(text.split()))) for k, text in items]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for whole in ([], [(k + 10, text) for k, text in items]):
        df = spark.createDataFrame(edited + whole, "doc_id long, text string")
        assert sorted((r.doc_id, r.item_id) for r in find_test_items(df, bench).collect()) == [(k, k % 10) for k, _ in edited + whole]


def plain_score(a, b):
    """Smith-Waterman cell by cell."""
    h, best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)], 0
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (2 if a[i - 1] == b[j - 1] else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
            best = max(best, h[i][j])
    return best / max(2 * len(a), 1)


def test_alignment_equals_cell_by_cell():
    r = np.random.default_rng(1)
    pairs = [(r.integers(1, 5, r.integers(0, 12)).astype(np.uint64), r.integers(1, 5, r.integers(0, 30)).astype(np.uint64)) for _ in range(200)]
    assert align([a for a, _ in pairs], [b for _, b in pairs]).tolist() == [plain_score(a.tolist(), b.tolist()) for a, b in pairs]


def made_up_corpus(rng):
    """Invented items, one of them much copied, filler that shares common phrases, and copies with every fifth word replaced."""
    vocabulary = [f"w{k}" for k in range(4000)]

    def text(n):
        return rng.choices(vocabulary, k=n)

    items = [text(rng.randint(15, 57)) for _ in range(40)]
    for item in items:
        item[5:8] = ["one", "of", "the"]
    docs = [text(30) + ["one", "of", "the"] + text(30) for _ in range(400)]
    docs += [text(10) + items[0] + text(10) for _ in range(150)]
    planted = {}
    for i, item in enumerate(items):
        for offset in range(5):
            planted[len(docs), i] = True
            docs.append(text(20) + [f"new{k}" if k % 5 == offset else w for k, w in enumerate(item)] + text(20))
    return [(i, " ".join(t)) for i, t in enumerate(items)], [(d, " ".join(t)) for d, t in enumerate(docs)], set(planted)


def test_edited_copies_are_found_and_common_phrases_align_nothing(spark):
    items, docs, planted = made_up_corpus(random.Random(11))
    tests, texts = spark.createDataFrame(items, "item long, text string"), spark.createDataFrame(docs, "id long, text string").repartition(3)
    tried = {(r.id, r.item) for r in candidate_passages(texts, tests).select("id", "item").collect()}
    assert len(tried - planted - {(d, 0) for d in range(400, 550)}) <= 20
    found = {(r.id, r.item) for r in find_test_items(texts, tests, "id", item_column="item").collect()}
    assert {(d, 0) for d in range(400, 550)} <= found and len(found & planted) >= 0.9 * len(planted)

    # Every pair compared in full.
    codes = [words_of([t.encode()]).code for _, t in docs]
    for i, item in items[:8]:
        code = words_of([item.encode()]).code
        scores = np.concatenate([align([code] * len(codes[k : k + 50]), codes[k : k + 50]) for k in range(0, len(codes), 50)])
        assert {(d, i) for d in np.flatnonzero(scores >= 0.6).tolist()} == {f for f in found if f[1] == i}


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    item = " ".join(f"q{k}" for k in range(20))
    docs = [(1, f"so {item} it is"), (1, "clean text"), (None, item), (None, "also clean"), (None, None), (2, "")]
    left = remove_test_items(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id int, text string"))
    assert Counter(map(tuple, left.collect())) == Counter([(1, "clean text"), (None, "also clean"), (None, None), (2, "")])
