import random
import re

import numpy as np
import pytest

from cartflow.llm.fm_index import FMIndex
from cartflow.llm.repeats import remove_repeated_passages, repeated_windows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    """Kept words and number removed for each row, by comparing all windows."""
    starts = {}
    for i, text in rows:
        w = WORD.findall(text or "")
        for a in range(len(w) - window + 1):
            key = tuple(w[a : a + window])
            if i is not None:
                starts[key] = min(i, starts.get(key, i))
    out = []
    for i, text in rows:
        w = WORD.findall(text or "")
        drop = set()
        for a in range(len(w) - window + 1):
            if i is not None and starts[tuple(w[a : a + window])] < i:
                drop.update(range(a, a + window))
        out.append((i, len(w), len(drop), [x for k, x in enumerate(w) if k not in drop]))
    return sorted(out, key=str)


def made_up_rows(seed, n=60):
    """Invented texts of few distinct words, with shared passages, edited copies and exact copies."""
    r = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(12)] + ["é", " x"]
    passages = [[r.choice(vocabulary) for _ in range(r.randint(5, 30))] for _ in range(5)]
    rows = []
    for i in range(n):
        words = []
        for _ in range(r.randint(0, 4)):
            words += r.choice(passages) if r.random() < 0.5 else [r.choice(vocabulary) for _ in range(r.randint(0, 20))]
        if words and r.random() < 0.3:
            words[r.randrange(len(words))] = "edit"
        rows.append((i, r.choice([" ", "\n", " \t"]).join(words)))
    rows += [(n + k, rows[k][1]) for k in range(0, n, 7)]
    return rows


@pytest.mark.parametrize("crowd", [1000, 2])
@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_all_windows(spark, seed, crowd):
    rows = [*made_up_rows(seed), (900, None), (901, ""), (None, "a b c d e f g h i j"), (3, "w1 w2"), (902, "  w1 \n")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = remove_repeated_passages(df, window=8, gram=3, crowd=crowd, shard_words=500).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got], key=str) == expected(rows, 8)


@pytest.mark.parametrize("crowd", [1000, 2])
def test_passage_in_a_block_that_its_document_repeats(spark, crowd):
    """Every copy of the passage goes, also from a second row with the same id."""
    rows = []
    for k in range(0, 60, 3):
        passage, before, after = (" ".join(f"{part}{k}.{n}" for n in range(20)) for part in "pba")
        block = f"{before} {passage} {after}"
        rows += [(k, f"one {passage} two"), (k + 1, f"{block} {block}"), (k + 1, f"{block} end")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = remove_repeated_passages(df, window=8, gram=3, crowd=crowd).collect()
    assert sorted([(r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text)) for r in got], key=str) == expected(rows, 8)


def test_texts_without_repeats_are_unchanged_and_other_columns_stay(spark):
    passage = " ".join(f"p{k}" for k in range(12))
    rows = [(1, f"  one\n\n{passage} end ", "n", 7), (2, f"two  {passage}\nrest", None, 8), (3, " as\tit is ", "x", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, id string, n_words int")
    got = {r.doc_id: r for r in remove_repeated_passages(df, window=10, gram=3).collect()}
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]
    assert got[2].text == "two  rest" and (got[2].n_words, got[2].n_removed, got[2].id) == (14, 12, None)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(df).columns == ["doc_id", "text", "n_words", "n_removed"]
    assert remove_repeated_passages(df).count() == 0


def test_matching_statistics_equal_search_by_slices():
    r = np.random.default_rng(5)
    text = np.append(r.integers(0, 4, 300), 0)
    index = FMIndex(text, 9)
    texts = [r.integers(1, 5, n) for n in (0, 1, 40, 120)]
    length, first = index.matches(np.concatenate(texts), np.cumsum([len(t) for t in texts]))
    want, places = [], text.tolist()
    for t in map(list, texts):
        for a in range(len(t)):
            n = 0
            while n < 9 and a + n < len(t) and any(places[p : p + n + 1] == t[a : a + n + 1] for p in range(len(places))):
                n += 1
            want.append(n)
    assert length.tolist() == want
    query = np.concatenate(texts)
    for a in np.flatnonzero(length):
        p = index.suffixes[first[a]]
        assert text[p : p + length[a]].tolist() == query[a : a + length[a]].tolist()


def test_windows_in_one_shard():
    texts = [b"a b c d", b"x a b c", b"b c d", b"a b c"]
    text, at = repeated_windows(np.array([5, 7, 9, 3]), texts, 3)
    assert list(zip(text.tolist(), at.tolist())) == [(0, 0), (1, 1), (2, 0)]
