"""Spelling groups against a comparison of all words with all others."""

import random
from collections import Counter

from cartflow.llm.spelling import cut_grams, group_spellings, near_words, word_runs


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced character separates the words."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :]


def expected(count, least_length=7, least_count=2, times=10):
    n = {w: c for w, c in count.items() if w is not None and len(w) >= least_length and c >= least_count}
    near = {w: [] for w in n}
    shelves = {}
    for w in n:
        # All words that could be near leave an equal rest when one character is taken out of each.
        for rest in {w} | {w[:i] + w[i + 1 :] for i in range(len(w))}:
            shelves.setdefault(rest, set()).add(w)
    for group in shelves.values():
        for a in group:
            near[a] += [b for b in group if one_edit(a, b)]
    near = {w: set(found) for w, found in near.items()}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda b: (-n[b], b), default=None)
        if best is not None and n[best] >= times * n[w]:
            form[w] = best
    out = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n[w], len(near[w]), n[form[w]] if w in form else None))
    return out


def occurrences(spark, count):
    rows = [(w, c) for w, c in count.items()]
    return spark.createDataFrame(rows, "word string, c int").selectExpr("word", "explode(sequence(1, c)) x").repartition(3)


def words_like(rng, letters, n):
    """Made-up words: random ones, common stems, and misspellings of all."""
    base = ["".join(rng.choices(letters, k=rng.randint(6, 14))) for _ in range(n)]
    base += ["unter" + "".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n)]
    out = Counter()
    for w in base:
        out[w] += rng.choice([1, 2, 30, 4000])
        for _ in range(rng.randint(0, 4)):
            i, c = rng.randrange(len(w)), rng.choice(letters)
            out[rng.choice([w[:i] + w[i + 1 :], w[:i] + c + w[i + 1 :], w[:i] + c + w[i:], w + c, w[::-1]])] += rng.choice([1, 2, 3, 50])
    return out


def test_all_near_words_are_found(spark):
    rng = random.Random(7)
    for letters, n in (("ab", 150), ("abcdeéß", 300)):
        count = words_like(rng, letters, n)
        got = group_spellings(occurrences(spark, count)).collect()
        assert {tuple(r) for r in got} == expected(count) and len(got) == len(expected(count))


def test_an_edit_touches_no_more_grams_than_stated():
    rng = random.Random(3)
    frequent = {"".join(rng.choices("ab", k=k)): 99 for k in (3, 3, 3, 3, 4, 4, 5) for _ in range(3)}
    for _ in range(3000):
        word = "".join(rng.choices("ab", k=rng.randint(7, 13)))
        grams, touched = cut_grams(word, min(len(word) // 2, 6), frequent)
        i, c = rng.randrange(len(word)), rng.choice("ab")
        for other in (word[:i] + word[i + 1 :], word[:i] + c + word[i + 1 :], word[:i] + c + word[i:]):
            shared = grams & (cut_grams(other, min(len(word) // 2, 6), frequent)[0])
            if len(other) >= len(word):
                assert len(shared) >= max(1, len(grams) - touched)


def test_runs_of_letters(spark):
    docs = [(1, "Straßen-Bahnen ÀPFELmus7 abcdef overlooked OVERLOOKED"), (2, None), (3, ""), (None, "x" * 9000)]
    got = word_runs(spark.createDataFrame(docs, "doc_id int, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(1, "straßen"), (1, "Àpfelmus"), (1, "overlooked"), (1, "overlooked"), (None, "x" * 9000)])


def test_odd_words(spark):
    count = Counter({"aaaaaaa": 5, "aaaaaaaa": 500, "aaaaaaab": 2, "short": 9, "lonelyword": 1, "lonelyworx": 70, None: 3})
    assert {tuple(r) for r in group_spellings(occurrences(spark, count)).collect()} == expected(count)
    empty = spark.createDataFrame([], "word string")
    assert group_spellings(empty).collect() == [] and near_words(empty).collect() == []
