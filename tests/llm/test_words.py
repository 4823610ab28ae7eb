import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from cartflow.llm.words import gram_codes, in_blocks, words_of

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


@given(st.lists(st.one_of(st.none(), st.text(alphabet="ab \n\té\x1c ", max_size=30)), max_size=6))
def test_words_and_codes(texts):
    raw = [None if t is None else t.encode() for t in texts]
    words = words_of(raw)
    got = [words.data[a:b] for a, b in zip(words.start, words.end)]
    assert got == [w for t in raw for w in WORD.findall(t or b"")]
    assert np.diff(words.first).tolist() == [len(WORD.findall(t or b"")) for t in raw]
    by_code = dict(zip(words.code.tolist(), got))
    assert all(by_code[c] == w for c, w in zip(words.code.tolist(), got)) and len(by_code) == len(set(got))


def test_order_and_length_matter():
    a, b = words_of([b"a b c a b", b"x" * 5000 + b" " + b"x" * 5001]).code, words_of([b"b a"]).code
    assert len(set(a.tolist())) == 5
    grams = gram_codes(a[:5], 2).tolist()
    assert grams[0] == grams[3] and len(set(grams)) == 3 and gram_codes(b, 2)[0] not in grams
    assert len(gram_codes(b, 3)) == 0


def test_blocks_cover_all_texts():
    texts = [b"x" * n for n in (10, 500, 0, 90)] + [None]
    assert [i for lo, hi in in_blocks(texts, 200) for i in range(lo, hi)] == list(range(5))
