import os

import pytest
import tiktoken

from cartflow.llm.bpe import PATTERN, _encoding, cut_places, decode, encode, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


TEXTS = [
    None, "", " ", "Hello world's end, they'll  see\n\n\n  it.", "<|endoftext|> is text", "x" * 700, " " * 300 + "a" + "\n" * 200,
    "été 東京 🙂   \x1c fin " * 30, "'''s don't '''sabc " * 40, "12 345 a1b2 " * 50 + "\t\t", "été 東京 🙂   \x1c fin " * 30,
]


@pytest.mark.parametrize("chunk, overlap", [(65_536, 1024), (40, 16), (7, 7)])
def test_ids_equal_one_go_and_decode_to_the_text(spark, ranks, chunk, overlap):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "n int, text string, ids string")
    whole = _encoding(read_ranks(ranks), PATTERN)
    assert isinstance(whole, tiktoken.Encoding)
    got = decode(encode(df, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert len(got) == len(TEXTS)
    for r in got:
        assert r.ids == whole.encode_ordinary(TEXTS[r.n] or "")
        assert r.decoded == (TEXTS[r.n] or "").encode()
    assert encode(df.limit(0), ranks).count() == 0


def test_chunks_resynchronise_and_one_long_word_is_not_cut(spark):
    df = spark.createDataFrame([("a", "word and " * 30), ("b", "x" * 300)], "sha string, text string")
    got = {r.sha: r.cuts for r in cut_places(df, PATTERN, 50, 12).collect()}
    assert list(got) == ["a"] and len(got["a"]) == 5 and all(0 <= c - 50 * (k + 1) < 12 for k, c in enumerate(got["a"]))
