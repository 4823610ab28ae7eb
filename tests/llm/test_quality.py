import random

from cartflow.llm.quality import HASHED, fit, score, term_counts, term_rows


def made_up(seed, good):
    """Invented prose, or the same words wrapped in symbols."""
    r = random.Random(seed)
    words = ["".join(r.choice(["th", "er", "on", "an", "re", "ti"]) for _ in range(r.randint(1, 4))) for _ in range(r.randint(20, 200))]
    return " ".join(words) if good else " ".join(w + r.choice(["###", "$$$", "***"]) for w in words)


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, made_up(i, i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = fit(df.drop("quality"), df.filter("doc_id < 200"), voters=100, directions=16)
    assert model.vectors.shape == (100, 16)
    tested = score(df.filter("doc_id >= 200").withColumnRenamed("quality", "score").withColumn("truth", df.doc_id % 4 > 0), model).collect()
    assert sum((r.score >= 0.5) == r.truth for r in tested) >= 0.97 * len(tested) == 194
    assert all(0 <= r.score <= 1 for r in tested)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 1), (2, "", 0), (3, "ab", None), (4, "a" * 10_000, 1), (4, "a" * 10_000, 1)], "doc_id int, text string, quality int")
    got = score(df, fit(df, df)).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got) and got[0].score == got[1].score == 0.75
    none = fit(df.limit(0), df.limit(0))
    assert [r.score for r in score(df, none).collect()] == [0.5] * 5 and score(df.limit(0), none).count() == 0


def test_terms_of_blocks_add_up():
    text = "añb c".encode() * 50
    assert term_counts(text, block=7).tolist() == term_counts(text).tolist() and term_counts(text).sum() == len(text) - 2
    assert term_counts(b"ab").tolist() == [0] * HASHED
    assert term_rows([b"a a b", None, b"b c c c"])[:, HASHED].tolist() == [1, 0, 2]
