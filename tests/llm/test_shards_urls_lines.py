import math
import re
import zlib
from collections import Counter, defaultdict

from cartflow.llm.lines import common_lines, judge_lines, line_code
from cartflow.llm.shards import contiguous_shards
from cartflow.llm.urls import ALPHABET, Rule, judge_urls


def test_shards_are_stretches_of_equal_size(spark):
    rows = [(i % 3, i, (i * 37) % 11) for i in range(500)] + [(None, 500, None), (1, 501, -5)]
    df = spark.createDataFrame(rows, "key int, id int, size int").selectExpr("*", "'x' as shard", "2 as row").repartition(7)
    got = sorted(contiguous_shards(df, "size", ["key", "id"], 6).collect(), key=lambda r: (r.key is not None, r.key or 0, r.id))
    assert len(got) == 502 and [r.shard for r in got] == sorted(r.shard for r in got)
    total = sum(max(s or 0, 0) for _, _, s in rows)
    for k in range(6):
        own = [r for r in got if r.shard == k]
        assert abs(sum(max(r.size or 0, 0) for r in own) - total / 6) <= 11 and [r.slot for r in own] == list(range(len(own)))
    assert contiguous_shards(df.limit(0), "size", ["id"], 3).count() == 0
    assert {r.shard for r in contiguous_shards(df.withColumn("size", df.id * 0), "size", ["id"], 3).collect()} == {0}


def test_models_judge_urls_without_a_rule(spark):
    """Invented hosts: rules know some pages of each kind, the models must place the rest."""
    rows = [(i, f"http://{'news' if i % 2 else 'casino-bets'}{i % 7}.example/{'known' if i < 300 else 'other'}/{i}") for i in range(400)]
    rows += [(900, None), (901, ""), (902, "no scheme"), (903, "HTTP://NEWS1.Example?x/known/"), (903, "HTTP://NEWS1.Example?x/known/")]
    rules = [Rule("allow", f"news{k}.example", "/known/") for k in range(7)] + [Rule("block", f"casino-bets{k}.example", "/known/") for k in range(7)]
    df = spark.createDataFrame(rows, "page_id int, url string").selectExpr("*", "'x' as host", "1 as known")
    got = {r.page_id: r for r in judge_urls(df, rules).collect()}
    assert len(got) == 404 and all(got[i].verdict == ("allow" if i % 2 else "block") for i in range(400))
    assert got[300].rule is None and got[1].rule == "news1.example/known/"
    assert (got[903].host, got[903].path, got[903].rule) == ("news1.example", "", None) and got[900].host == got[902].path == ""
    assert {r.verdict for r in judge_urls(df, []).collect()} == {"allow"} and judge_urls(df.limit(0), rules).count() == 0


def test_lines_are_cleaned_before_the_verdict(spark):
    """Made-up pages with menus, furniture and symbol junk."""
    prose = "\n".join(" ".join(f"{word}{k}" for word in ("The", "boat", "left", "an", "hour", "before", "noon")) + "." for k in "abcdefgh")
    menu = " | ".join(["Home", "News", "Sport", "Weather", "Contact", "About"] * 5)
    junk = " ".join(f"w{k}###" for k in range(60))
    rows = [(1, prose), (2, f"{menu[:60]}\n{prose}\nAll rights reserved."), (3, menu.replace("Home", "H0")), (4, junk), (5, None), (6, ""), (7, "x " * 30_000), (7, "x " * 30_000)]
    rows += [(k, f"Page {k} has a line of its own, and then the same as others.\nAll rights reserved.") for k in range(10, 20)]
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'x' as kept")
    got = {r.doc_id: r for r in judge_lines(df).collect()}
    assert all(r.kept and r.cleaned.endswith("as others.") for k, r in got.items() if k >= 10)
    assert {k: r.kept for k, r in got.items() if k < 10} == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False, 7: False}
    assert got[1].cleaned == got[2].cleaned == prose and got[7].n_repeat_words == got[7].n_words == 30_000
    assert (got[5].n_words, got[5].cleaned) == (0, "") and judge_lines(df.limit(0)).count() == 0


def test_common_lines_are_not_those_of_copies(spark):
    """Made-up pages: a footer under different texts, a text copied whole, copies with one changed line, single lines."""
    footer = " Read more in our archive. "
    copied = [f"Sentence{k} of{k} some{k} copied{k} text{k}." for k in range(12)]
    rows = [f"This is story {k}.\nIt ends after {k} days.\n{footer}" for k in range(12)] + ["\n".join(copied)] * 30
    rows += ["\n".join([*copied[:k], f"Changed {k}.", *copied[k + 1:]]) for k in range(12)] + ["One line only."] * 20 + [None, "", "\n \n"]
    df = spark.createDataFrame([(t,) for t in rows], "text string").repartition(5)
    want = spark.createDataFrame([(footer,)], "line string").select(line_code("line")).first()[0]
    assert [r.code for r in common_lines(df).collect()] == [want]
    assert common_lines(df, least_documents=13).count() == common_lines(df, least_share=0.2).count() == 0 == common_lines(df.limit(0)).count()
    got = judge_lines(df)
    assert got.filter("cleaned like '%archive%'").count() == 0 and got.filter("text like '%copied%' and kept").count() == 42


def plain_line_passes(line):
    n = len(re.findall(r"[^ \t-\r]+", line))
    ends = re.search(r"[.!?…:;\"'”’»)\]][ \t-\r]*\Z", line) or n >= 10
    bars = len(re.findall(r" [|»>·] ", line))
    return bool(ends) and len(re.findall(r"[#*$%&|<>!?]", line)) * 10 <= 3 * n + 10 and not (n > 1 and bars and bars * 5 >= n)


def test_line_verdicts_match_a_plain_restatement(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text")
    common = {r.code for r in common_lines(docs).collect()}
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    held = {i: [x for x in t.split("\n") if x.strip(" \t\n\x0b\f\r")] for i, t in texts.items()}
    lines = spark.createDataFrame([(x,) for x in {x for ls in held.values() for x in ls}], "line string")
    code = {r.line: r.code for r in lines.select("line", line_code("line").alias("code")).collect()}

    amid = defaultdict(list)
    for ls in held.values():
        codes = sorted({code[x] for x in ls})
        for c in codes:
            amid[c].append(next((o for o in codes if o != c), None))
    assert common == {c for c, found in amid.items() if len(found) >= 10 and 2 * len(set(found) - {None}) >= len(found)} != set()
    for r in judge_lines(docs).collect():
        left = [x for x in held[r.doc_id] if plain_line_passes(x) and code[x] not in common]
        assert r.cleaned == "\n".join(left)
        assert r.kept == (not r.base_failed and 2 * sum(map(len, left)) >= sum(map(len, held[r.doc_id])))


def test_url_scores_match_a_plain_restatement(spark):
    """Invented URLs; a fifth of the known ones sets the bar and teaches nothing."""
    order, smoothing = 3, 2.0
    urls = [f"http://{'reading' if i % 3 else 'wagers'}{i % 5}.example/{'k' if i < 80 else 'u'}/{i * 7}?Ä={i % 4}" for i in range(120)]
    rules = [Rule("allow", f"reading{k}.example", "/k/") for k in range(5)] + [Rule("block", f"wagers{k}.example", "/k/") for k in range(5)]
    got = {r.url: r for r in judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, "url", order, smoothing).collect()}

    def grams(url):
        text = re.sub(r"[^a-z0./\-_?=&#:%]", "~", re.sub(r"\d", "0", url.partition("://")[2].lower()))
        text = "^" * order + text + "$"
        return [text[k : k + order + 1] for k in range(len(text) - order)]

    known = {u: "good" if "reading" in u else "bad" for u in urls if "/k/" in u}
    held_back = {u for u in known if zlib.crc32(u.encode()) % 5 == 0}
    counts = {"good": Counter(), "bad": Counter()}
    for u, kind in known.items():
        if u not in held_back:
            for gram in grams(u):
                counts[kind].update(gram[k:] for k in range(order + 1))  # what ends in the character
                counts[kind].update((gram[k:-1],) for k in range(order + 1))  # what stands before it

    def chance(kind, gram):
        p = 1 / len(ALPHABET)
        for size in range(1, order + 2):
            tail = gram[-size:]
            p = (counts[kind][tail] + smoothing * p) / (counts[kind][(tail[:-1],)] + smoothing)
        return p

    score = {u: sum(math.log(chance("good", g) / chance("bad", g)) for g in grams(u)) / len(grams(u)) for u in urls}
    assert all(math.isclose(got[u].score, score[u], abs_tol=1e-9) for u in urls)
    groups = [[score[u] for u in held_back if known[u] == kind] for kind in ("good", "bad")]
    (m, s), (n, t) = ((sum(g) / len(g), math.sqrt(sum((x - sum(g) / len(g)) ** 2 for x in g) / len(g))) for g in groups)
    bar = (m * t + n * s) / (s + t)
    assert all(got[u].verdict == ("allow" if score[u] >= bar else "block") for u in urls if u not in known)
