import glob
import os
import zlib

import pytest

from cartflow.llm import warc

#: Made-up pages: payloads that hold record breaks, look like headers, repeat or are missing.
PAGES = [
    (1, "http://a.example/x y\n", "one\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"), (2, None, None), (3, "http://b.example/é", "same"),
    (4, "u", "same"), (5, "u", ""), (6, "u", "\r\n\r\n"), (7, "u", "x" * 70_000 + "é"), (None, "u", "same"), (4, "u", "same"),
]


@pytest.fixture()
def archives(spark, scratch):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "'x' as original", "1 as id").coalesce(2)
    warc.write_archives(df, f"{scratch}/streams")
    warc.normalise_archives(spark, f"{scratch}/streams", f"{scratch}/normal")
    return scratch


def test_round_trip(spark, archives):
    got = sorted(((r.page_id, r.record_type, r.refers_to, bytes(r.payload).decode()) for r in warc.read_archives(spark, f"{archives}/normal").collect()), key=str)
    want = [(i, "response", None, html or "") for i, _, html in PAGES if i not in (2, 3, None)]
    assert got == sorted([*want, (2, "revisit", 5, ""), (3, "revisit", 4, ""), (None, "revisit", 4, "")], key=str)


def test_input_is_one_stream_and_each_record_can_be_read_alone(spark, archives):
    for path in glob.glob(f"{archives}/streams/*.gz"):
        with open(path, "rb") as f:
            stream = zlib.decompressobj(31)
            stream.decompress(f.read())
            assert stream.eof and not stream.unused_data
    entries = warc.read_index(spark, f"{archives}/normal").collect()
    assert len(entries) == len(PAGES)
    for e in entries:
        (path,) = glob.glob(os.path.join(archives, "normal", "part=members", f"archive={e.archive}", "part-*"))
        with open(path, "rb") as f:
            f.seek(e.offset)
            record = zlib.decompress(f.read(e.length), 31)
        assert record.startswith(b"WARC/1.1\r\n") and e.record_id.encode() in record and record.endswith(b"\r\n\r\n")
    assert "http://a.example/x%20y%0A" in {e.url for e in entries}


def test_member_whose_size_ends_in_another_byte():
    record = b"x" * (1 << 24)
    data = warc._member(record)
    assert data.endswith(b"\0") and list(warc.inflate_members(data * 2)) == [record + b"\r\n\r\n"] * 2
    with pytest.raises(ValueError):
        list(warc.inflate_members(data[:-30]))


def test_payloads_that_end_in_line_breaks(spark, scratch):
    """Each page keeps its own bytes and leaves the next one its header."""
    ends = ["\r\n" * n for n in (1, 3, 0, 2, 1, 1, 5)] + ["\r", "\n", "\r\n"]
    pages = [(k, "u", f"page {k}{end}") for k, end in enumerate(ends)] + [(20, "u", "\r\n"), (21, "u", "last\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{scratch}/streams")
    warc.normalise_archives(spark, f"{scratch}/streams", f"{scratch}/normal")
    assert sorted((r.page_id, "u", bytes(r.payload).decode()) for r in warc.read_archives(spark, f"{scratch}/normal").collect()) == pages
    assert {e.type for e in warc.read_index(spark, f"{scratch}/normal").collect()} == {"response"}


def test_no_pages(spark, scratch):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(df, f"{scratch}/streams")
    warc.normalise_archives(spark, f"{scratch}/streams", f"{scratch}/normal")
    assert warc.read_archives(spark, f"{scratch}/normal").count() == 0
