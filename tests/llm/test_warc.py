import base64
import gzip
import hashlib
import io
import random

import pytest

from tests.llm.corpora import with_conflicting_columns
from wattledger.llm.warc_reader import _read_records_in_range, read_warc
from wattledger.llm.warc_writer import write_warc

PAGE_SCHEMA = "page_id long, url string, html string"


def member(payload: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def read_in_ranges(content: bytes, range_bytes: int) -> list[tuple]:
    records = (
        row
        for start in range(0, len(content), range_bytes)
        for row in _read_records_in_range(
            io.BytesIO(content), start, start + range_bytes
        )
    )
    return [(row["record_type"], row.get("payload")) for row in records]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, frame, tmp_path):
    # Synthetic pages, including one that mimics a WARC record and one that attempts header injection.
    rows = [
        (1, "http://a.test/1", "<p>twice é</p>"),
        (2, "http://a.test/2", "<p>twice é</p>"),
        (None, "http://a.test/3", "<p>twice é</p>"),
        (4, None, None),
        (5, "http://a.test/\r\nWARC-Type: forged", ""),
        *[(6, "http://a.test/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00")]
        * 2,
        (7, "", "long " * 3_500_000),
    ]
    output_dir = tmp_path / "with space"
    write_warc(with_conflicting_columns(frame(PAGE_SCHEMA, rows)), str(output_dir))
    records = read_warc(spark, str(output_dir), range_bytes=300).toArrow().to_pylist()
    by_id = {record["page_id"]: record for record in records}

    assert len(records) == len(rows)
    assert {
        n: by_id[n]["refers_to"] for n in by_id if by_id[n]["record_type"] == "revisit"
    } == {
        1: by_id[2]["record_id"],
        None: by_id[2]["record_id"],
        4: by_id[5]["record_id"],
    }
    for page_id, _, html in rows:
        payload, record = (html or "").encode(), by_id[page_id]
        assert (
            record["stated_digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        assert record["payload"] == (
            payload if record["record_type"] == "response" else b""
        )
    assert (by_id[4]["url"], by_id[5]["url"]) == (
        "about:blank",
        "http://a.test/%0D%0AWARC-Type: forged",
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: re") == len(rows)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, frame, tmp_path):
    rows = [
        (page_id, "http://a.test/", html)
        for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    write_warc(frame(PAGE_SCHEMA, rows), str(tmp_path / "out"), min_revisit_bytes=4)
    assert [
        row.page_id
        for row in read_warc(spark, str(tmp_path / "out"))
        .filter("record_type = 'revisit'")
        .collect()
    ] == [2]


@pytest.mark.parametrize("step", [1, 2, 37, 10**6])
def test_range_reads_emit_each_record_and_corrupt_region_once(step):
    # Deliberately corrupt input: junk containing a spurious gzip magic number, and a truncated gzip member.
    junk = b"junk \x1f\x8b\x08 junk" + gzip.compress(b"not a record")
    nested = member(b"inner") * 2
    content = (
        junk
        + member(b"one")
        + member(nested, level=0)
        + junk
        + member(b"two")
        + member(b"lost")[:-9]
    )
    corrupt = ("damaged", None)
    valid = [("resource", payload) for payload in (b"one", nested, b"two")]
    assert read_in_ranges(content, step) == [
        corrupt,
        *valid[:2],
        corrupt,
        valid[2],
        corrupt,
    ]


def test_nested_archive_in_payload_is_not_parsed_as_records():
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(500)) for _ in range(400))
    payloads = [b"first", nested_archive, *(rng.randbytes(3000) for _ in range(60))]
    assert read_in_ranges(b"".join(map(member, payloads)), 20_011) == [
        ("resource", payload) for payload in payloads
    ]


def test_empty_input(spark, frame, tmp_path):
    write_warc(frame(PAGE_SCHEMA), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).collect() == []


def test_range_reads_match_sequential_read(spark, frame, tmp_path):
    def read_sequentially(stream):
        while stream.readline().startswith(b"WARC/"):
            headers = dict(
                line.decode().rstrip("\r\n").split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            block = stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"
            yield headers["WARC-Record-ID"], headers["WARC-Type"], block.partition(
                b"\r\n\r\n"
            )[2]

    rng = random.Random(0)
    pages = [
        (n, f"http://a.test/{n}", rng.randbytes(rng.choice([0, 1, 40, 3000])).hex())
        for n in range(200)
    ]
    write_warc(frame(PAGE_SCHEMA, pages), str(tmp_path / "out"))
    expected = [
        record
        for file in (tmp_path / "out").rglob("*.gz")
        for record in read_sequentially(gzip.open(file))
    ]
    actual = read_warc(spark, str(tmp_path / "out"), range_bytes=1000).collect()
    assert sorted(
        (row.record_id, row.record_type, row.payload or b"") for row in actual
    ) == sorted(expected)
    assert len(expected) == len(pages)
