"""All pages and archives in this module are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random
from email.parser import BytesHeaderParser
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.texts import generate_text
from tests.support import assert_matches_sql, at, sort_rows, records, to_sorted_tuples
from wardflow.llm import queries
from wardflow.llm.warc import read_warc, resolve_revisits, write_warc
from wardflow.llm.warc_members import GZIP_MAGIC, ArchiveReader
from wardflow.operators import joins


@pytest.fixture(scope="module")
def pages(table):
    schema = "page_id long, url string, html string"
    return lambda rows: table(
        schema, (dict(page_id=i, url=u, html=h) for i, u, h in rows)
    )


def member(block: bytes, level: int = 6, length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: {length or len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_ranges(data: bytes, split_bytes: int) -> list:
    reader = ArchiveReader(pa.BufferReader(data))
    starts = range(0, len(data), split_bytes)
    return [
        record
        for start in starts
        for record in reader.members(start, start + split_bytes)
    ]


def read_sequentially(path: Path):
    """Yield each record's header fields and content block using only the standard library."""
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while version := stream.readline():
        fields = BytesHeaderParser().parsebytes(
            b"".join(iter(stream.readline, b"\r\n"))
        )
        block = stream.read(int(fields["Content-Length"]))
        assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
        yield fields, block


def test_record_belongs_to_split_containing_its_start_offset():
    members = [
        member(b""),
        member(GZIP_MAGIC * 9, level=0),
        member(b"WARC/1.1\r\n\r\n"),
    ]
    data = b"".join(members)
    starts = [0, *accumulate(map(len, members[:-1]))]
    for boundary in range(1, len(data)):
        reader = ArchiveReader(pa.BufferReader(data))
        assert [m.start for m in reader.members(0, boundary)] == [
            s for s in starts if s < boundary
        ]
        assert [m.start for m in reader.members(boundary, len(data))] == [
            s for s in starts if s >= boundary
        ]


@pytest.mark.parametrize("split_bytes", [997, 30_000, 10**9])
def test_archive_nested_in_payload_is_not_parsed_as_records(split_bytes):
    rng = random.Random(1)
    nested = [member(rng.randbytes(rng.choice([10, 3_000]))) for _ in range(120)]
    blocks = [
        b"first",
        b"".join(nested),
        nested[0],
        rng.randbytes(200_000),
        b"".join(nested[:3]),
    ]
    data = b"".join(member(block, level=0) for block in blocks)
    assert nested[1] in data
    assert [record.block for record in read_in_ranges(data, split_bytes)] == blocks


@pytest.mark.parametrize("split_bytes", [1_111, 50_000, 10**9])
def test_corrupt_members_are_reported_once_without_losing_valid_records(split_bytes):
    rng = random.Random(2)
    blocks = [rng.randbytes(2_000) for _ in range(200)]
    members = list(map(member, blocks))
    members[0] = b"not gzip"
    members[50] = members[50][:900] + b"?" + members[50][901:]
    members[53] = member(blocks[53], length=7)
    members[120] = gzip.compress(b"valid gzip, but no record")
    members[199] = members[199][:-3]
    actual = read_in_ranges(b"".join(members), split_bytes)
    corrupt_indices = (0, 50, 53, 120, 199)
    assert [m.block for m in actual] == [
        None if i in corrupt_indices else b for i, b in enumerate(blocks)
    ]
    assert [m.end - m.start for m in actual] == list(map(len, members))


def test_written_files_conform_to_warc_spec(root, pages):
    html = "<p>é</p>" * 200
    rows = [(1, "http://a.example/x y\r\nZ: 1", html), (2, "http://b.example/", html)]
    assert write_warc(pages(rows).coalesce(1), root / "out", date=at(5)) == 2
    (path,) = Path(root.path, "out").glob("*.warc.gz")
    (info, _), (revisit, http_headers), (response, block) = read_sequentially(path)
    record_types = [record["WARC-Type"] for record in (info, revisit, response)]
    assert record_types == ["warcinfo", "revisit", "response"]
    assert block == http_headers + html.encode() and http_headers.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    digest = "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"] == digest
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Target-URI"] == "http://a.example/x%20y%0D%0AZ:%201"
    assert response["WARC-Date"] == "2026-03-02T00:00:05Z"
    assert set(to_sorted_tuples(read_warc(root / "out" / path.name), "date")) == {
        (at(5),)
    }
    with pytest.raises(FileExistsError):
        write_warc(pages(rows), root / "out")


@pytest.mark.parametrize("broadcast_bytes", [8 << 20, 0])
def test_round_trip_preserves_edge_case_pages_and_skewed_payloads(
    root, pages, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    hot_payload = "é" * 500
    edge_cases = [None, "", "\r\n\r\nWARC/1.1\r\n\x00😀", generate_text(1, 400_000)]
    texts = [*edge_cases, *edge_cases[:3], "x" * 999, "x" * 999, *[hot_payload] * 300]
    texts += [generate_text(i, 300) for i in range(300)]
    rows = [(i, f"http://a.example/{i}", text) for i, text in enumerate(texts)]
    rows += [(None, None, hot_payload), rows[20], rows[308]]
    conflicting_columns = {
        name: F.lit("mine") for name in ("id", "payload", "content", "original", "a.b")
    }
    output_dir = root / "a b%20"
    assert write_warc(
        pages(rows).withColumns(conflicting_columns).repartition(3), output_dir
    ) == len(rows)

    resolved_df = resolve_revisits(
        (root / "read").write(read_warc(output_dir, 20_000)), "payload"
    )
    expected = [
        (
            i,
            url or "about:blank",
            (text or "").encode(),
            308 if text == hot_payload and i != 308 else None,
        )
        for i, url, text in rows
    ]
    assert to_sorted_tuples(
        resolved_df, "page_id", "url", "payload", "original_page_id"
    ) == sort_rows(expected)


def test_reads_third_party_and_corrupt_files(root, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a.warc.gz").write_bytes(
        member(b"plain\r\n\r\nblock") + b"junk"
    )
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("no archive")
    assert to_sorted_tuples(
        read_warc(root), "record_type", "payload", "url", "page_id"
    ) == [
        ("damaged", None, None, None),
        ("resource", b"plain\r\n\r\nblock", None, None),
    ]


def test_empty_input_produces_no_records(spark, root, pages):
    (root / "pages.parquet").write(pages([]))
    assert records(queries.warc_round_trip(spark, root.path)) == []


def test_round_trip_query_matches_reference_sql(spark, data_root, tmp_path):
    sample = pq.read_table(data_root / "sf0.01" / "pages.parquet")
    ids = [*range(-20, 0), *range(900, 920)]
    duplicates = [row | {"page_id": i} for i, row in zip(ids, sample.to_pylist())]
    duplicates += [
        {"page_id": 5_000 + i, "html": html}
        for i, html in enumerate([None, "", "a", "a"])
    ]
    combined = pa.concat_tables(
        [sample, pa.Table.from_pylist(duplicates, sample.schema)]
    )
    pq.write_table(combined, tmp_path / "pages.parquet")
    actual = queries.warc_round_trip(spark, str(tmp_path)).toArrow()
    assert actual["record_type"].to_pylist().count("revisit") > 20
    assert_matches_sql(actual, queries.ARCHIVED_PAGES_SQL, tmp_path)
