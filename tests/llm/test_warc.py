"""Test WARC archive round trips. All pages, including decoy and corrupt records, are synthetic."""

import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import table, add_extra_columns
from tests.support import assert_matches_sql, get_shared_data_dir
from wearline.llm import queries
from wearline.llm.warc_content import MAX_INFLATED_BYTES
from wearline.llm.warc_format import serialize
from wearline.llm.warc_reader import UNREADABLE, describe_payloads, read_archives
from wearline.llm.warc_writer import write_archives

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes, gzip_level: int | None) -> bytes:
    return serialize({"WARC-Type": "resource"}, block, gzip_level)


def read(spark, path, range_bytes: int) -> list[tuple]:
    records = read_archives(spark, str(path), range_bytes).collect()
    return [
        (row.record_type, row.payload)
        for row in sorted(records, key=lambda row: (row.path, row.offset))
    ]


# Level 0 stores payloads uncompressed, so embedded gzip members appear verbatim in the file.
@pytest.mark.parametrize(
    ("gzip_level", "range_bytes"), [(None, 97), (None, 10**6), (0, 211)]
)
def test_embedded_records_are_read_as_payload(spark, tmp_path, gzip_level, range_bytes):
    decoy = make_warc_record(b"decoy", gzip_level)
    # This decoy ends at the same offset as its enclosing record, so it is followed by a real record.
    end_aligned_decoy = make_warc_record(b"decoy", None)[:-4]
    bad_length_header = b"WARC/1.0\r\nContent-Length: 999999999999\r\n\r\n"
    blocks = [
        b"first",
        b"\r\n\r\n" + decoy * 9,
        b"",
        end_aligned_decoy,
        bad_length_header + b"\x1f\x8b\x08",
        b"x" * 700 + decoy,
        b"last",
    ]
    (tmp_path / "a b%20.warc").write_bytes(
        b"".join(make_warc_record(block, gzip_level) for block in blocks)
    )

    assert read(spark, tmp_path, range_bytes) == [
        ("resource", block) for block in blocks
    ]


def test_reports_offset_of_first_unreadable_record(spark, tmp_path):
    plain = make_warc_record(b"whole" * 30, None)
    compressed = make_warc_record(b"whole", 6)
    truncated = [plain + plain[:-9], compressed + compressed[:-3]]
    multi_record_member = gzip.compress(plain * 2)
    files = [
        *truncated,
        b"junk" + plain,
        plain + b"?" + plain,
        multi_record_member,
        b"",
    ]
    for i, content in enumerate(files):
        (tmp_path / f"{i}.warc").write_bytes(content)

    records = read_archives(spark, str(tmp_path), 150).collect()

    assert sorted(
        (int(row.path[-6]), row.offset, row.record_type) for row in records
    ) == [
        *[
            (0, 0, "resource"),
            (0, len(plain), UNREADABLE),
            (1, 0, "resource"),
            (1, len(compressed), UNREADABLE),
        ],
        *[
            (2, 0, UNREADABLE),
            (3, 0, "resource"),
            (3, len(plain), UNREADABLE),
            (4, 0, UNREADABLE),
        ],
    ]


def test_parses_headers_from_third_party_writers(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type:\r\n\tresponse\r\nCONTENT-TYPE:application/http\r\nPage-ID: x\r\n"
    (tmp_path / "other.warc").write_bytes(
        header + b"content-length:  21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n"
    )
    [row] = read_archives(spark, str(tmp_path / "other.warc")).collect()
    assert (row.record_type, row.page_id, row.url, row.payload) == (
        "response",
        None,
        None,
        b"hi",
    )


def test_decodes_chunked_transfer_encoding(spark, tmp_path):
    payloads = {
        b"3;a=b\r\n<p>\r\nA\r\n0\r\n\r\n56789\r\n0\r\nTrailer: x\r\n\r\n": b"<p>0\r\n\r\n56789",
        b"0\r\n\r\n": b"",
        b"2\r\nab\r\nff\r\ncut off": b"abcut off",
        b"2\r\nab\r\nf": b"ab",
    }
    payloads |= {
        unchunked: unchunked
        for unchunked in (b"", b"<p>already joined", b"2\r\nlines of text")
    }
    fields = {"WARC-Type": "response", "Content-Type": "application/http"}
    header = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    (tmp_path / "chunks.warc").write_bytes(
        b"".join(serialize(fields, header + body, None) for body in payloads)
    )

    assert read(spark, tmp_path, 10**6) == [
        ("response", payload) for payload in payloads.values()
    ]


def test_decompresses_bodies_on_request_or_preserves_content_encoding(spark, tmp_path):
    page = b"<p>text" * 20
    compressed = gzip.compress(page)
    gzip_bomb = gzip.compress(bytes(MAX_INFLATED_BYTES + 1), 1)
    decodable = [
        ("gzip", compressed),
        ("deflate", zlib.compress(page)),
        ("deflate", zlib.compress(page, wbits=-15)),
    ]
    undecodable = [
        ("br", b"unknown"),
        ("gzip", compressed[:-9]),
        ("gzip", compressed * 2),
        ("gzip", page),
        ("gzip", gzip_bomb),
    ]
    fields = {"WARC-Type": "response", "Content-Type": "application/http"}
    header = "HTTP/2 404\r\nX-Content-Type: no\r\ncontent-type: text/html\r\nContent-Encoding: {}\r\n\r\n"
    blocks = [
        header.format(encoding.upper()).encode() + body
        for encoding, body in [("identity", page), *decodable, *undecodable]
    ]
    (tmp_path / "coded.warc").write_bytes(
        b"".join(serialize(fields, block, None) for block in blocks)
    )

    for inflate, expected in [
        (False, decodable),
        (True, [(None, page)] * len(decodable)),
    ]:
        rows = sorted(
            read_archives(spark, str(tmp_path), inflate=inflate).collect(),
            key=lambda row: row.offset,
        )
        assert [(row.content_encoding, row.payload) for row in rows] == [
            (None, page),
            *expected,
            *undecodable,
        ]
        assert {(row.http_status, row.content_type) for row in rows} == {
            (404, "text/html")
        }


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, as_if_large, gzip_level
):
    hot_html = "é" * 50
    small_html = "s" * 99
    tied_html = "t" * 100
    null_id_html = "n" * 100
    nested_html = (
        "\r\n\r\n" + make_warc_record(b"decoy", None).decode() * 3 + "x" * 2_000_000
    )
    responses = [
        (1, hot_html),
        (500, small_html),
        (501, small_html),
        *[(600, tied_html), (None, null_id_html)] * 2,
        (700, None),
        (-7, nested_html),
    ]
    revisits = [(page_id, hot_html, 1) for page_id in [None, *range(2, 400)]] + [
        (601, tied_html, 600)
    ]
    expected = [(*page, None) for page in responses] + revisits
    rows = [
        (page_id, "http://a.test/\r\nWARC-Type: é" if html else None, html)
        for page_id, html, _ in expected
    ]
    pages_df = add_extra_columns(table(spark, rows, PAGES_SCHEMA), "digest", "payload")
    output_dir = str(tmp_path / "out")

    assert write_archives(pages_df, output_dir, gzip_level=gzip_level) == len(rows)

    records_df = read_archives(spark, output_dir, 1_500_000)
    stored_payloads = (
        records_df.filter("length(payload) > 0").select("page_id", "payload").collect()
    )
    assert Counter(stored_payloads) == Counter(
        (page_id, html.encode()) for page_id, html in responses if html
    )
    metadata = describe_payloads(records_df).collect()
    assert Counter(
        (row.page_id, row.payload_bytes, row.payload_digest, row.refers_to)
        for row in metadata
    ) == Counter(
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
            refers_to,
        )
        for page_id, html, refers_to in expected
    )
    assert all(
        row.record_type == ("response" if row.refers_to is None else "revisit")
        for row in metadata
    )
    assert {row.url for row in metadata} == {
        "about:blank",
        "http://a.test/%0D%0AWARC-Type:%20é",
    }


def test_empty_input_writes_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    assert write_archives(table(spark, [], PAGES_SCHEMA), output_dir) == 0
    assert describe_payloads(read_archives(spark, output_dir)).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), output_dir)


def test_archived_pages_query_matches_sql_and_writes_standard_gzip(spark, tmp_path):
    data_dir = get_shared_data_dir("sf0.01")
    assert_matches_sql(
        queries.archived_pages(spark, data_dir, str(tmp_path)),
        data_dir,
        queries.ARCHIVED_PAGES_SQL,
    )
    [archive] = tmp_path.glob("archives/*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
