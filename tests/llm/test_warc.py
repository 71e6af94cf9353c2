"""Round-trip tests for WARC archives. The pages and corrupt files are synthetic."""

import gzip
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from flagfall.llm import queries, sql
from flagfall.llm.warc import (
    CorruptArchiveError,
    read_archives,
    resolve_pages,
    write_archives,
)
from flagfall.llm.warc_format import format_record
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.support import table, with_conflicting_columns, write_corpus


def resource(payload, compress=False):
    return format_record({"WARC-Type": "resource"}, payload, compress)


PAGES = [
    (1, "http://a.example/", "<p>same é</p>"),
    (7, "http://b.example/\r\nWARC-Type: forged", "<p>same é</p>"),
    (3, None, "<p>same é</p>"),
    (4, "", None),
    (5, "http://c.example/" + "long/" * 3000, ""),
    (6, "http://d.example/", "\r\n\r\n" + resource(b"inner").decode() * 3),
    (8, "http://e.example/", "x\0" * 500_000),
]


def test_archived_pages_query_matches_sql(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, pages=PAGES)
    assert_matches_sql(
        queries.archived_pages(spark, corpus_dir), sql.ARCHIVED_PAGES, corpus_dir
    )


def test_edge_case_pages_round_trip_through_uncompressed_archives(strained, tmp_path):
    rows = [*PAGES, PAGES[0], PAGES[1], (None, None, "<p>same é</p>")]
    pages_df = with_conflicting_columns(strained.createDataFrame(table("pages", rows)))
    output_dir = str(tmp_path / "100% odd")
    manifest_df = write_archives(
        pages_df, output_dir, min_revisit_bytes=1, compress=False
    )
    assert sum(file.records for file in manifest_df.collect()) == len(rows)

    revisits = {1: ("revisit", 7), 3: ("revisit", 7)}
    resolved_df = resolve_pages(read_archives(strained, output_dir))
    assert_rows_equal(
        resolved_df.select("page_id", "payload", "record_type", "refers_to"),
        [
            (n, (html or "").encode(), *revisits.get(n, ("response", None)))
            for n, _, html in rows
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_compressed_archive_is_standard_gzipped_warc(spark, tmp_path):
    pages_df = spark.createDataFrame(table("pages", PAGES[:1]))
    write_archives(
        pages_df, str(tmp_path / "out"), captured=datetime(2024, 1, 2, tzinfo=UTC)
    )
    (archive_path,) = (tmp_path / "out").iterdir()
    header, _, block = gzip.decompress(archive_path.read_bytes()).partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\n")
        and b"WARC-Date: 2024-01-02T00:00:00Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith("\r\n\r\n<p>same é</p>\r\n\r\n".encode())


def test_reader_ignores_records_nested_in_payloads(spark, tmp_path):
    nested_archive = resource(b"nested " * 30) * 4
    # With its terminator removed, this record shares the outer record's and ends on a real record boundary.
    unterminated_record = resource(b"ends where its host does")[:-4]
    payloads = [
        nested_archive,
        unterminated_record,
        b"",
        resource(b"zipped", True) * 9,
        b"WARC/1.1\r\n",
    ] * 4
    stored_gzip_members = [
        gzip.compress(resource(payload), compresslevel=0) for payload in payloads
    ]
    files = {
        "a.warc": list(map(resource, payloads)),
        "b.warc.gz": stored_gzip_members,
        "empty.warc": [],
    }
    expected = []
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(records))
        offsets = accumulate(map(len, records), initial=0)
        expected += zip(offsets, map(len, records), payloads)
    records = read_archives(spark, str(tmp_path), range_bytes=700)
    assert_rows_equal(records.select("offset", "length", "payload"), expected)


def test_corrupt_records_raise_or_are_reported_as_unreadable(spark, tmp_path):
    valid_record = resource(b"good", True)
    (tmp_path / "cut.warc.gz").write_bytes(valid_record + valid_record[:-5])
    (tmp_path / "junk.warc.gz").write_bytes(b"junk" + valid_record)
    with pytest.raises(CorruptArchiveError, match=f"byte {len(valid_record)} of .*cut"):
        read_archives(spark, str(tmp_path / "cut.warc.gz"))
    assert_rows_equal(
        read_archives(spark, str(tmp_path), strict=False).select(
            "record_type", "offset", "length"
        ),
        [
            ("resource", 0, len(valid_record)),
            ("unreadable", len(valid_record), len(valid_record) - 5),
            ("unreadable", 0, len(valid_record) + 4),
        ],
    )
