"""WARC write, normalise and read round trips. All pages and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import zlib

import pytest

from tableferry.llm import warc
from tableferry.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tests.comparing import assert_matches_sql
from tests.llm.corpora import documents, generate_text
from tests.workbench import collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"


def record(block: bytes, *fields: str, line_end: str = "\r\n") -> bytes:
    header = line_end.join(
        ["WARC/1.0", *fields, f"content-length: {len(block)}", "", ""]
    )
    return header.encode() + block + 2 * line_end.encode()


RECORDS = [
    record(b"software: none\r\n", "WARC-Type: warcinfo"),
    record(
        b"",
        "WARC-Type: metadata",
        "WARC-Target-URI:",
        "\thttp://a.example/",
        line_end="\n",
    ),
    record(record(b"\xff\x00 nested") * 3, "WARC-Type: resource"),
    record(
        b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 20_000_000, "Content-Type: application/http"
    ),
]


def test_normalise_writes_each_record_unchanged_to_its_own_gzip_member(spark, tmp_path):
    source_dir = tmp_path / "whole 100%"
    output_dir = tmp_path / "seekable é"
    source_dir.mkdir()
    warc_bytes = b"".join(RECORDS)
    (source_dir / "one.warc.gz").write_bytes(gzip.compress(warc_bytes, 1))
    (source_dir / "two.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:70]) + gzip.compress(warc_bytes[70:], 1)
    )
    results_df = warc.normalise_archives(spark, source_dir, output_dir)
    assert collect_sorted_rows(results_df) == [
        ("one.warc.gz", 4, None),
        ("two.warc.gz", 4, None),
    ]

    index_df = warc.read_index(spark, output_dir)
    archives = {path.name: path.read_bytes() for path in output_dir.glob("*.gz")}
    members = (
        archives[name][offset : offset + length]
        for name, offset, length in collect_sorted_rows(index_df, *index_df.columns[:3])
    )
    assert [zlib.decompress(member, wbits=31) for member in members] == RECORDS * 2
    assert all(gzip.decompress(content) == warc_bytes for content in archives.values())

    selected_df = index_df.filter(
        "archive = 'two.warc.gz' AND record_type IN ('resource', 'metadata')"
    )
    assert collect_sorted_rows(
        warc.read_records(selected_df, output_dir), "url", "payload"
    ) == [
        (None, record(b"\xff\x00 nested") * 3),
        ("http://a.example/", b""),
    ]


def test_corrupt_archive_is_reported_and_writes_no_output(spark, tmp_path):
    valid_archive = gzip.compress(RECORDS[0] + RECORDS[2])
    archives = {
        "bad_checksum": valid_archive[:-8] + b"\x00" * 8,
        "cut_record": gzip.compress(RECORDS[2][:-30]),
        "cut_stream": valid_archive[:-12],
        "no_gzip": RECORDS[0],
        "no_length": gzip.compress(b"WARC/1.0\r\n\r\n"),
        "no_warc": gzip.compress(b"<html>"),
        "sound": valid_archive,
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    results_df = warc.normalise_archives(spark, tmp_path, tmp_path / "out")
    assert results_df.count() == len(archives)
    assert collect_sorted_rows(results_df.filter("error IS NULL")) == [
        ("sound.gz", 2, None)
    ]
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "sound.gz",
        "sound.gz.idx",
    }


def test_large_duplicate_payloads_become_revisit_records_for_max_id(
    spark, either_join, tmp_path
):
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    long_html = generate_text(1, 300_000)
    refers_to_by_page = {
        (None, large_html): None,
        (-1, large_html): 9,
        (2, None): None,
        (3, ""): None,
        (4, small_html): None,
        (5, small_html): None,
        (6, "\r\n\r\nWARC/1.1\r\n"): None,
        (9, large_html): None,
        **{
            (page_id, long_html if page_id > 40 else long_html[:1000]): None
            for page_id in (40, 41)
        },
        **{(page_id, long_html[:1000]): 40 for page_id in range(10, 40)},
    }
    rows = [*refers_to_by_page, (9, large_html)]
    pages_df = documents(
        spark, ((page_id, None, html) for page_id, html in rows), SCHEMA
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        refers_to = refers_to_by_page[page_id, html]
        record_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        )

    actual_rows = collect_sorted_rows(archived_pages(spark, str(tmp_path)))
    assert sorted(actual_rows, key=repr) == sorted(
        (build_expected_row(*row) for row in rows), key=repr
    )


def test_archives_roll_over_and_escape_urls_to_prevent_header_injection(
    spark, tmp_path
):
    url = "http://a.example/ x\r\nContent-Length: 0"
    pages_df = documents(
        spark, ((page_id, url, "page") for page_id in range(3)), SCHEMA
    ).coalesce(1)
    archives_df = warc.write_archives(pages_df, tmp_path / "whole", archive_bytes=1)
    assert collect_sorted_rows(archives_df, "n_records") == [(1,)] * 3
    warc.normalise_archives(spark, tmp_path / "whole", tmp_path / "out")
    records_df = warc.read_records(
        warc.read_index(spark, tmp_path / "out"), tmp_path / "out"
    )
    escaped_url = "http://a.example/%20x%0D%0AContent-Length:%200"
    assert (
        collect_sorted_rows(records_df, "url", "payload")
        == [(escaped_url, b"page")] * 3
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, tmp_path / "whole")


def test_empty_input_produces_no_records(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).isEmpty()


def test_archived_pages_matches_reference_sql(spark, sample_tables):
    assert_matches_sql(
        archived_pages(spark, sample_tables), ARCHIVED_PAGES_SQL, sample_tables
    )
