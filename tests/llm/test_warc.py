"""Tests for WARC round trips and for assembling captures from other crawlers' archives."""

from __future__ import annotations

import gzip

import pytest

from lexlake.llm.warc_reader import (
    assemble_captures,
    list_archives,
    read_records,
    resolve_revisits,
)
from lexlake.llm.warc_writer import write_archives
from lexlake.plans.scratch import materialize
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows, table


def record(warc_type, record_id, block=b"", *extra_headers):
    header_lines = [
        b"WARC/1.0",
        b"warc-type: " + warc_type,
        b"WARC-Record-ID: " + record_id,
        *extra_headers,
        b"Content-Length: %d" % len(block),
    ]
    return b"\r\n".join([*header_lines, b"", block, b"", b""])


def test_payloads_round_trip_and_are_deduplicated(large, root):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\né"
    long_html = generate_text(1, 200_000)
    rows = [
        (1, "http://a/b c\r\n", warc_like_html),
        (2, None, warc_like_html),
        (None, "x", warc_like_html),
        (3, "x", long_html),
        (3, "x", long_html),
    ]
    rows += [(4, "", None), (5, "x", ""), (6, "x", "ab"), (6, "y", "ab")]
    pages = with_conflicting_columns(
        table(large, "page_id bigint, url string, html string", rows)
    )
    archives = write_archives(pages, root, min_revisit_bytes=1, file_bytes=1000)
    assert collect_sorted_rows(archives, "file") == collect_sorted_rows(
        list_archives(large, root)
    )

    captures = resolve_revisits(
        materialize(assemble_captures(materialize(read_records(archives, root))))
    )
    actual_df = captures.selectExpr(
        "bigint(get(metadata[0].fields, 0).value)",
        "response.target_uri",
        "string(coalesce(original.response, response).payload)",
        "original.response.target_uri",
        "size(requests)",
    )
    assert_same_rows(
        actual_df.collect(),
        [
            (1, "http://a/b%20c%0D%0A", warc_like_html, "about:blank", 1),
            (2, "about:blank", warc_like_html, None, 1),
            (None, "x", warc_like_html, "about:blank", 1),
            (3, "x", long_html, None, 1),
            (4, "about:blank", "", None, 1),
            (5, "x", "", None, 1),
            (6, "x", "ab", "y", 1),
            (6, "y", "ab", None, 1),
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, root)


def test_links_records_bidirectionally_across_files_and_reports_corruption(
    spark, tmp_path
):
    # Both archives are synthetic, and the second is deliberately truncated.
    concurrent_to = b"WARC-Concurrent-To: "
    http_content_type = b"Content-Type: application/http;\r\n msgtype=response"
    wrong_digest = b"WARC-Payload-Digest: sha1:" + b"A" * 32
    first_archive = [
        record(b"request", b"<q1>"),
        record(
            b"response",
            b"<r1>",
            b"HTTP/1.1 200 OK\r\n\r\nbody",
            http_content_type,
            concurrent_to + b"<q1>",
            concurrent_to + b"<lost>",
        ),
        record(b"response", b"<r2>", b"plain", concurrent_to + b"<q2>", wrong_digest),
        record(b"resource", b"<r3>"),
        record(b"revisit", b"<r4>", b"", b"WARC-Refers-To: <elsewhere>"),
    ]
    second_archive = [
        record(b"metadata", b"<m1>", b"", concurrent_to + b"<q1>"),
        record(b"request", b"<q2>", b"", concurrent_to + b"<r2>"),
        record(
            b"metadata", b"<m2>", b"", concurrent_to + b"<r1>", concurrent_to + b"<r2>"
        ),
        record(b"request", b"<orphan>", b"", concurrent_to + b"<lost>"),
        *first_archive[:2],
    ]
    (tmp_path / "a 1%.warc").write_bytes(b"".join(first_archive))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*second_archive, record(b"response", b"<r5>")]))[
            :-30
        ]
    )

    records = materialize(
        read_records(list_archives(spark, str(tmp_path)), str(tmp_path))
    )
    assert collect_sorted_rows(
        records.filter("error IS NOT NULL"), "file", "record_id"
    ) == [
        ("a 1%.warc", "<r2>"),
        ("b.warc.gz", None),
    ]
    captures = resolve_revisits(materialize(assemble_captures(records)))
    assert collect_sorted_rows(
        captures,
        "capture_id",
        "response.payload",
        "requests.record_id",
        "metadata.record_id",
    ) == [
        ("<r1>", b"body", ["<q1>"], ["<m1>", "<m2>"]),
        ("<r2>", b"plain", ["<q2>"], ["<m2>"]),
        ("<r3>", b"", [], []),
        ("<r4>", b"", [], []),
    ]
