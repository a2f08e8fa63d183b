"""Write web pages to WARC files, deduplicating identical payloads."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sha2, struct, when, xxhash64

from lexlake.llm.warc_records import Record, format_fields, payload_digest
from lexlake.plans.joins import lookup
from lexlake.plans.scratch import materialize, scratch_scope
from lexlake.plans.sieve import BloomFilter
from lexlake.plans.tasks import Rows
from lexlake.sources.folders import Folder
from lexlake.sources.object_files import stream_rows_with_filesystem, new_file

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write ``page_id, url, html`` rows to a new directory and return ``file, n_captures`` for each WARC file.

    Each page produces a response record, plus request and metadata records linked by ``WARC-Concurrent-To``. When
    pages share a payload of at least ``min_revisit_bytes``, the one with the largest ``(page_id, url)`` is written
    as a response and the rest as revisit records that refer to it. Only candidate duplicates are shuffled. Writes
    are idempotent: a retried task produces the same files.

    Null html is written as an empty payload and a null URL as ``about:blank``. A null id sorts first and is not
    recorded. Rows with the same id, URL and html are deduplicated into one capture.
    """
    if Folder(pages.sparkSession, output_dir).names():
        raise FileExistsError(output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    rows = rows.withColumns(
        {"fingerprint": xxhash64("payload"), "sha256": sha2("payload", 256)}
    )
    with scratch_scope() as retain:
        originals = materialize(
            rows.groupBy("fingerprint", "sha256")
            .agg(
                F.max(struct("page_id", "url")).alias("original"),
                count("*").alias("n_pages"),
            )
            .filter("n_pages > 1")
        )
        bloom_filter = BloomFilter.of(originals, "fingerprint")
        candidates = lookup(
            bloom_filter.passed(rows, "fingerprint").distinct(),
            originals,
            ["fingerprint", "sha256"],
        )
        is_revisit = (struct("page_id", "url") != col("original")) & (
            length("payload") >= min_revisit_bytes
        )
        candidates = candidates.withColumn(
            "original", when(is_revisit, col("original"))
        )
        captures = bloom_filter.stopped(rows, "fingerprint").unionByName(
            candidates.sortWithinPartitions("page_id", "url", "sha256"),
            allowMissingColumns=True,
        )
        write_fn = partial(_write_files, date=date, file_bytes=file_bytes, level=level)
        captures = captures.select("page_id", "url", "payload", "original")
        return retain(
            stream_rows_with_filesystem(
                captures, output_dir, write_fn, "file string, n_captures bigint"
            )
        )


def _write_files(
    files: fs.FileSystem, root: str, rows: Rows, date: str, file_bytes: int, level: int
) -> Rows:
    rows = iter(rows)
    for file_index, first_row in enumerate(rows):
        filename = f"{TaskContext.get().partitionId():07d}-{file_index:06d}.warc.gz"
        n_captures = 0
        with new_file(files, root, filename) as stream:
            stream.write(_build_warcinfo_record(filename, date).compressed(level))
            for page in chain([first_row], rows):
                stream.write(
                    b"".join(
                        [
                            record.compressed(level)
                            for record in _build_capture_records(date, *page)
                        ]
                    )
                )
                n_captures += 1
                if stream.tell() >= file_bytes:
                    break
        yield filename, n_captures


def _build_warcinfo_record(filename: str, date: str) -> Record:
    fields = [
        ("WARC-Type", "warcinfo"),
        ("WARC-Record-ID", _make_record_id(date, filename)),
        ("WARC-Date", date),
        ("WARC-Filename", filename),
        ("Content-Type", "application/warc-fields"),
    ]
    return Record(
        fields,
        format_fields(
            [("software", "lexlake"), ("format", "WARC File Format 1.1")]
        ).encode(),
    )


def _build_capture_records(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> list[Record]:
    uri = _encode_target_uri(url)
    digest = payload_digest(payload)
    capture_id = _make_record_id(date, page_id, url, digest)

    def build_record(
        warc_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        *extra_fields: tuple[str, str],
    ) -> Record:
        common_fields = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
        ]
        return Record(
            [*common_fields, *extra_fields, ("Content-Type", content_type)], block
        )

    def build_concurrent_record(
        warc_type: str, content_type: str, block: str
    ) -> Record:
        concurrent_to = "WARC-Concurrent-To", capture_id
        return build_record(
            warc_type,
            _make_record_id(capture_id, warc_type),
            content_type,
            block.encode(),
            concurrent_to,
        )

    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = [("WARC-Payload-Digest", digest)]
    if original:
        fields += [
            ("WARC-Profile", _REVISIT_PROFILE),
            (
                "WARC-Refers-To",
                _make_record_id(date, original["page_id"], original["url"], digest),
            ),
            ("WARC-Refers-To-Target-URI", _encode_target_uri(original["url"])),
            ("WARC-Refers-To-Date", date),
        ]
    warc_type, block = (
        ("revisit", http_headers) if original else ("response", http_headers + payload)
    )
    host, _, path = uri.partition("#")[0].partition("://")[2].partition("/")
    return [
        build_record(
            warc_type, capture_id, "application/http; msgtype=response", block, *fields
        ),
        build_concurrent_record(
            "request",
            "application/http; msgtype=request",
            f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        ),
        build_concurrent_record(
            "metadata", "application/warc-fields", format_fields([("page-id", page_id)])
        ),
    ]


def _make_record_id(*key_parts: object) -> str:
    """Return a deterministic record id, so that any task can reference a record written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"
