"""Read WARC files and assemble their records into one row per capture."""

from __future__ import annotations

import gzip
import io
import zlib
from functools import partial

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, expr, struct

from lexlake.llm.warc_records import (
    MalformedRecordError,
    Record,
    parse_fields,
    parse_records,
    payload_digest,
    split_http_message,
)
from lexlake.plans.joins import lookup
from lexlake.plans.ranking import top_k
from lexlake.plans.sizing import get_shuffle_partitions
from lexlake.plans.tasks import Rows
from lexlake.sources.object_files import stream_rows_with_filesystem

_RECORDS_SCHEMA = """
    file string, error string, record_id string, record_type string, target_uri string, date string,
    concurrent_to array<string>, refers_to string, http_head string, fields array<struct<name: string, value: string>>,
    payload_bytes bigint, payload_digest string, payload binary"""


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the names of the ``.warc`` and ``.warc.gz`` files directly under ``folder`` in a ``file`` column."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return listing.selectExpr("substring_index(path, '/', -1) AS file")


def read_records(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per record in each ``file``. Tasks stream whole files, holding one record in memory at a time.

    Payload length and SHA-1 are computed from the bytes even if ``payloads`` is false; revisit records keep their
    declared digest. ``error`` is set when the declared SHA-1 does not match the computed one. A corrupt file yields
    the records before the corruption, followed by one row with only ``file`` and ``error`` set.
    """
    partitioned = archives.select("file").repartition(
        get_shuffle_partitions(archives.sparkSession)
    )
    return stream_rows_with_filesystem(
        partitioned, folder, partial(_read_files, payloads=payloads), _RECORDS_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join each response, revisit or resource to its concurrent records as ``capture_id, response, requests, metadata``.

    Crawlers differ in which record references which, so concurrent-to links are treated as bidirectional, and metadata
    may also be linked through the request. Related records may be in different files. Records are deduplicated by id,
    and those without an id or a capture are dropped. ``records`` is scanned several times, so materialize it first.
    Response payloads are shuffled once.
    """
    records_with_id = records.filter("record_id IS NOT NULL")
    declared_links = records_with_id.select(
        "record_id", explode("concurrent_to").alias("capture_id")
    )
    links = declared_links.union(declared_links.select("capture_id", "record_id"))

    related_records = top_k(
        records_with_id.filter("record_type IN ('request', 'metadata')"),
        ["record_id"],
        ["file"],
        1,
    )
    record = struct("record_id", "date", "http_head", "fields", "payload")
    related_records = related_records.select(
        "record_id", "record_type", record.alias("record")
    )
    directly_linked = lookup(links, related_records, ["record_id"], "inner")
    requests = directly_linked.filter("record_type = 'request'").selectExpr(
        "record_id AS request_id", "capture_id"
    )
    metadata = directly_linked.filter("record_type = 'metadata'").withColumnRenamed(
        "capture_id", "request_id"
    )
    all_linked = directly_linked.unionByName(
        lookup(metadata, requests, ["request_id"], "inner").drop("request_id")
    )
    related_by_capture = all_linked.groupBy("capture_id").agg(
        expr(
            "sort_array(collect_set(if(record_type = 'request', record, NULL))) AS requests"
        ),
        expr(
            "sort_array(collect_set(if(record_type = 'metadata', record, NULL))) AS metadata"
        ),
    )

    responses = top_k(
        records_with_id.filter("record_type IN ('response', 'revisit', 'resource')"),
        ["record_id"],
        ["file"],
        1,
    )
    response = struct(
        *(
            name
            for name in records.columns
            if name not in ("record_id", "concurrent_to", "fields")
        )
    )
    return (
        responses.select(
            col("record_id").alias("capture_id"), response.alias("response")
        )
        .join(related_by_capture, "capture_id", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("requests", "metadata")}
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Join each revisit to the ``original`` capture that holds its payload, or null if that capture is missing."""
    originals = captures.select(
        col("capture_id").alias("refers_to"), struct("*").alias("original")
    )
    is_linked_revisit = expr(
        "response.record_type = 'revisit' AND response.refers_to IS NOT NULL"
    )
    revisits = captures.filter(is_linked_revisit).withColumn(
        "refers_to", col("response.refers_to")
    )
    resolved = lookup(revisits, originals, ["refers_to"]).drop("refers_to")
    return captures.filter(~is_linked_revisit).unionByName(
        resolved, allowMissingColumns=True
    )


def _read_files(files: fs.FileSystem, root: str, rows: Rows, payloads: bool) -> Rows:
    for (name,) in rows:
        with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
            reader = (
                gzip.GzipFile(fileobj=stream)
                if name.endswith(".gz")
                else io.BufferedReader(stream)
            )
            try:
                for record in parse_records(reader):
                    yield name, *_record_to_row(record, payloads)
            except (
                MalformedRecordError,
                EOFError,
                gzip.BadGzipFile,
                zlib.error,
            ) as error:
                yield name, str(error), *[None] * 11


def _record_to_row(record: Record, payloads: bool) -> tuple:
    headers = dict(record.fields)
    record_type = headers.get("warc-type", "").lower()
    content_type = headers.get("content-type", "").lower()
    http_head, payload = (
        split_http_message(record.block)
        if content_type.startswith("application/http")
        else (None, record.block)
    )
    digest = headers.get("warc-payload-digest")
    error = None
    if record_type in ("response", "resource"):
        declared_digest = digest or ""
        digest = payload_digest(payload)
        if (
            declared_digest.startswith("sha1:")
            and len(declared_digest) == len(digest)
            and declared_digest.upper() != digest.upper()
        ):
            error = "the payload does not have the stated digest"
    return (
        error,
        headers.get("warc-record-id"),
        record_type,
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        [value for name, value in record.fields if name == "warc-concurrent-to"],
        headers.get("warc-refers-to"),
        http_head,
        (
            parse_fields(payload)
            if content_type.startswith("application/warc-fields")
            else None
        ),
        len(payload),
        digest,
        payload if payloads else None,
    )
