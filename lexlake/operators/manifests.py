"""Commit manifests: the catalog entry ``meta.json`` lists the segments of an index's published commit."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    forall,
    format_string,
    from_json,
    inline,
    isnotnull,
    lit,
    raise_error,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    try_validate_utf8,
    when,
)

from lexlake.functions.arrays import bind
from lexlake.functions.strict_json import (
    as_array,
    as_integer,
    as_object,
    as_string,
    as_string_array,
    parse_value,
)
from lexlake.schema import IndexSchema

# Reserved paths that are stored in the catalog instead of the object store.
MANIFEST_PATH = "meta.json"
MANAGED_FILES_PATH = ".managed.json"

# A segment consists of one file per extension, named ``<segment_id><extension>``.
SEGMENT_EXTENSIONS = (".terms", ".postings", ".positions", ".store")
_SEGMENT_FIELDS = ["segment_id", "max_doc", "deleted_docs"]


def read_manifests(metadata: DataFrame) -> DataFrame:
    """Parse each index's manifest into ``segments``, an ``array<struct<segment_id, max_doc, deleted_docs>>``.

    ``segments`` is null if the manifest is unreadable, that is, not a UTF-8 JSON object that lists segments with
    string ids. Non-integer counts default to 0.
    """

    def parse_segment(segment: Column) -> Column:
        counts = (
            coalesce(as_integer(segment[name]), lit(0)).alias(name)
            for name in ("max_doc", "deleted_docs")
        )
        return struct(as_string(segment["segment_id"]).alias("segment_id"), *counts)

    raw_segments = bind(as_object(col("value"), ["segments"])["segments"], as_array)
    valid_segments = bind(
        transform(
            raw_segments,
            lambda item: bind(as_object(item, _SEGMENT_FIELDS), parse_segment),
        ),
        lambda segments: when(
            forall(segments, lambda segment: segment["segment_id"].isNotNull()),
            segments,
        ),
    )
    return _parse_json_entries(metadata, MANIFEST_PATH).select(
        "index_id", _evaluate_once(valid_segments).alias("segments")
    )


def read_managed_files(metadata: DataFrame) -> DataFrame:
    """Per index with a readable ``.managed.json``: the ``paths`` of the files that it cleans up by itself."""
    paths = _evaluate_once(as_string_array(col("value")))
    return (
        _parse_json_entries(metadata, MANAGED_FILES_PATH)
        .select("index_id", paths.alias("paths"))
        .dropna()
    )


def get_referenced_files(metadata: DataFrame) -> DataFrame:
    """Return ``index_id, path`` for every segment file referenced by a readable manifest."""
    return (
        read_manifests(metadata)
        .select(
            "index_id",
            explode(array_distinct("segments.segment_id")).alias("segment_id"),
        )
        .withColumn("ending", explode(lit(list(SEGMENT_EXTENSIONS))))
        .select("index_id", concat("segment_id", "ending").alias("path"))
    )


def summarize_manifests(directories: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each registered index's manifest ``status`` and, if it is ``ok``, its segment and document counts."""

    def sum_segment_field(name: str) -> Column:
        sum_type = "decimal(38, 0)"
        total = aggregate(
            col("segments")[name],
            lit(0).cast(sum_type),
            lambda acc, x: (acc + x).cast(sum_type),
        )
        return total.try_cast("long")

    summaries = read_manifests(metadata).select(
        "index_id",
        when(col("segments").isNull(), "unreadable").otherwise("ok").alias("status"),
        array_size("segments").cast("long").alias("n_segments"),
        sum_segment_field("max_doc").alias("max_docs"),
        sum_segment_field("deleted_docs").alias("deleted_docs"),
    )
    return (
        directories.join(summaries, "index_id", "left")
        .fillna({"status": "missing"})
        .withColumn("deleted_share", try_divide("deleted_docs", "max_docs"))
    )


def write_manifests(
    indexes: DataFrame, segments: DataFrame, schema: IndexSchema
) -> DataFrame:
    """Build a manifest metadata entry for each distinct ``index_id``, containing the schema and the index's segments.

    ``segments`` has ``segment_id, max_doc, deleted_docs`` and ``deletes``, the tables that list the deleted documents.
    """
    segment_struct = struct(*_SEGMENT_FIELDS, "deletes")
    segments_by_index = segments.groupBy("index_id").agg(
        to_json(sort_array(collect_list(segment_struct))).alias("listed")
    )
    schema_json = json.dumps(
        [asdict(field) for field in schema.fields], separators=(",", ":")
    )
    manifest = format_string(
        '{"segments":%s,"schema":%s,"positions":%s}',
        coalesce("listed", lit("[]")),
        lit(schema_json),
        lit(schema.positions),
    )
    entry_cols = lit(MANIFEST_PATH).alias("path"), manifest.cast("binary").alias(
        "content"
    )
    return indexes.join(segments_by_index, "index_id", "left").select(
        "index_id", *entry_cols
    )


def extract_segments(metadata: DataFrame) -> DataFrame:
    """Parse entries built by ``write_manifests`` back into ``segments`` rows. Any other manifest fails the job."""
    manifest_ddl = "segments array<struct<segment_id: string, max_doc: bigint, deleted_docs: bigint, deletes: array<string>>>"
    segments = from_json(col("content").cast("string"), manifest_ddl)["segments"]
    format_error = raise_error(
        concat(lit("not a manifest of stored segments: index "), "index_id")
    )
    valid_segments = bind(
        segments,
        lambda parsed: when(forall(parsed["deletes"], isnotnull), parsed).otherwise(
            format_error
        ),
    )
    return metadata.filter(col("path") == MANIFEST_PATH).select(
        "index_id", inline(valid_segments)
    )


def _parse_json_entries(metadata: DataFrame, path: str) -> DataFrame:
    """Parse each index's entry at ``path`` into ``index_id, value``. ``value`` is null if it is not valid JSON."""
    entries = metadata.filter(col("path") == path).dropDuplicates(["index_id"])
    text = try_validate_utf8(col("content").cast("string"))
    return entries.select("index_id", _evaluate_once(parse_value(text)).alias("value"))


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that downstream filters and projections do not re-evaluate it."""
    return explode(array(value))
