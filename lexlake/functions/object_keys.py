"""Object store keys. Each index stores its files under the prefix ``idx-<index_id>/``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, rlike

INDEX_PREFIX = "idx-"
_INDEX_FILE_PATTERN = rf"(?s)\A{INDEX_PREFIX}([^/]+)/(.+)\z"


def index_prefix(index_id: Column | str) -> Column:
    return concat(lit(INDEX_PREFIX), index_id)


def object_key(index_id: Column | str, path: Column | str) -> Column:
    """Build the object key of an index file, or null if either part is null. The path is never normalized."""
    return concat(index_prefix(index_id), lit("/"), path)


def is_index_file_key(key: Column | str) -> Column:
    """Check whether a key has the form ``idx-<index_id>/<path>`` with both parts non-empty."""
    return rlike(key, lit(_INDEX_FILE_PATTERN))


def extract_index_id(key: Column | str) -> Column:
    return regexp_extract(key, _INDEX_FILE_PATTERN, 1)


def extract_path(key: Column | str) -> Column:
    return regexp_extract(key, _INDEX_FILE_PATTERN, 2)
