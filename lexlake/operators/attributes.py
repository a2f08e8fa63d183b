"""Parse the JSON attributes of documents into typed fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, struct, when

from lexlake.functions.strict_json import (
    as_integer,
    as_object,
    as_string,
    as_string_array,
    parse_value,
)
from lexlake.schema import DOCUMENT_KEY

_PARSERS_BY_TYPE = {
    "string": as_string,
    "bigint": as_integer,
    "array<string>": as_string_array,
}


def typed_fields(
    documents: DataFrame, column: str, field_types: Mapping[str, str]
) -> DataFrame:
    """Parse the declared top-level members of the JSON in ``column``, ignoring all others.

    ``status`` is ``absent``, ``malformed``, ``wrong_type`` or ``ok``. Values are never coerced, and are returned
    only if all of them match their declared types. ``rejected_text`` holds JSON that is malformed or wrongly typed.
    """
    if unsupported := set(field_types.values()) - set(_PARSERS_BY_TYPE):
        raise ValueError(
            f"unsupported attribute types {sorted(unsupported)}; use one of {sorted(_PARSERS_BY_TYPE)}"
        )
    raw_json = col(column)
    members = col("members")
    values = col("values")
    status = col("status")
    parsed = (
        documents.select(*DOCUMENT_KEY, column, parse_value(raw_json).alias("members"))
        .withColumn("members", as_object(members, list(field_types)))
        .withColumn(
            "values",
            struct(
                *(
                    _PARSERS_BY_TYPE[dtype](members[name]).alias(name)
                    for name, dtype in field_types.items()
                )
            ),
        )
    )
    type_mismatches = array(
        *(members[name].isNotNull() & values[name].isNull() for name in field_types)
    )
    validated = parsed.withColumn(
        "status",
        when(raw_json.isNull(), "absent")
        .when(members.isNull(), "malformed")
        .when(array_contains(type_mismatches, True), "wrong_type")
        .otherwise("ok"),
    )
    return validated.select(
        *DOCUMENT_KEY,
        "status",
        *(when(status == "ok", values[name]).alias(name) for name in field_types),
        when(status != "ok", raw_json).alias("rejected_text"),
    )
