"""Strict parsing of JSON objects.

By default ``from_json`` accepts single quotes, ``NaN`` and trailing text, and does not distinguish ``1`` from ``"1"``.
This module accepts standard JSON only. Every string is prefixed with a marker before parsing, and members are read as
text: a member that starts with the marker was a string, and any other is raw JSON. As a result, no member's content
can fail the whole object, and the last value wins for duplicate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    lit,
    regexp_replace,
    substr,
    transform,
    when,
)

from lexlake.functions.arrays import bind

_MARKER = "~"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+"?'


def parse_value(text: Column) -> Column:
    """Parse text into a member for the ``as_*`` functions, or null unless it is exactly one non-null JSON value.

    ``from_json`` stops at the end of the first value. To detect trailing content, the text is parsed as the first
    item of an array whose second item is a sentinel string. The sentinel has no marker, so the input cannot forge it.
    """
    # The parser rejects very long numbers. Truncate them to 40 digits, which is still out of range for any integer.
    truncated = regexp_replace(text, rf'(?s)("{_STRING_BODY})|(\d{{40}})\d++', "$1$2")
    marked = regexp_replace(truncated, rf'(?s)"({_STRING_BODY})', f'"{_MARKER}$1')
    wrapped = concat(lit('{"items":['), marked, lit(',"seal"]}'))
    return bind(
        from_json(
            wrapped, "items array<string>, unparsed string", _STRICT_JSON_OPTIONS
        ),
        lambda obj: when(
            obj["unparsed"].isNull() & (get(obj["items"], 1) == "seal"),
            get(obj["items"], 0),
        ),
    )


def as_object(member: Column, field_names: Sequence[str]) -> Column:
    """Return a struct of the given fields if the member is an object, else null. Missing and null fields are null."""
    parsed = from_json(
        member, ", ".join(f"`{_MARKER}{name}` string" for name in field_names)
    )
    return when(
        member.startswith("{"),
        parsed.cast(
            f"struct<{', '.join(f'`{name}`: string' for name in field_names)}>"
        ),
    )


def as_array(member: Column) -> Column:
    """Return the member's items if it is an array, else null."""
    return when(member.startswith("["), from_json(member, "array<string>"))


def as_string(member: Column) -> Column:
    """Return the member's value if it is a string, else null."""
    return when(member.startswith(_MARKER), substr(member, lit(2)))


def as_integer(member: Column) -> Column:
    """Return the member's value if it is a 64-bit integer with no fraction or exponent, else null."""
    return when(member.rlike(r"\A-?\d+\z"), member.try_cast("long"))


def as_string_array(member: Column) -> Column:
    """Return the member's value if it is an array containing only strings, else null."""
    return bind(
        transform(as_array(member), as_string),
        lambda strings: when(forall(strings, lambda item: item.isNotNull()), strings),
    )
