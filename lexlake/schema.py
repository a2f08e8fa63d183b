"""Index schema definitions and the key columns shared by all index tables."""

from __future__ import annotations

from dataclasses import dataclass

DOCUMENT_KEY = ["index_id", "doc_id"]
TERM_KEY = ["index_id", "term"]
POSTING_LIST_KEY = ["index_id", "field", "term"]
QUERY_KEY = ["index_id", "query_id"]
HIT_KEY = ["index_id", "query_id", "doc_id"]
FILE_KEY = ["index_id", "path"]

# Column names used alongside document fields in feeds, stored tables and search results.
_RESERVED_NAMES = {
    *(*HIT_KEY, "score", "rank", "found", "seq", "op"),
    *(
        "live",
        "lengths",
        "segment",
        "table",
        "prefix",
        "field",
        "term",
        "tokens",
        "tf",
        "dl",
        "positions",
    ),
    *("block", "rejected", "reason", "retired_in"),
}


@dataclass(frozen=True)
class Field:
    """A document column. Searchable fields are tokenized; stored fields can be fetched and filtered on."""

    name: str
    searchable: bool = True
    stored: bool = False
    data_type: str = "string"


@dataclass(frozen=True)
class IndexSchema:
    """The fields of an index, declared when it is created.

    A stored index supports phrase and expression searches only if its postings include token ``positions``.
    """

    fields: tuple[Field, ...]
    positions: bool = False

    def __post_init__(self) -> None:
        names = [field.name.lower() for field in self.fields]
        if len(set(names)) < len(names):
            raise ValueError(f"field names must be unique: {names}")
        if not all(name.isascii() and name.isidentifier() for name in names):
            raise ValueError(
                f"field names may only hold ASCII letters, digits and '_': {names}"
            )
        if reserved := _RESERVED_NAMES.intersection(names):
            raise ValueError(f"reserved field names: {sorted(reserved)}")
        if not self.searchable:
            raise ValueError("an index needs at least one searchable field")
        if any(
            field.searchable and field.data_type != "string" for field in self.fields
        ):
            raise ValueError("searchable fields must be strings")

    @property
    def searchable(self) -> list[str]:
        return [field.name for field in self.fields if field.searchable]

    @property
    def stored(self) -> list[str]:
        return [field.name for field in self.fields if field.stored]

    def with_stored(self, **data_types: str) -> IndexSchema:
        """Return a copy of this schema with additional stored, non-searchable fields, given as ``name="type"``."""
        new_fields = (
            Field(name, False, True, data_type)
            for name, data_type in data_types.items()
        )
        return IndexSchema((*self.fields, *new_fields), self.positions)


TITLE_AND_BODY = IndexSchema((Field("title", stored=True), Field("body")))
