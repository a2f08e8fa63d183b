"""Full-text indexing and search across many isolated indexes, with catalog and file maintenance."""

from lexlake.functions.bm25 import Bm25
from lexlake.operators.catalog import Catalog
from lexlake.operators.documents import current_documents, fetch_documents
from lexlake.schema import TITLE_AND_BODY, Field, IndexSchema
from lexlake.search.index import CorpusIndex, SearchIndex
from lexlake.search.matching import match_any
from lexlake.session import build_session, streaming_session
from lexlake.sources.identity import ChangedInputError
from lexlake.storage.document_store import DocumentStore
from lexlake.storage.index_reader import IndexReader, Snapshot, open_snapshot
from lexlake.storage.index_writer import IndexWriter
from lexlake.storage.table_store import read_published
from lexlake.streaming.sink import StreamTable

__all__ = [
    "TITLE_AND_BODY",
    "Bm25",
    "Catalog",
    "ChangedInputError",
    "CorpusIndex",
    "DocumentStore",
    "Field",
    "IndexReader",
    "IndexSchema",
    "IndexWriter",
    "SearchIndex",
    "Snapshot",
    "StreamTable",
    "build_session",
    "current_documents",
    "fetch_documents",
    "match_any",
    "open_snapshot",
    "read_published",
    "streaming_session",
]
