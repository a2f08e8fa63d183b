"""Index maintenance that does not require the source text: manifest publishing, delete by query, and resharding."""
