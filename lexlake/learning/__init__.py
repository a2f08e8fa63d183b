"""Models trained on documents and search behaviour: re-ranking, classification, topical sharding and synonyms."""
