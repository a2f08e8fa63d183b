"""Corpus preparation for language-model training: filtering, deduplication, anonymization, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text``, and handle edge cases as follows unless documented otherwise:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Tokenizers, the license scan and the toxicity model decode invalid UTF-8 bytes as U+FFFD.
- A null ``doc_id`` is a valid id and sorts last.
- Rows with the same id but different text are distinct documents.
- Other columns are ignored, or passed through unchanged by the filters, regardless of their names.
- Empty input produces an empty result with the usual schema.

Nothing else in lexlake imports this package.
"""
