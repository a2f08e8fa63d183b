"""Search operators. Each runs an entire table of queries against multiple indexes in one job.

A query table has the columns ``query_id``, ``index_id`` and ``query_text``, and optionally ``default_fields``,
an array of the field names to search (null for all). Duplicate rows are counted once.
"""
