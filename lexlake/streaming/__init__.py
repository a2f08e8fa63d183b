"""Structured Streaming jobs whose results are unaffected by batch boundaries, late data, duplicates or restarts.

Jobs keep their state in Spark's state store, so a micro-batch accesses only the state for its own keys and never reads
earlier output. Rows may arrive arbitrarily late, so there is no watermark and state is never evicted.
Read the streams in a ``streaming_session``, which stores that state on executor disks.
"""
