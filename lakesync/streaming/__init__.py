"""Streams that incrementally update tables from a change feed or a landing folder.

Rows can arrive arbitrarily late and must still be processed. A watermark would drop them, and without
one Spark's state store would grow unbounded on the executors. These streams therefore keep their state
in tables and commit each batch ID atomically with its data, which makes replays idempotent.
"""
