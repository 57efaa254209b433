"""Structured Streaming jobs over arriving document exports.

Each job reads a folder of exported document files as a stream and writes
through ``foreachBatch``. Every table a batch writes is partitioned by the
batch id and written with dynamic partition overwrite, and the state a
batch reads is limited to earlier batch ids, so a batch replayed after a
stop rewrites exactly what it wrote before: restarts neither lose nor
repeat rows.
"""
