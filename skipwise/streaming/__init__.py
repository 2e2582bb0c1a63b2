"""Structured Streaming jobs: topic decoding, sliding-window features pushed to
the online table, the raw archive, and request scoring.

Each job takes a streaming DataFrame (from Kafka via
:func:`skipwise.sources.messages.read_topic`, or from files) plus sink folders
and a checkpoint folder, and returns the started ``StreamingQuery``. Sinks are
exactly-once: file sinks keep a commit log, and ``foreachBatch`` writers are
idempotent per micro-batch id, so a restart from the checkpoint neither loses
nor repeats rows.
"""
