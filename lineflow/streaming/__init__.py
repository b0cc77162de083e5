"""Structured Streaming jobs built from the batch operators.

Every job takes a streaming DataFrame (from :mod:`lineflow.sources.topics`
or :func:`lineflow.sources.tables.stream_table`), a checkpoint folder and
its sinks, and returns the running :class:`StreamingQuery`.
"""
