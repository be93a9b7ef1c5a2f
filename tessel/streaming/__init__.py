"""Structured Streaming versions of the record jobs.

Each job is a function from a streaming DataFrame to a streaming DataFrame
(usable with any source), plus a ``start_*`` function that wires a file
source to idempotent sinks and a checkpoint, and a ``read_*`` function that
reads the sink back as a batch table.
"""
