"""Structured Streaming jobs that maintain tables incrementally.

Arbitrarily late data is accepted, so there are no watermarks. Since state never expires, it is kept
in tables on shared storage rather than in executor state stores. Each micro-batch reads the state
it can affect, writes the changes, and commits them together with its batch ID. A committed batch
that Spark replays after a restart is detected and skipped.
"""
