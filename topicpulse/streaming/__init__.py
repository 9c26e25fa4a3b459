"""Structured Streaming jobs with checkpoints and idempotent sinks.

Each job is a normal streaming query over a landing folder (or Kafka).  It runs
on an interval trigger while the producer keeps adding files, or once over
all that has landed.
"""
