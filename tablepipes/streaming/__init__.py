"""Incremental jobs on Structured Streaming: file streams, checkpoints and idempotent batch writes."""
