"""Structured Streaming forms of the jobs: checkpointed, replay-safe micro-batch pipelines."""
