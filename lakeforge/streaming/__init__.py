"""Structured Streaming jobs: each keeps its progress in a checkpoint and commits its table per micro-batch."""
