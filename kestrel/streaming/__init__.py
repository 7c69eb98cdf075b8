"""Structured Streaming forms of the jobs, with checkpointed, batch-keyed state."""
