"""Streaming jobs. Each starts one checkpointed query and returns it."""
