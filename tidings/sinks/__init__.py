"""Replay-safe sinks: partitioned tables, write-once numbered folders and document stores."""
