"""Batch plans: cleaning chains and post-store maintenance."""
