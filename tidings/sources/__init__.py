"""Readers for topic records, the post store and lexicon tables."""
