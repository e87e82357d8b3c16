"""Prepare a text corpus for training a language model: filter, deduplicate, mix and encode it."""
