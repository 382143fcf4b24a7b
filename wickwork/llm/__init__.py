"""Prepare text for training language models: filter, deduplicate, scrub, score, mix and shard it.

The operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""
