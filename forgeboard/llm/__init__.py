"""Prepare text for language model training: extract, filter, deduplicate, mix, pack and store.

Operators take DataFrames with conventional column names (``doc_id``, ``text``, ``source``).
Nothing else in the library depends on this package.
"""
