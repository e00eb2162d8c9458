"""Prepare text corpora for language model training: filter, deduplicate, tokenize and store.

Nothing else in the library depends on this package.
"""
