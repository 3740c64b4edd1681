"""Corpus preparation for language model training: filter, deduplicate, mix, encode and pack.

The rest of the library does not depend on this package. ``queries`` runs each operator end to end
on a directory of corpus tables.
"""
