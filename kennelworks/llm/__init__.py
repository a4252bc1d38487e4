"""Corpus preprocessing for language model training: filtering, deduplication, packing and output.

Nothing else in the library depends on this package. Its operators take DataFrames; `queries`
applies them to a directory of tables.
"""
