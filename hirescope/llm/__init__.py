"""Preparation of text corpora for training language models.

Filters, near-duplicate removal, personal-data detection, tokenizing, packing
and sharding of documents, and a vector index.  Every operator takes and
returns DataFrames; nothing else in the library imports this package.
"""
