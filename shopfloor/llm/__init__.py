"""Preparation of text corpora for language-model training.

Filters, secret scans, near-duplicate detection, tokenization, sharding and
sequence packing for tables of documents, embeddings and conversations. Every
operator takes and returns DataFrames; ``queries`` applies them to the tables of
a folder.
"""
