"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents or web pages: quality
rules, line and passage deduplication, near-duplicate grouping, packing,
archives, fingerprints, segmentation, licence and language identification.
``jobs`` runs them on stored tables. Nothing outside this package imports it.
"""
