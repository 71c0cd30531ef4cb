"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents: quality rules, line
and substring deduplication, near duplicates, fingerprints, personal data,
toxicity, mixing, token files, two kinds of packing, and spelling variants.
``hard_negatives`` works on a table of vectors. ``jobs`` applies the operators to
the tables of a folder.
"""
