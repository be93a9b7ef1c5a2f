"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or vectors:
repeated passages, benchmark leaks, web archives, toxicity, personal data,
near-duplicate documents, lines and vectors, packing into sequences, language
identification, repeated phrases, files of token ids, and spelling variants. ``jobs`` applies them to stored tables.
"""
