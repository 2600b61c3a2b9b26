"""Preparing text corpora for training: filtering, near-duplicate removal, mixing, scoring
and tokenising of documents, embeddings and web pages.

Each operator takes DataFrames and returns a DataFrame. ``queries`` applies each to the
tables of a folder.
"""
