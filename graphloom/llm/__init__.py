"""Preparing text corpora for training: page text, personal data, near-copies,
benchmark overlap, repeated lines, secrets, language, vector search, source
mixing and token files.

Every module holds one operator that takes DataFrames and returns DataFrames.
``queries`` applies each of them to whole tables. Rows with null or empty text
are kept and get the operator's stated empty result.
"""
