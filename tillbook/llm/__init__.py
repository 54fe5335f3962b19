"""Operators that turn a corpus of documents and conversations into training data for language models.

They take DataFrames with the columns `doc_id` and `text`. Operators that add columns overwrite
existing columns of the same name and preserve all others. Texts of any length are processed without
truncation, and empty input produces empty output. Nothing else in tillbook depends on this package.
"""
