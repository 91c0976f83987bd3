"""Operators that turn a raw text corpus into training data for language models.

A documents table has a long `doc_id` and a string `text`. Both are nullable and duplicate rows are allowed. Other
columns pass through an operator unchanged, except that output columns overwrite input columns of the same name.
Empty input produces empty output, and text is never truncated.
"""
