"""Operators that turn a text corpus into training data: deduplication, filtering, mixing and tokenisation.

Documents are passed as DataFrames with an integer ``doc_id`` column and a ``text`` column. Operators that return
documents preserve all other columns, but overwrite any that share a name with an output column.
"""
