"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames with its own general interface:
packing into fixed windows, removal of repeated byte strings, personal data,
exact and near copies, language identification, quality rules, byte-pair encoding,
token counts and URL filters.  ``queries`` applies them to whole landed tables.
"""
