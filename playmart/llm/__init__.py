"""Prepare text corpora for language-model training: filter, deduplicate, mix and store.

Documents are DataFrames with an integer `doc_id` and a string `text`; other columns pass through.
An operator that adds a column overwrites any input column of that name and preserves the rest.
"""
