"""Text corpus preparation for language-model training: scoring, filtering, cleaning and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`. They read only
their documented columns, so there are no naming restrictions on other columns.
"""
