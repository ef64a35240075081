"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with `doc_id` and `text`. IDs may be null or duplicated,
null text is treated as empty, and output columns overwrite input columns of the same name.
"""
