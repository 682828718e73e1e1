"""Text corpus preparation for language-model training: scoring, deduplication, mixing and token files.

Every operator takes a DataFrame with `doc_id` and `text`. Nothing else in the library depends on this subpackage.
"""
