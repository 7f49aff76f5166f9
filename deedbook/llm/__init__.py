"""Text corpus preparation for language model training: filtering, deduplication, extraction and packing.

Documents are rows with ``doc_id`` and ``text`` columns. Operators that add columns keep every input row and overwrite
input columns of the same name. Nothing else in the library depends on this package.
"""
