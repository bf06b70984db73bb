"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and packing.

Operators expect DataFrames with ``doc_id`` and ``text`` columns unless documented otherwise. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""
