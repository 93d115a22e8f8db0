"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Documents are rows with ``doc_id`` and ``text`` columns. Per-document operators keep all input
columns and add their output columns, replacing any with the same name.
"""
