"""Text corpus preparation for language model training: deduplication, filtering, scoring, mixing and tokenization.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Other columns pass through unchanged, unless
an output column of the same name overwrites them.
"""
