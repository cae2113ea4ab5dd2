"""Text corpus preprocessing for language model training: filtering, deduplication, scanning and packing.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``, plus ``source`` for host-level
operations. Nothing else in cohortcast depends on this package.
"""
