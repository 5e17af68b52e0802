"""Prepare text corpora for language-model training: filter, deduplicate, redact, score, pack.

Operators take a DataFrame with a long ``doc_id`` and a string ``text``; other columns are never
read and may have any name. Null text is treated as empty. Per-document operators return one row
per input row. Cross-document operators use ``doc_id`` as the key: rows with the same id are treated
as one document, and rows with a null id are excluded from comparison.
"""
