"""Prepare text corpora for language model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and follow these conventions:

- Null text is treated as empty. Text is never truncated on read.
- A null ``doc_id`` sorts last. The input may contain duplicate IDs or fully duplicate rows.
- Added columns overwrite input columns of the same name; other columns pass through unchanged.
- Empty input produces an empty result with the usual schema.
"""
