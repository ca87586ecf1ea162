"""Text preparation for language-model training: filtering, deduplication, mixing, packing and sharding.

The operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Null or duplicate ``doc_id`` values are passed through; every input row produces an output row.
- Empty input produces an empty result with the usual schema.
- Additional columns may have any name. Reports omit them, and filters return them unchanged.
"""
