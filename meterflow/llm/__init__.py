"""Text corpus preparation for language model training: filtering, deduplication and tokenization.

Operators take documents with ``doc_id`` and ``text`` columns and read only the columns they need.
Extra columns never cause name conflicts, and operators that return documents pass them through.
Nothing else in the library depends on this package.
"""
