"""Operators that turn a raw text corpus into training data. Nothing else in the library depends on them.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and share these conventions:

* Null text is treated as empty, and text is never truncated.
* A null ``doc_id`` is a valid id. Per-document results have one row per input row, including duplicates.
* Additional columns may have any name. An output column overwrites an input column of the same name.
* Empty input produces an empty result with the usual schema.
"""
