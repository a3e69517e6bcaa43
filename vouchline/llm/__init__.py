"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Other columns may have any name and are either ignored or passed through unchanged. Null text is
treated as an empty string, and empty input produces empty output. Texts are always processed in
full.

Nothing else in the library depends on this package.
"""
