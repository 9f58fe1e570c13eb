"""Operators that prepare text corpora for training language models.

They take DataFrames of documents (``doc_id``, ``text``) or of web pages (``page_id``, ``url``, ``html``).
Nothing else in the library depends on this package.
"""
