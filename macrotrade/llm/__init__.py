"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text``, ``lang``, ``source``) or of web pages; ``queries`` applies them to the
tables of one folder. Nothing else in the library depends on this package.
"""
