"""Corpus preparation for language-model training data, as Spark jobs.

Operators take a table of documents (``doc_id``, ``text``, and where a method
needs it ``source`` or ``lang``) and return their own result columns keyed by
``doc_id``, so extra input columns never clash with them.
"""
