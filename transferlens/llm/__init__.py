"""Operators that turn a document corpus into training data.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
further columns) and returns a DataFrame. :mod:`transferlens.llm.queries` has
one job of ``(spark, data_dir)`` per operator.
"""
