"""Operators that prepare text and embeddings for training language models.

Every operator takes a DataFrame and returns one. Text operators read the columns ``doc_id`` and
``text`` and ignore all others; a null text counts as empty. See :mod:`staywalk.llm.queries` for
functions of ``(spark, data_dir)`` with production parameters.
"""
