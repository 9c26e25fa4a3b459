"""Operators that prepare text corpora for training language models.

Each module holds one operator on documents (``doc_id``, ``text`` and any other
columns) and, beside it, a function of ``(spark, tables_dir)`` that applies it
to a whole table. Nothing else in the library imports this package.
"""
