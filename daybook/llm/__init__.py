"""Operators that turn raw documents into language-model training data.

Each module holds one operator with a general interface over a documents table
(``doc_id, text, lang, source, n_chars``) and a thin query of
``(spark, source folder)`` that applies it to the whole table. Nothing outside
this package imports it.
"""
