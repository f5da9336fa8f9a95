"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and a
query function of ``(spark, root)`` that applies it to the tables under ``root``.
Nothing outside this package imports it.
"""
