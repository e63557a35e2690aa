"""Operators that prepare text and vectors for training language models.

Near-duplicate removal for vectors and documents, quality and toxicity scores,
URL rules, source mixing, and token encoding. ``jobs`` holds one function of
``(spark, base)`` per operator over a folder of Parquet tables.
"""
