"""Operators that prepare text and vector corpora for training language models.

Each module holds one operator as functions from DataFrame to DataFrame, and a
query function taking ``(spark, folder)`` that applies it to a whole table.
"""
