"""Operators that prepare large text, page and vector collections for model training.

Each module holds one operator with its general interface, and the job of
``(spark, folder)`` that applies it to a whole table of that folder.
"""
