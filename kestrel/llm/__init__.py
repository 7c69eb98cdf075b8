"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface, and a function of
``(spark, data_dir)`` that applies it to the whole table it is meant for.
"""
