"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a folder. Nothing else in the package depends on this one.
"""
