"""Operators that prepare large text corpora for language-model training.

Every operator takes a DataFrame with a document id and a text column, reads
only those two, and returns a DataFrame of its own columns, so extra columns
of the input, whatever their names, never matter.  A null text is treated as
an empty one.
"""
