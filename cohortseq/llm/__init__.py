"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames with one row per document and works
on whole texts.  ``queries`` applies each of them to a folder of tables.
"""
