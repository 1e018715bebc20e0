"""Operators that prepare text corpora for training language models.

Every operator takes a table with the columns ``doc_id`` and ``text`` (further
columns are carried or ignored, as each docstring says) and returns a DataFrame.
"""
