"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Operators that evaluate
each document independently take ``keep``, the input columns to pass through to the output. They
return one row per input row, including duplicates, and an output column overwrites a pass-through
column of the same name.

Nothing else in the library imports this subpackage.
"""
