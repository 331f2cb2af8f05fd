"""Text corpus preprocessing for language-model training.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Other columns are passed through,
unless an output column of the same name overwrites them. Nothing else in the library depends on
this package.
"""
