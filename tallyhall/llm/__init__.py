"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of texts.  Operators take the
names of the id and text columns, read no other column (so extra columns never
clash with results) and state in their docstring what nulls, empty texts, ties
and repeated rows give.  ``jobs`` applies them to a folder of tables.

Nothing outside this subpackage imports it.
"""
