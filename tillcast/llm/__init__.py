"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents or vectors; the
functions in ``queries`` apply them to the tables of a folder. Nothing else in
the library imports this package.

Rules that hold for every operator here: a null text counts as an empty one,
extra columns are ignored, and an empty table gives an empty result with the
same columns.
"""
