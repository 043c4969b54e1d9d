"""Training-data operators over a table of documents.

Each module holds one operator: it takes DataFrames and returns DataFrames, and
``jobs`` applies the operators to a folder of tables.  Documents are rows with a
``doc_id`` and a ``text``; further columns are ignored unless a docstring names
them, so extra columns with any name are harmless.
"""
