"""Preparing a text corpus for language-model training.

Each module holds one operator on a table of documents (an id, a text and any
other columns) and the job that applies it to the ``documents`` table of a
folder. All operators accept nulls in any column, empty and very long texts,
repeated rows, empty tables and extra columns of any name; what they return
in those cases stands in their docstrings.
"""
