"""Operators that prepare text, pages, chats and vectors for training language models.

Each module holds one operator that takes and returns DataFrames; `queries`
applies them to the tables of a folder.  Nothing else in the library imports
this package.
"""
