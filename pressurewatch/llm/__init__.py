"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames of documents or conversations;
``jobs`` applies them to the tables of a landing folder.
"""
