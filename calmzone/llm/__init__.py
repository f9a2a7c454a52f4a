"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator, a function from DataFrames to DataFrames;
``jobs`` applies them to the tables of a corpus folder.
"""
