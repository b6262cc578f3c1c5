"""Operators that prepare text, web pages and embeddings for training language models.

Each module holds one operator over DataFrames; jobs.py applies them to the tables of a
data folder. Nothing else in the library imports this subpackage.
"""
