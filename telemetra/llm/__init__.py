"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and, below it, the job that
applies it to a folder of corpus tables (``documents``, ``pages``, ...).
"""
