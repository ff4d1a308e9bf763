"""Operators that prepare large text collections for training language models.

Each module holds one operator over DataFrames and the job that applies it to the tables
of a folder. `words` has the vectorised tokenising and hashing that several of them use.
"""
