"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, pages or
conversations, and the job that applies it to a whole table of a folder.
"""
