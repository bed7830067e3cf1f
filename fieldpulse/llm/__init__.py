"""Preparation of text corpora for training language models.

Each module holds one operator on tables of documents or embeddings;
``queries`` applies them to a folder of tables.
"""
