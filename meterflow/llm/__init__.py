"""Preparing text, web pages and embeddings as training data for language models.

Each module holds one operator that works on any DataFrame with the named
columns; ``queries`` applies them to a folder of parquet tables.
"""
