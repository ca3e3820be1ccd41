"""Prepare text, conversations and embeddings for language model training.

Nothing else in clickmart imports this package.
"""
