"""Similarity search and projection of pretrained word vectors."""
