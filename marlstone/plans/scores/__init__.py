"""Evaluation and ensembling of predictions from external models."""
