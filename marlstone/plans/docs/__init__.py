"""Cleaning, topic modelling and classification of mostly unlabelled documents represented as term weights."""
