"""Distributed model training, selection, persistence and inference.

Linear models, neural networks and shallow binary ensembles use MLlib. ``trees`` implements what MLlib lacks: trees
deeper than 30 levels, access to bootstrap samples, multiclass boosting, and training many folds at once. Topic models,
clustering and projections aggregate their statistics across tasks.
"""
