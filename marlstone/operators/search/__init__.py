"""Nearest-neighbour and similarity joins.

Each uses an equi-join to route vectors to the cells that may contain their matches, then compares them in
tiles of bounded size. Tasks output only the matching pairs.
"""
