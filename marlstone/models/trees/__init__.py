"""Decision trees stored as node tables. Any number of trees can be trained together, to any depth.

``rules`` defines split selection. ``trunk`` splits large nodes by aggregating across all partitions, and
``subtrees`` grows small nodes to completion within tasks. ``growth`` coordinates the two phases, and ``parcels``
transfers rows between them. ``table`` applies trained trees to rows, using the array representation in ``flat``.
"""

__all__ = []
