"""A Merkle tree stored as an append-only log in postorder, where every node follows its last child.

Level 0 holds the leaves. Each group of ``arity`` siblings, or fewer at the end of a level, has a parent: the SHA-256 of
their concatenated hex digests. A node's log position is computed from its level and index, so no pointers are needed.
"""

import hashlib
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class TreeShape:
    """The layout of a tree with ``size`` leaves. ``size`` must be at least 1."""

    size: int
    arity: int

    @cached_property
    def height(self) -> int:
        """The level of the root."""
        return next(
            level for level in itertools.count() if self.arity**level >= self.size
        )

    def position(self, level: int, index: int) -> int:
        """Return a node's log position: the number of nodes in the full subtrees to its left, plus its descendants."""
        first_leaf = index * self.arity**level
        n_left_nodes = sum(
            first_leaf // self.arity**lvl for lvl in range(self.height + 1)
        )
        n_leaves = min(self.arity**level, self.size - first_leaf)
        return n_left_nodes + sum(
            -(-n_leaves // self.arity**lvl) for lvl in range(level)
        )

    def run(self, level: int, index: int) -> list[int]:
        """Return the log positions of a node and its siblings, from left to right."""
        first = index - index % self.arity
        n_nodes = -(-self.size // self.arity**level)
        return [
            self.position(level, sibling)
            for sibling in range(first, min(first + self.arity, n_nodes))
        ]

    def ancestors(self, leaf: int, min_level: int = 0) -> list[tuple[int, int]]:
        """Return the ``(level, index)`` of a leaf's ancestors, from ``min_level`` up to but excluding the root."""
        return [
            (level, leaf // self.arity**level)
            for level in range(min_level, self.height)
        ]


def iter_postorder(
    digests: Sequence[str], arity: int, n_levels: int
) -> Iterator[tuple[int, int, str]]:
    """Yield nodes in postorder: each digest, followed by the ancestors it completes, up to ``n_levels`` above it.

    Each node is a tuple of its level above the input digests, the index of the last input it covers, and its digest.
    """
    pending_by_level = [[] for _ in range(n_levels)]
    for index, digest in enumerate(digests):
        yield 0, index, digest
        for level, children in enumerate(pending_by_level, start=1):
            children.append(digest)
            if len(children) < arity and index < len(digests) - 1:
                break
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            children.clear()
            yield level, index, digest
