"""Merkle subtrees that cache SHA-256 midstates to speed up proof verification.

Digests are lowercase hex, so each is exactly one 64-byte block of its parent's input. The midstate
cached for a child covers all of its left siblings. Recomputing the parent with that child replaced
resumes from the midstate and hashes only the replacement and the right siblings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

ARITY = 3
DIGEST_CHARS = 64


class ParentNode:
    """An internal node with one to ``ARITY`` child digests, concatenated in ``children``."""

    def __init__(self, children: bytes) -> None:
        hasher = hashlib.sha256()
        self._states = []
        self.siblings = []
        for start in range(0, len(children), DIGEST_CHARS):
            end = start + DIGEST_CHARS
            self._states.append(hasher.copy())
            self.siblings.append((children[:start], children[end:]))
            hasher.update(children[start:end])
        self.children = children
        self.digest = hasher.hexdigest().encode()

    def fold(self, slot: int, child_digest: bytes) -> bytes:
        """Recompute this node's digest with the child at ``slot`` replaced by ``child_digest``."""
        hasher = self._states[slot].copy()
        hasher.update(child_digest + self.siblings[slot][1])
        return hasher.hexdigest().encode()


ProofStep = tuple[ParentNode, int]


class Subtree:
    """A Merkle tree over concatenated ``digests``, with at least ``height`` levels above them.

    Its root is ``digest``. The last subtree of a larger tree may shrink to a single node before
    reaching ``height``, in which case that node is hashed on its own at each remaining level.
    """

    def __init__(self, digests: bytes, height: int = 0) -> None:
        self._levels: list[list[ParentNode]] = []
        stride = ARITY * DIGEST_CHARS
        while len(digests) > DIGEST_CHARS or len(self._levels) < height:
            self._levels.append(
                [
                    ParentNode(digests[i : i + stride])
                    for i in range(0, len(digests), stride)
                ]
            )
            digests = b"".join(parent.digest for parent in self._levels[-1])
        self.digest = digests

    def path(self, position: int) -> list[ProofStep]:
        """Return the ``(parent, slot)`` steps from the node at ``position`` up to the root."""
        steps = []
        for parents in self._levels:
            position, slot = divmod(position, ARITY)
            steps.append((parents[position], slot))
        return steps


def fold(path: Iterable[ProofStep], digest: bytes) -> bytes:
    """Recompute the root of ``path`` with ``digest`` as its leaf."""
    for parent, slot in path:
        digest = parent.fold(slot, digest)
    return digest
