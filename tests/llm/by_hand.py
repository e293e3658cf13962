"""Naive pure-Python reference implementations shared by several tests."""

from __future__ import annotations

import hashlib
from itertools import groupby

LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha256(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def conversation_digests(turns) -> list[tuple]:
    """Compute counts and digests per conversation from ``(conv_id, turn, role, text)`` rows."""
    digests = []
    for conv_id, rows in groupby(sorted(map(tuple, turns)), lambda row: row[0]):
        messages = [(role, text or "") for _, _, role, text in rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        lines = (f"{role}\n{text}\n" for role, text in messages)
        digests.append(
            (conv_id, len(messages), sha256(*lines), len(loss_text), sha256(loss_text))
        )
    return digests


def leaf(row) -> str:
    """Return the Merkle leaf hash of a row of ``LEAF_FIELDS`` values."""
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            group_start = pos - pos % 3
            proof.append(
                (
                    "".join(nodes[group_start:pos]),
                    "".join(nodes[pos + 1 : group_start + 3]),
                )
            )
        nodes = [sha256(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        positions = [pos // 3 for pos in positions]
    return nodes[0], proofs


def compute_root_from_proof(digest: str, proof) -> str:
    """Recompute the Merkle root from a leaf hash and the (left, right) siblings in ``proof``."""
    for left, right in proof:
        digest = sha256(left, digest, right)
    return digest


def manifest_audit(rows, tamper_fn=lambda row: row) -> list[tuple]:
    """Return (ID, leaf hash, subroot, root, proof digest, recomputed root, is valid) per row."""

    def sort_key(row):
        doc_id, source = row[:2]
        source_key = source is not None, (source or "").encode()
        return *source_key, doc_id is not None, doc_id or 0, leaf(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [
        _build_merkle_tree(list(map(leaf, source_rows)))
        for source_rows in source_groups
    ]
    root, upper_proofs = _build_merkle_tree([subroot for subroot, _ in trees])
    audit_rows = []
    for source_rows, (subroot, proofs), upper_proof in zip(
        source_groups, trees, upper_proofs
    ):
        for row, lower_proof in zip(source_rows, proofs):
            digest = sha256(
                *(left + right for left, right in lower_proof + upper_proof)
            )
            computed_root = compute_root_from_proof(
                leaf(tamper_fn(row)), lower_proof + upper_proof
            )
            audit_rows.append(
                (
                    row[0],
                    leaf(row),
                    subroot,
                    root,
                    digest,
                    computed_root,
                    computed_root == root,
                )
            )
    return audit_rows
