"""Pure-Python reference implementation of Merkle trees, used as a test oracle."""

import hashlib


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = (row.get(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def folded(node_hash: str, proof: list[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings + node_hash + right_siblings)
    return node_hash


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        for leaf_idx, proof in enumerate(proofs):
            node_idx = leaf_idx // span
            group_start = node_idx - node_idx % arity
            proof.append(
                (
                    "".join(nodes[group_start:node_idx]),
                    "".join(nodes[node_idx + 1 : group_start + arity]),
                )
            )
        nodes, span = [
            digest("".join(nodes[i : i + arity])) for i in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], proofs


def reference_manifest(rows: list[dict], arity: int = 2) -> list[tuple]:
    """Return each row with its leaf hash, per-language subroot, root and inclusion proof."""
    rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_of(row)),
    )
    languages = sorted(
        {row.get("lang") for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    groups = [[row for row in rows if row.get("lang") == lang] for lang in languages]
    subtrees = [build_merkle_tree(list(map(leaf_of, group)), arity) for group in groups]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
