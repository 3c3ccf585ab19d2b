"""In-memory reference implementation of the Merkle manifest, used to check the stored one."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from tests.llm.corpora import sha256

Proof = list[tuple[list[str], list[str]]]


def leaf_of(row: tuple) -> str:
    """Return the leaf hash of an (ID, source, language, length, text) row."""
    return sha256(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def folded(node_hash: str, proof: Proof) -> str:
    for left_siblings, right_siblings in proof:
        node_hash = sha256("".join([*left_siblings, node_hash, *right_siblings]))
    return node_hash


def reference_manifest(
    rows: list[tuple], fan_out: int = 8
) -> Iterator[tuple[tuple, str, str, Proof]]:
    """Yield (row, subroot, root, proof) for each row, in leaf order."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        _build_tree(list(map(leaf_of, rows_by_lang[lang])), fan_out) for lang in langs
    ]
    root, subroot_proofs = _build_tree([subroot for subroot, _ in subtrees], fan_out)
    for lang, (subroot, leaf_proofs), subroot_proof in zip(
        langs, subtrees, subroot_proofs, strict=True
    ):
        yield from (
            (row, subroot, root, leaf_proof + subroot_proof)
            for row, leaf_proof in zip(rows_by_lang[lang], leaf_proofs)
        )


def _build_tree(nodes: list[str], fan_out: int) -> tuple[str, list[Proof]]:
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    sibling_groups[group_index][:offset],
                    sibling_groups[group_index][offset + 1 :],
                )
            )
        nodes, leaves_per_node = [
            sha256("".join(group)) for group in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs
