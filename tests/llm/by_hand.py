"""Plain Python reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter
from itertools import groupby

import numpy as np
import xxhash


def quality_counts(text: str) -> dict:
    """Compute the metrics used by the base quality rules."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    }


def removed_byte_masks(texts: list[str | None], length: int) -> list[np.ndarray]:
    """Return a mask of the duplicate bytes to remove from each text. Texts must be ordered by id."""
    seen, masks = set(), []
    for text in texts:
        content = (text or "").encode()
        masks.append(np.zeros(len(content), bool))
        for start in range(len(content) - length + 1):
            window = content[start : start + length]
            masks[-1][start : start + length] |= window in seen
            seen.add(window)
    return masks


def hamming_distance(left: int, right: int) -> int:
    """Return the Hamming distance between two 64-bit integers."""
    return ((left ^ right) % 2**64).bit_count()


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while unmerged := [(src, dst) for src, dst in edges if labels[src] != labels[dst]]:
        for src, dst in unmerged:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def sha256(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_leaf(*fields) -> str:
    """Compute the leaf digest of a row."""
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        ]
    )


def merkle_tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple]]]:
    """Return the Merkle root and each leaf's proof: the left and right sibling digests at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for proof, position in zip(proofs, positions):
            chunk, offset = chunks[position // fan_out], position % fan_out
            proof.append((chunk[:offset], chunk[offset + 1 :]))
        nodes, positions = [sha256(*chunk) for chunk in chunks], [
            position // fan_out for position in positions
        ]
    return nodes[0], proofs


def merkle_proofs(leaves: list[tuple], fan_out: int) -> list[tuple]:
    """Extend each ``(group, id, leaf)`` with its subroot, the root and its proof, in manifest order."""
    ordered = sorted(
        leaves, key=lambda leaf: [(value is not None, value) for value in leaf]
    )
    groups = [list(group) for _, group in groupby(ordered, key=lambda leaf: leaf[0])]
    trees = [merkle_tree([digest for *_, digest in group], fan_out) for group in groups]
    root, upper_proofs = merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (*leaf, subroot, root, lower + upper)
        for group, (subroot, lower_proofs), upper in zip(groups, trees, upper_proofs)
        for leaf, lower in zip(group, lower_proofs)
    ]


def merkle_root_from_proof(leaf: str, proof: list[tuple]) -> str:
    """Recompute the Merkle root from a leaf and its inclusion proof."""
    for left_siblings, right_siblings in proof:
        leaf = sha256(*left_siblings, leaf, *right_siblings)
    return leaf
