"""Signature trees and dual-tree traversal for set similarity joins within a single task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass(slots=True)
class Node:
    """A tree node covering sets ``first:last + 1``, with the OR of their token bitmaps and their size bounds.

    ``most_shared`` tightens the upper bound by counting only tokens that also occur in another set.
    """

    first: int
    last: int
    bitmap: int
    min_size: int
    most_shared: int
    children: tuple[Node, ...] = ()


def build_tree(sets: Sequence[np.ndarray]) -> Node:
    """Build a balanced tree over one or more sets, preserving their order.

    Each token that occurs in two or more sets gets its own bit, so ANDing two leaf bitmaps gives their exact overlap.
    """
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    bit_by_code = np.where(counts > 1, np.cumsum(counts > 1), 0)
    nodes, start = [], 0
    for set_idx, tokens in enumerate(sets):
        bits = bit_by_code[codes[start : start + len(tokens)]]
        flags = np.zeros(bits.max() + 1, bool)
        flags[bits] = True
        bitmap = int.from_bytes(
            np.packbits(flags[1:], bitorder="little").tobytes(), "little"
        )
        nodes.append(Node(set_idx, set_idx, bitmap, len(tokens), bitmap.bit_count()))
        start += len(tokens)
    while len(nodes) > 1:
        nodes = [
            *map(_merge_nodes, nodes[::2], nodes[1::2]),
            *nodes[len(nodes) // 2 * 2 :],
        ]
    return nodes[0]


def _merge_nodes(left: Node, right: Node) -> Node:
    size_bounds = min(left.min_size, right.min_size), max(
        left.most_shared, right.most_shared
    )
    return Node(
        left.first, right.last, left.bitmap | right.bitmap, *size_bounds, (left, right)
    )


def find_similar_pairs(
    root: Node,
    threshold: Fraction,
    should_prune: Callable[[Node, Node], bool] | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield the indices and overlap of each pair of sets whose Jaccard similarity is at least ``threshold``.

    A pair of nodes is pruned if the upper bound on its overlap is too low even for its smallest sets, or if
    ``should_prune`` returns true for it.
    """
    size_weight = threshold.numerator
    overlap_weight = threshold.numerator + threshold.denominator
    stack = [(root, root)]
    while stack:
        a, b = stack.pop()
        overlap = min((a.bitmap & b.bitmap).bit_count(), a.most_shared, b.most_shared)
        if overlap * overlap_weight < (a.min_size + b.min_size) * size_weight or (
            should_prune and should_prune(a, b)
        ):
            continue
        if a is b:
            if a.children:
                left, right = a.children
                stack += [(left, right), (right, right), (left, left)]
        elif a.last - a.first > b.last - b.first:
            stack += [(child, b) for child in a.children]
        elif b.children:
            stack += [(a, child) for child in b.children]
        else:
            yield a.first, b.first, overlap


def find_components(
    sets: Sequence[np.ndarray], threshold: Fraction, n_connected: int = 0
) -> list[int]:
    """Label each set with the smallest set index in its connected component.

    The first ``n_connected`` sets are known to be connected. Nodes whose sets are already in the same component are
    not compared, so a cluster of near-duplicates takes roughly linear time.
    """
    labels = [0] * n_connected + list(range(n_connected, len(sets)))

    def in_same_component(a: Node, b: Node) -> bool:
        label = labels[a.first]
        if label != labels[b.last]:
            return False
        return {*labels[a.first : a.last + 1], *labels[b.first : b.last + 1]} == {label}

    for i, j, _ in find_similar_pairs(build_tree(sets), threshold, in_same_component):
        min_label, max_label = sorted((labels[i], labels[j]))
        labels[:] = [min_label if label == max_label else label for label in labels]
    return labels
