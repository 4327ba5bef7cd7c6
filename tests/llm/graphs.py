"""Brute-force reference implementation of connected components."""

from collections.abc import Callable, Sequence
from itertools import combinations


def find_component_roots(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Return the smallest index in each item's connected component."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
