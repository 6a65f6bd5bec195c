"""Brute-force reference implementation of similarity clustering."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations


def shingles(text: str) -> Counter:
    words = text.lower().split()
    return Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def classes_of(
    texts: dict[int, str], to_bag: Callable[[str], Counter]
) -> dict[int, int]:
    """Cluster texts by connecting every pair with a Jaccard similarity of at least 0.8."""
    bags = {doc_id: to_bag(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, bag in bags.items():
        for element in bag:
            inverted_index[element].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    return components(
        texts, ((a, b) for a, b in pairs if jaccard(bags[a], bags[b]) >= 0.8)
    )
