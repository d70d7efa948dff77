"""Naive pure-Python reference implementations of the distributed operators."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> list[tuple]:
    """Return each node with the minimum node and size of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def count_itemsets(basket_items: Iterable[tuple], size: int) -> Counter:
    """Count the baskets that contain each sorted itemset of `size` items."""
    baskets = defaultdict(set)
    for basket, item in basket_items:
        baskets[basket].add(item)
    return Counter(
        itemset
        for items in baskets.values()
        for itemset in combinations(sorted(items), size)
    )


def reference_pagerank(basket_items: Iterable[tuple], iterations: int) -> list[tuple]:
    """Return (item, degree, PageRank score) for each item that has a neighbour."""
    weights = defaultdict(dict)
    for (a, b), pair_count in count_itemsets(basket_items, 2).items():
        weights[a][b] = weights[b][a] = pair_count
    scores = {item: 1 / len(weights) for item in weights}
    for _ in range(iterations):
        contribs = {
            item: scores[item] / sum(edges.values()) for item, edges in weights.items()
        }
        scores = {
            item: 0.15 / len(weights)
            + 0.85 * sum(contribs[src] * w for src, w in edges.items())
            for item, edges in weights.items()
        }
    return [(item, len(weights[item]), score) for item, score in scores.items()]


def is_one_edit_apart(a: str, b: str) -> bool:
    """Check for exactly one substitution, insertion, deletion or adjacent transposition."""
    if a == b:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:] or a[1::-1] + a[2:] == b
