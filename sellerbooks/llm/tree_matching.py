"""Page layout alignment using simple tree matching (Yang, "Identifying syntactic differences", 1991)."""

from collections.abc import Iterator
from functools import cache
from itertools import takewhile
from operator import eq

from sellerbooks.llm.html_tree import PROSE, Element

# A node's label followed by the shapes of its children.
Shape = tuple
# The path from the root to a node: the index of each child in its parent's shape.
NodePath = tuple[int, ...]

# Shapes are serialized, parsed and matched recursively, so deeper nodes are flattened, with their depth in the label.
_MAX_NESTING_DEPTH = 100


def _may_repeat(element: Element) -> bool:
    return element.tag in PROSE or element.label != element.tag


def _flatten_subtree(
    root: Element, depths: dict[Element, int], child_indices: dict[Element, int]
) -> Shape:
    """Build a shape with all descendants of ``root`` as its children, recording their indices in ``child_indices``."""
    nodes = []
    repeated = {}
    stack = root.children[::-1]
    while stack:
        element = stack.pop()
        dedup_key = child_indices.get(element.parent), element.label
        if dedup_key not in repeated:
            nodes.append((f"{element.label}@{depths[element]}",))
        child_indices[element] = repeated.get(dedup_key, len(nodes))
        if _may_repeat(element):
            repeated[dedup_key] = child_indices[element]
        stack += reversed(element.children)
    return (root.label, *nodes)


def build_shape(elements: list[Element]) -> tuple[Shape, dict[Element, NodePath]]:
    """Return a page's layout shape and the path of each element in it.

    Identical sibling paragraphs, list items and named containers collapse into one node, so their count does not
    affect the shape. Unnamed containers stay separate, since only their position identifies their role.

    Elements beyond the depth limit are flattened in order under their last nested ancestor and aligned as a sequence.
    """
    depths = {elements[0]: 0}
    for element in elements[1:]:
        depths[element] = depths[element.parent] + 1
    shapes, child_indices = {}, {}
    for element in reversed(elements):
        if depths[element] == _MAX_NESTING_DEPTH:
            shapes[element] = _flatten_subtree(element, depths, child_indices)
        if depths[element] >= _MAX_NESTING_DEPTH:
            continue
        children, repeated = [], {}
        for child in element.children:
            shape = shapes[child]
            if shape not in repeated:
                children.append(shape)
            child_indices[child] = repeated.get(shape, len(children))
            if _may_repeat(child):
                repeated[shape] = child_indices[child]
        shapes[element] = (element.label, *children)
    paths = {elements[0]: ()}
    for element in elements[1:]:
        paths[element] = (
            *paths[element.parent][:_MAX_NESTING_DEPTH],
            child_indices[element],
        )
    return shapes[elements[0]], paths


def _common_prefix_length(left: Shape, right: Shape) -> int:
    return sum(takewhile(bool, map(eq, left, right)))


def _count_nodes(shape: Shape) -> int:
    return 1 + sum(map(_count_nodes, shape[1:]))


def match_trees(source: Shape, target: Shape) -> dict[NodePath, NodePath]:
    """Return the maximum node matching that preserves labels, parent-child relationships and sibling order.

    Matching identical leading and trailing children is always optimal, so only the children in between are searched.
    """

    @cache
    def build_dp_table(left: Shape, right: Shape) -> tuple[int, int, list[list[int]]]:
        """Return the children's common prefix and suffix lengths, and match counts for the first i, j of the rest."""
        prefix_len = _common_prefix_length(left[1:], right[1:])
        suffix_len = _common_prefix_length(left[:prefix_len:-1], right[:prefix_len:-1])
        common_children = left[1 : prefix_len + 1] + left[len(left) - suffix_len :]
        left, right = (
            left[prefix_len : len(left) - suffix_len],
            right[prefix_len : len(right) - suffix_len],
        )
        n_common_nodes = sum(map(_count_nodes, common_children))
        dp = [[n_common_nodes] * len(right) for _ in left]
        for i in range(1, len(left)):
            for j in range(1, len(right)):
                dp[i][j] = max(
                    dp[i - 1][j],
                    dp[i][j - 1],
                    dp[i - 1][j - 1] + count_matches(left[i], right[j]),
                )
        return prefix_len, suffix_len, dp

    def count_matches(left: Shape, right: Shape) -> int:
        return build_dp_table(left, right)[-1][-1][-1] + 1 if left[0] == right[0] else 0

    def iter_matches(
        left: Shape, right: Shape, left_path: NodePath, right_path: NodePath
    ) -> Iterator[tuple[NodePath, NodePath]]:
        yield left_path, right_path
        prefix_len, suffix_len, dp = build_dp_table(left, right)
        child_pairs = [(index, index) for index in range(1, prefix_len + 1)]
        child_pairs += [
            (len(left) - offset, len(right) - offset)
            for offset in range(1, suffix_len + 1)
        ]
        i, j = len(dp) - 1, len(dp[0]) - 1
        while i and j:
            if dp[i][j] == dp[i - 1][j]:
                i -= 1
            elif dp[i][j] == dp[i][j - 1]:
                j -= 1
            else:
                child_pairs.append((prefix_len + i, prefix_len + j))
                i, j = i - 1, j - 1
        for i, j in child_pairs:
            yield from iter_matches(
                left[i], right[j], (*left_path, i), (*right_path, j)
            )

    return dict(iter_matches(source, target, (), ())) if source[0] == target[0] else {}


def assign_slots(shape: Shape, template: Shape) -> dict[NodePath, str]:
    """Assign each node a slot name that is consistent across all pages aligned with this template.

    Matched nodes are named by their path in the template; unmatched nodes by their parent's slot and their own label.
    """
    matches, slots = match_trees(shape, template), {}
    stack = [((), shape, "")]
    while stack:
        path, node, parent_slot = stack.pop()
        slots[path] = (
            "".join(f"/{index}" for index in matches[path])
            if path in matches
            else f"{parent_slot}/{node[0]}"
        )
        stack += [
            ((*path, index), node[index], slots[path]) for index in range(1, len(node))
        ]
    return slots
