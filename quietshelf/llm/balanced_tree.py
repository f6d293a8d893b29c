"""An immutable AVL tree with the two operations that best-fit packing needs."""

from typing import NamedTuple


class Node(NamedTuple):
    """An AVL tree node. An empty subtree is represented by ``None``."""

    left: "Node | None"
    key: tuple
    right: "Node | None"
    height: int


def _height(tree: Node | None) -> int:
    return tree.height if tree else 0


def _make_node(left: Node | None, key: tuple, right: Node | None) -> Node:
    return Node(left, key, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: Node | None, key: tuple, right: Node | None) -> Node:
    """Join two subtrees whose heights differ by at most two, rotating if they are unbalanced."""
    if _height(left) > _height(right) + 1:
        outer, pivot_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot_key, outer),
        )
    return _make_node(left, key, right)


def insert(tree: Node | None, key: tuple) -> Node:
    """Return a new tree with ``key`` inserted."""
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, insert(tree.right, key))


def pop_ceiling(
    tree: Node | None, lower_bound: tuple
) -> tuple[tuple | None, Node | None]:
    """Return the smallest key >= ``lower_bound`` (or ``None``) and the tree without that key."""
    if tree is None:
        return None, None
    if tree.key < lower_bound:
        ceiling, right = pop_ceiling(tree.right, lower_bound)
        return ceiling, _rebalance(tree.left, tree.key, right) if ceiling else tree
    ceiling, left = pop_ceiling(tree.left, lower_bound)
    if ceiling:
        return ceiling, _rebalance(left, tree.key, tree.right)
    successor, right = pop_ceiling(tree.right, lower_bound)
    return tree.key, _rebalance(left, successor, right) if successor else left
