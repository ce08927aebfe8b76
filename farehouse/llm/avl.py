"""An AVL tree with the two operations needed for best-fit bin packing. None represents the empty tree."""

from __future__ import annotations

from typing import Any, NamedTuple


class AvlNode(NamedTuple):
    left: AvlNode | None
    item: Any
    right: AvlNode | None
    height: int


def insert(tree: AvlNode | None, item: Any) -> AvlNode:
    """Return a new tree with ``item`` inserted."""
    if tree is None:
        return _make_node(None, item, None)
    if item < tree.item:
        return _rebalance(insert(tree.left, item), tree.item, tree.right)
    return _rebalance(tree.left, tree.item, insert(tree.right, item))


def pop_ceiling(tree: AvlNode | None, lower_bound: Any) -> tuple[Any, AvlNode | None]:
    """Return the smallest item >= ``lower_bound`` (or None) and the tree with that item removed."""
    if tree is None:
        return None, None
    if tree.item < lower_bound:
        ceiling, right = pop_ceiling(tree.right, lower_bound)
        return ceiling, _rebalance(tree.left, tree.item, right)
    ceiling, left = pop_ceiling(tree.left, lower_bound)
    if ceiling is not None:
        return ceiling, _rebalance(left, tree.item, tree.right)
    successor, right = pop_ceiling(tree.right, tree.item)
    return tree.item, left if successor is None else _rebalance(left, successor, right)


def _height(tree: AvlNode | None) -> int:
    return tree.height if tree else 0


def _make_node(left: AvlNode | None, item: Any, right: AvlNode | None) -> AvlNode:
    return AvlNode(left, item, right, 1 + max(_height(left), _height(right)))


def _rebalance(left: AvlNode | None, item: Any, right: AvlNode | None) -> AvlNode:
    if _height(left) > _height(right) + 1:
        inner = left.right
        if _height(inner) > _height(left.left):
            return _make_node(
                _make_node(left.left, left.item, inner.left),
                inner.item,
                _make_node(inner.right, item, right),
            )
        return _make_node(left.left, left.item, _make_node(inner, item, right))
    if _height(right) > _height(left) + 1:
        inner = right.left
        if _height(inner) > _height(right.right):
            return _make_node(
                _make_node(left, item, inner.left),
                inner.item,
                _make_node(inner.right, right.item, right.right),
            )
        return _make_node(_make_node(left, item, inner), right.item, right.right)
    return _make_node(left, item, right)
