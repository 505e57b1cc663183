"""A compressed radix (Patricia) trie of byte strings that can spill subtrees to free memory."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

# Approximate Python memory overhead of a node and its value, excluding the label.
_NODE_OVERHEAD_BYTES = 400


class _Node:
    """A trie node. ``children`` is keyed by first label byte; None marks a spilled subtree."""

    def __init__(self, label: bytes, weight: int = 0) -> None:
        self.label = label
        self.weight = weight
        self.children: dict[int, _Node | None] = {}
        self.value: Any = None


class RadixTrie:
    """A mapping from byte strings to values. Only identical keys share a terminal node."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self._terminals = 0

    def __len__(self) -> int:
        return self._terminals

    @property
    def weight(self) -> int:
        """Estimated upper bound on memory usage, in bytes."""
        return self._root.weight

    def setdefault(self, key: bytes, value: Any) -> Any:
        """Return the value for ``key``, inserting ``value`` if the key is absent.

        Returns None if the key belongs to a spilled subtree.
        """
        path, depth = [self._root], 0
        while depth < len(key):
            children, byte = path[-1].children, key[depth]
            if byte not in children:
                children[byte] = _Node(key[depth:])
            elif children[byte] is None:
                return None
            elif not key.startswith(children[byte].label, depth):
                children[byte] = _split_node(children[byte], key[depth:])
            path.append(children[byte])
            depth += len(path[-1].label)
        if path[-1].value is None:
            path[-1].value = value
            self._terminals += 1
            for node in path:
                node.weight += len(key) + _NODE_OVERHEAD_BYTES
        return path[-1].value

    def items(self) -> Iterator[tuple[bytes, Any]]:
        """Iterate over all (key, value) pairs in the trie."""
        return _iter_items(self._root, b"")

    def spill(self) -> list[tuple[bytes, Any]]:
        """Evict a large subtree and return its items. Later keys in that subtree are rejected.

        Requires at least two keys in the trie and always retains at least one.
        """
        path = [self._root]
        while path[-1].weight > self.weight / 2:
            candidates = [
                child for child in path[-1].children.values() if child and child.weight
            ]
            if not candidates:
                break
            path.append(max(candidates, key=lambda child: child.weight))
        subtree = path.pop()
        path[-1].children[subtree.label[0]] = None
        for node in path:
            node.weight -= subtree.weight
        items = list(_iter_items(subtree, b"".join(node.label for node in path)))
        self._terminals -= len(items)
        return items


def _split_node(node: _Node, suffix: bytes) -> _Node:
    """Split the node where its label diverges from ``suffix`` and return the new parent."""
    length = min(len(node.label), len(suffix))
    diff_bits = int.from_bytes(node.label[:length]) ^ int.from_bytes(suffix[:length])
    prefix_length = length - (diff_bits.bit_length() + 7) // 8
    parent = _Node(node.label[:prefix_length], node.weight)
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    return parent


def _iter_items(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Any]]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.value is not None:
            yield key, node.value
        stack.extend((child, key) for child in node.children.values() if child)
