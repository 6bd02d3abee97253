"""A radix trie of full texts that tracks the minimum document id for each distinct text."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple


class Terminal(NamedTuple):
    """A distinct text, its minimum id (``None`` if all ids were null), and the entries inserted with it."""

    text: bytes
    first_id: int | None
    entries: list[int]


@dataclass(slots=True)
class _Node:
    """Represents the prefix ``text[:depth]``. Edge labels reference an inserted text and are never stored as copies."""

    text: bytes
    depth: int
    children: dict[int, "_Node"] = field(default_factory=dict)
    first_id: int | None = None
    entries: list[int] = field(default_factory=list)
    ends_text: bool = False


class RadixTrie:
    """A trie with nodes only where texts diverge or end: at most two per distinct text, regardless of its length."""

    def __init__(self):
        self._root = _Node(b"", 0)

    def insert(self, text: bytes, doc_id: int | None, *entries: int) -> None:
        """Insert a text if absent, update its minimum id, and append the entries to its terminal node."""
        node = self._root
        while node.depth < len(text):
            node = _descend(node, text)
        node.ends_text = True
        node.entries += entries
        if doc_id is not None and (node.first_id is None or doc_id < node.first_id):
            node.first_id = doc_id

    def __iter__(self) -> Iterator[Terminal]:
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack += node.children.values()
            if node.ends_text:
                yield Terminal(node.text[: node.depth], node.first_id, node.entries)


def _descend(node: _Node, text: bytes) -> _Node:
    """Return the next node on the text's path, adding a leaf if no edge exists or splitting a partly matched edge."""
    next_byte = text[node.depth]
    child = node.children.get(next_byte)
    if child is None:
        node.children[next_byte] = _Node(text, len(text))
    elif (text_slice := text[node.depth : child.depth]) != (
        edge_label := child.text[node.depth : child.depth]
    ):
        split_depth = node.depth + common_prefix_length(text_slice, edge_label)
        node.children[next_byte] = _Node(
            child.text, split_depth, {child.text[split_depth]: child}
        )
    return node.children[next_byte]


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(first), len(second))
    differing_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (differing_bits.bit_length() + 7) // 8
