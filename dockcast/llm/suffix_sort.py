"""Deep-shallow sorting of one bucket of suffixes (Manzini and Ferragina, 2004)."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

SHALLOW_DEPTH = 24
_KEY_BYTES = 8


class _Branch(NamedTuple):
    """An internal blind trie node, storing only the depth at which its strings diverge and each child's byte there.

    A child is either another branch or a leaf, which is a list of the indexes of equal strings.
    """

    depth: int
    children: dict[bytes, "_Branch | list[int]"]

    def label(self, string: bytes) -> bytes:
        """Return the byte of ``string`` at this node's depth, or empty bytes if the string is too short."""
        return string[self.depth : self.depth + 1]


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix (LCP) in bytes."""
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def _trie_insert(root: _Branch, strings: Sequence[bytes], index: int) -> None:
    """Insert a string: descend by branching bytes only, compare with the leaf, and branch at the first mismatch."""
    string, path, node = strings[index], [], root
    while isinstance(node, _Branch):
        path.append(node)
        node = node.children.get(node.label(string)) or next(
            iter(node.children.values())
        )
    leaf_string = strings[node[0]]
    if leaf_string == string:
        node.append(index)
        return
    depth = common_prefix_length(leaf_string, string)
    parent = next(branch for branch in reversed(path) if branch.depth <= depth)
    if parent.depth < depth:
        new_branch = _Branch(
            depth,
            {leaf_string[depth : depth + 1]: parent.children[parent.label(string)]},
        )
        parent.children[parent.label(string)] = new_branch
        parent = new_branch
    parent.children[parent.label(string)] = [index]


def _blind_sort(strings: Sequence[bytes], group: list[int]) -> Iterator[int]:
    """Sort strings with long common prefixes using a blind trie, reading each in full only once."""
    root = _Branch(-1, {b"": group[:1]})
    for index in group[1:]:
        _trie_insert(root, strings, index)
    stack: list[_Branch | list[int]] = [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack += [
                node.children[label] for label in sorted(node.children, reverse=True)
            ]
        else:
            yield from node


def deep_shallow_sort(
    strings: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> tuple[list[int], list[int]]:
    """Return the string indexes in sorted order, and the LCP length of each adjacent pair.

    Multikey quicksort orders the first ``shallow_depth`` bytes; remaining ties are resolved with a blind trie.
    """
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_sort(strings, group)
        else:
            keys = [strings[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    return order, [
        common_prefix_length(strings[left], strings[right])
        for left, right in pairwise(order)
    ]


def prefix_groups(order: list[int], lcp: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Yield the prefix length and indexes of each LCP interval: a maximal group of two or more strings sharing a prefix."""
    open_intervals: list[tuple[int, int]] = []
    for last, depth in enumerate([*lcp, -1]):
        first = last
        while open_intervals and open_intervals[-1][0] > depth:
            prefix_length, first = open_intervals.pop()
            yield prefix_length, order[first : last + 1]
        if not open_intervals or open_intervals[-1][0] < depth:
            open_intervals.append((depth, first))
