"""Deep-shallow sorting of strings with long common prefixes, as used to build suffix arrays.

Multikey quicksort orders the strings by their first bytes; groups that still agree at a shallow depth are
ordered by a blind trie, which looks at branching bytes only and compares each string once.
"""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


class _Branch:
    """Trie node: all strings below agree up to ``depth`` and are told apart by the byte there (-1: the end)."""

    __slots__ = ("children", "depth")

    def __init__(self, depth: int, children: dict[int, _Branch | list[int]]):
        self.depth, self.children = depth, children


def _byte(s: bytes, depth: int) -> int:
    return s[depth] if depth < len(s) else -1


def _blind_trie(strings: list[bytes], group: list[int], depth: int) -> Iterator[tuple[int, int]]:
    root: _Branch | list[int] = [group[0]]
    for i in group[1:]:
        s, node = strings[i], root
        while isinstance(node, _Branch):
            node = node.children.get(_byte(s, node.depth)) or next(iter(node.children.values()))
        other = strings[node[0]]
        shared = common_prefix(s, other)
        if shared == len(s) == len(other):
            node.append(i)
            continue
        parent, node = None, root
        while isinstance(node, _Branch) and node.depth < shared:
            parent, node = node, node.children[_byte(s, node.depth)]
        if isinstance(node, _Branch) and node.depth == shared:
            node.children[_byte(s, shared)] = [i]
            continue
        split = _Branch(shared, {_byte(other, shared): node, _byte(s, shared): [i]})
        if parent is None:
            root = split
        else:
            parent.children[_byte(s, parent.depth)] = split

    pending: list[tuple[_Branch | list[int], int]] = [(root, depth)]
    while pending:
        node, shared = pending.pop()
        if isinstance(node, list):
            yield node[0], shared
            yield from ((i, len(strings[i])) for i in node[1:])
        else:
            first, *others = sorted(node.children)
            pending += [(node.children[c], node.depth) for c in reversed(others)]
            pending.append((node.children[first], shared))


def deep_shallow_sort(strings: list[bytes], shallow: int = 8) -> Iterator[tuple[int, int]]:
    """(index, length of the prefix shared with the string before) in sorted order; equal strings stay in order."""
    pending = [(list(range(len(strings))), 0, 0)] if strings else []
    while pending:
        group, depth, shared = pending.pop()
        if len(group) == 1:
            yield group[0], shared
        elif depth >= shallow:
            ordered = _blind_trie(strings, group, depth)
            yield next(ordered)[0], shared
            yield from ordered
        else:
            pivot = _byte(strings[group[len(group) // 2]], depth)
            below, equal, above = [], [], []
            for i in group:
                c = _byte(strings[i], depth)
                (below if c < pivot else equal if c == pivot else above).append(i)
            parts = [(g, depth + (g is equal and pivot >= 0)) for g in (below, equal, above) if g]
            if pivot < 0 and equal:
                parts = [(g, shallow if g is equal else d) for g, d in parts]
            pending += [(g, d, depth) for g, d in reversed(parts[1:])]
            pending.append((*parts[0], shared))
