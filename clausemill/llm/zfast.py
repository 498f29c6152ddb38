"""A task-local z-fast trie (Belazzougui, Boldi and Vigna, 2010).

A sequence is represented by its prefix hashes: ``prefixes[i]`` is the hash of its first ``i + 1`` symbols. Two
sequences therefore match up to a given depth if and only if their hashes at that depth are equal.
"""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class Exit(NamedTuple):
    """A longest-prefix match: the number of symbols ``matched`` and the ``owner`` that first inserted the last one."""

    matched: int
    owner: int | None


class _Node(NamedTuple):
    """A compacted edge covering the depths ``(top, bottom]`` of its owner's sequence."""

    top: int
    bottom: int
    prefixes: Sequence[Hashable]
    owner: int | None


_ROOT = _Node(0, 0, (), None)


def two_fattest(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & -(1 << (low ^ high).bit_length() - 1)


class ZFastTrie:
    """A trie that indexes each node by its handle (the prefix at its two-fattest depth) and by its first prefix."""

    def __init__(self) -> None:
        self.by_handle: dict[Hashable, _Node] = {}
        self._by_name: dict[Hashable, _Node] = {}

    def locate(self, prefixes: Sequence[Hashable]) -> Exit:
        node, matched = self._exit_node(prefixes)
        return Exit(matched, node.owner)

    def insert(self, prefixes: Sequence[Hashable], owner: int) -> Exit:
        """Insert the sequence's unmatched suffix as a single edge and return the match found before insertion."""
        node, matched = self._exit_node(prefixes)
        if matched < len(prefixes):
            if matched < node.bottom:
                self._file(node._replace(bottom=matched))
                self._file(node._replace(top=matched))
            self._file(_Node(matched, len(prefixes), prefixes, owner))
        return Exit(matched, node.owner)

    def _file(self, node: _Node) -> None:
        self.by_handle[node.prefixes[two_fattest(node.top, node.bottom) - 1]] = node
        self._by_name[node.prefixes[node.top]] = node

    def _exit_node(self, prefixes: Sequence[Hashable]) -> tuple[_Node, int]:
        """Find the last node the sequence enters and the matched depth using fat binary search.

        If the two-fattest depth of the remaining interval lies in a fully matched node, its prefix is that node's
        handle. Each probe therefore eliminates either all depths through that node's bottom or all from the probe on.
        """
        matched_node, limit = _ROOT, len(prefixes)
        while matched_node.bottom < limit:
            depth = two_fattest(matched_node.bottom, limit)
            node = self.by_handle.get(prefixes[depth - 1])
            if node and _prefixes_match(node.prefixes, prefixes, node.bottom):
                matched_node = node
            else:
                limit = depth - 1
        child = (
            self._by_name.get(prefixes[matched_node.bottom])
            if matched_node.bottom < len(prefixes)
            else None
        )
        if child is None:
            return matched_node, matched_node.bottom
        depths = range(child.top + 1, child.bottom + 1)
        match_length = bisect_left(
            depths,
            True,
            key=lambda depth: not _prefixes_match(child.prefixes, prefixes, depth),
        )
        return child, child.top + match_length


def _prefixes_match(
    stored: Sequence[Hashable], query: Sequence[Hashable], depth: int
) -> bool:
    return depth <= len(query) and stored[depth - 1] == query[depth - 1]
