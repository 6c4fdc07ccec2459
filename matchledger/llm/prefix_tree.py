"""Jaccard similarity self-join of one block of sets, using a prefix tree.

Token ids follow a global order, most frequent first, so that similar sets share long prefixes.
All sets probe the tree in a single traversal: at each node, the remaining candidates accumulate
their overlap with its edge, computed once for all the sets in its subtree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from matchledger.llm.arrays import lengths_to_offsets, parent_indices, find_runs


@dataclass
class Node:
    """A range ``[first, end)`` of the sorted sets that share a prefix.

    ``edge`` holds the shared tokens after the parent's prefix, and ``longest_rest`` is the length
    of the longest remaining suffix. A leaf represents a single set.
    """

    first: int
    end: int
    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    children: list[Node] = field(default_factory=list)


class PrefixTree:
    """A prefix tree over one or more sets, each an ascending array of token ids.

    ``sizes`` are the sets' true sizes, so tokens unique to one set can be omitted.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        sort_keys = [tokens.astype(">u4").tobytes() for tokens in sets]
        self._numbers = np.array(sorted(range(len(sets)), key=sort_keys.__getitem__))
        self._sets = [sets[idx] for idx in self._numbers]
        self._sizes = sizes[self._numbers].astype(np.int64)
        self._lengths = np.array([len(tokens) for tokens in self._sets])
        self.root = self._grow()

        # Store the probing sets as bitmaps, with a cumulative token count for each 64-bit word.
        tokens = np.concatenate(self._sets)
        set_idx = parent_indices(lengths_to_offsets(self._lengths))
        self._bitmaps = np.zeros(
            (tokens.max(initial=0) // 64 + 1, len(sets)), np.uint64
        )
        np.add.at(
            self._bitmaps.reshape(-1),
            tokens // 64 * len(sets) + set_idx,
            _token_bitmasks(tokens),
        )
        self._up_to = np.bitwise_count(self._bitmaps).cumsum(axis=0, dtype=np.int32)

    def similar(self, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, matches, overlaps) at similarity >= ``percent``, each pair once."""
        all_indices = np.arange(len(self._sets))
        stack = [(self.root, all_indices, np.zeros_like(all_indices), self._lengths)]
        while stack:
            node, probes, overlaps, remaining = stack.pop()
            # Each pair is found from its earlier set, so later sets can skip this subtree.
            earlier = slice(probes.searchsorted(node.end - 1))
            probes = probes[earlier]
            overlaps = overlaps[earlier]
            remaining = remaining[earlier]
            if len(node.edge) and len(probes):
                overlaps = overlaps + self._overlaps(probes, node.edge)
                remaining = self._tokens_after(probes, int(node.edge[-1]))
            max_overlap = overlaps + np.minimum(remaining, node.longest_rest)
            min_union = self._sizes[probes] + np.maximum(
                node.smallest_size - max_overlap, 0
            )
            viable = 100 * max_overlap >= percent * min_union
            if not viable.any():
                continue
            if not node.children:
                yield self._numbers[node.first], self._numbers[
                    probes[viable]
                ], overlaps[viable]
            child_state = probes[viable], overlaps[viable], remaining[viable]
            stack.extend((child, *child_state) for child in node.children)

    def _grow(self) -> Node:
        lcp = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._sets)], np.int64
        )
        roots: list[Node] = []
        stack = [(roots, 0, len(self._sets), 0)]
        while stack:
            siblings, first, end, parent_depth = stack.pop()
            node_lcp = lcp[first : end - 1]
            depth = node_lcp.min(initial=self._lengths[first])
            max_suffix = self._lengths[first:end].max() - depth
            min_size = self._sizes[first:end].min()
            node = Node(
                first, end, self._sets[first][parent_depth:depth], max_suffix, min_size
            )
            siblings.append(node)
            if len(node_lcp):
                splits = [first, *(first + 1 + np.flatnonzero(node_lcp == depth)), end]
                stack.extend(
                    (node.children, *bounds, depth) for bounds in pairwise(splits)
                )
        return roots[0]

    def _overlaps(self, probes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        starts, _ = find_runs(edge // 64)
        masks = np.add.reduceat(_token_bitmasks(edge), starts)[:, None]
        shared = self._bitmaps[edge[starts, None] // 64, probes] & masks
        return np.bitwise_count(shared).sum(axis=0, dtype=np.int64)

    def _tokens_after(self, probes: np.ndarray, token: int) -> np.ndarray:
        word, bit = divmod(token, 64)
        remaining_in_word = np.bitwise_count(self._bitmaps[word, probes] >> bit >> 1)
        return self._lengths[probes] - self._up_to[word, probes] + remaining_in_word


def _token_bitmasks(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens % 64).astype(np.uint64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    return int(np.append(left[:min_length] != right[:min_length], True).argmax())
