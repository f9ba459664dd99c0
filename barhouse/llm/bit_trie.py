"""Self-join a binary trie of 64-bit keys within a single task to find keys within a small Hamming distance.

Nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its prefixes exceeds the error
budget. The budget can grow with depth. Split a key into d + 1 blocks. If two keys differ in at most d bits, there is a
starting block such that, in cyclic order, their first n blocks differ in fewer than n bits for every n (the cycle
lemma of Dvoretzky and Motzkin). The budget can therefore start at 0 and increase by one per block, provided that the
join is run for each of the d + 1 rotations that start at a block boundary.
"""

import numpy as np

KEY_BITS = 64

_PAIRS_PER_STEP = 1 << 15
_PREFIX_MASKS = np.array(
    [(1 << KEY_BITS) - (1 << KEY_BITS - depth) for depth in range(KEY_BITS + 1)],
    np.uint64,
)
_POWERS = np.uint64(1) << np.arange(KEY_BITS, dtype=np.uint64)


def rotations(max_distance: int) -> list[int]:
    """Return the left rotation, in bits, to apply to the keys for each trie join."""
    return [KEY_BITS * block // (max_distance + 1) for block in range(max_distance + 1)]


def error_budgets(max_distance: int) -> list[int]:
    """Return the maximum Hamming distance allowed between prefixes at each depth from 0 to 64."""
    return [
        max(depth * (max_distance + 1) - 1, 0) // KEY_BITS
        for depth in range(KEY_BITS + 1)
    ]


class BitTrie:
    """A path-compressed binary trie over sorted, distinct keys.

    Node 0 is the root. A node covers the keys from ``first`` through ``last``, which share ``depth`` leading bits. An
    internal node has the children ``child`` and ``child + 1``. Leaves have depth 64.
    """

    def __init__(self, keys: np.ndarray):
        first = np.array([0])
        last = np.array([len(keys) - 1])
        levels = []
        node_count = 0
        while len(first):
            depth = KEY_BITS - np.searchsorted(
                _POWERS, keys[first] ^ keys[last], "right"
            )
            is_internal = depth < KEY_BITS
            node_count = node_count + len(first)
            levels.append(
                (first, last, depth, node_count + 2 * np.cumsum(is_internal) - 2)
            )
            first = first[is_internal]
            last = last[is_internal]
            split = np.searchsorted(
                keys, keys[last] & _PREFIX_MASKS[depth[is_internal] + 1]
            )
            first = np.column_stack([first, split]).ravel()
            last = np.column_stack([split - 1, last]).ravel()
        self.first, self.last, self.depth, self.child = map(
            np.concatenate, zip(*levels)
        )
        self._prefix = keys[self.first]

    def compare(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node pair's minimum depth and the Hamming distance between its prefixes at that depth."""
        (left, right), depth = self._prefix[pairs], self.depth[pairs].min(axis=0)
        return depth, np.bitwise_count((left ^ right) & _PREFIX_MASKS[depth])

    def descend(self, pairs: np.ndarray) -> np.ndarray:
        """Expand the shallower node of each pair into its children. A node paired with itself yields three pairs."""
        is_self_pair = pairs[0] == pairs[1]
        left = self.child[pairs[0, is_self_pair]]
        cross = pairs[:, ~is_self_pair]
        shallower, deeper = np.where(
            self.depth[cross[0]] <= self.depth[cross[1]], cross, cross[::-1]
        )
        child = self.child[shallower]
        return np.hstack(
            [
                (left, left + 1),
                (child, deeper),
                (child + 1, deeper),
                (left, left),
                (left + 1, left + 1),
            ]
        )


class _UnionFind:
    """Disjoint sets over a trie's key indices. ``leader`` maps each index to the smallest index in its set."""

    def __init__(self, size: int):
        self.leader = np.arange(size)
        self._stretch = np.arange(size)

    def unite(self, edges: np.ndarray) -> None:
        while (
            edges := self.leader[
                edges[:, self.leader[edges[0]] != self.leader[edges[1]]]
            ]
        ).size:
            np.minimum.at(self.leader, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(
                grandparents := self.leader[self.leader], self.leader
            ):
                self.leader = grandparents
            self._stretch = np.cumsum(np.diff(self.leader, prepend=0) != 0)

    def are_one(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return whether all indices in each pair of ranges belong to the same set."""
        is_uniform = self._stretch[first] == self._stretch[last]
        return (
            is_uniform[0]
            & is_uniform[1]
            & (self.leader[first[0]] == self.leader[first[1]])
        )


def find_spanning_edges(
    keys: np.ndarray, sibling_keys: np.ndarray | None, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join one subtree's unsigned ``keys`` with themselves, or with the ``sibling_keys`` of a sibling subtree.

    Returns edges as two arrays: keys, and for each a smaller key in the same connected component of matches within the
    error budget. Node pairs whose keys are all connected already are skipped, so a dense component costs far less than
    an all-pairs comparison. The traversal is depth-first over bounded batches of pairs.
    """
    keys = np.sort(
        keys if sibling_keys is None else np.concatenate([keys, sibling_keys])
    )
    trie = BitTrie(keys)
    components = _UnionFind(len(keys))
    budgets = np.array(error_budgets(max_distance))
    stack = [np.array([[0], [0]] if sibling_keys is None else [[1], [2]])]
    while stack:
        pairs = stack.pop()
        depth, distances = trie.compare(pairs)
        within_budget = distances <= budgets[depth]
        components.unite(trie.first[pairs[:, within_budget & (depth == KEY_BITS)]])
        pairs = pairs[:, within_budget & (depth < KEY_BITS)]
        children = trie.descend(
            pairs[:, ~components.are_one(trie.first[pairs], trie.last[pairs])]
        )
        stack += (
            children[:, i : i + _PAIRS_PER_STEP]
            for i in range(0, children.shape[1], _PAIRS_PER_STEP)
        )
    non_roots = np.flatnonzero(components.leader != np.arange(len(keys)))
    return keys[non_roots], keys[components.leader[non_roots]]
