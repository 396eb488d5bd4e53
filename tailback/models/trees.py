"""Random forest settings and vectorized traversal of a task's bounded subset of a forest.

Nodes use binary heap indexing: the root is 0 and the children of ``n`` are ``2n+1`` and ``2n+2``.
Subtrees can therefore be grown independently and merged without renumbering.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tailback.errors import InvalidSetting, ModelMismatch

NODE_SCHEMA = pa.schema(
    [
        (name, pa.int32())
        for name in ("tree_no", "node_no", "left_no", "right_no", "input_no")
    ]
    + [(name, pa.float64()) for name in ("threshold", "node_value")]
)

# Split thresholds are multiples of 1 / BINS, chosen using targets quantized to 1 / LABEL_STEPS.
# Leaves store the mean of the exact targets. Each example is sampled at most MAX_DRAWS times.
BINS, LABEL_STEPS, MAX_DRAWS = 64, 65_535, 15
MAX_TASK_EXAMPLES = 100_000

# Sized to keep the working arrays in the CPU cache; these do not affect results.
_SCORING_BATCH_SIZE = 512
_ARRAY_ELEMENTS = 24_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. All features are considered at every split.

    A subtree with at most ``task_examples`` examples is grown in one task, with identical results.
    """

    trees: int = 200
    max_depth: int = 20
    min_split: int = 5
    min_leaf: int = 2
    seed: int = 42
    task_examples: int = 65_536

    def __post_init__(self):
        in_range = (
            0 <= self.max_depth <= 30 and 0 <= self.task_examples <= MAX_TASK_EXAMPLES
        )
        if self.trees < 1 or self.min_leaf < 1 or not in_range:
            raise InvalidSetting(f"unusable forest settings: {self}")

    @property
    def first_deepest_node(self) -> int:
        """The heap index of the first node at ``max_depth``."""
        return 2**self.max_depth - 1

    def may_split(
        self, node: int | np.ndarray, num_examples: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether a node's depth and example count allow a split."""
        return (num_examples >= self.min_split) & (node < self.first_deepest_node)


class LinkedTrees(NamedTuple):
    """A node table stored as arrays for index-based traversal. Leaves point to themselves."""

    roots: np.ndarray
    children: np.ndarray
    is_leaf: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> LinkedTrees:
        """Build from a node table with any row order and numbering, provided each root is node 0."""
        tree, node, left, right, input_no, threshold, value = (
            nodes[name].to_numpy() for name in NODE_SCHEMA.names
        )
        is_leaf = left < 0
        tree_keys = tree.astype(np.int64) << 32
        keys = tree_keys + node
        child_keys = (tree_keys + np.where(is_leaf, node, [left, right])).T.ravel()
        order = np.argsort(keys)
        children = order[
            np.searchsorted(keys[order], child_keys).clip(max=len(keys) - 1)
        ]
        if (keys[children] != child_keys).any():
            raise ModelMismatch("a node names a child that the forest does not hold")
        roots = order[node[order] == 0]
        feature_idx = np.where(is_leaf, 0, input_no).astype(np.int64)
        return cls(roots, children, is_leaf, feature_idx, threshold, value)

    def leaf_sums(self, inputs: np.ndarray) -> np.ndarray:
        """Sum each row's leaf values across all trees, accumulating in tree order."""
        sums = np.zeros(len(inputs))
        for start in range(0, len(inputs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            trees_per_chunk = _ARRAY_ELEMENTS // len(inputs[batch])
            for tree in range(0, len(self.roots), trees_per_chunk):
                for values in self._leaf_values(
                    self.roots[tree : tree + trees_per_chunk], inputs[batch]
                ):
                    sums[batch] += values
        return sums

    def split_gains(self, inputs: np.ndarray) -> np.ndarray:
        """Return, per feature, the sum of squared prediction changes caused by its splits."""
        num_rows, num_features = inputs.shape
        gains = np.zeros(num_features)
        for root in self.roots:
            offsets = np.arange(num_rows) * num_features
            node_idx = np.full(num_rows, root)
            while len(node_idx):
                child_idx = self._step_down(inputs, offsets, node_idx)
                delta = self.value.take(child_idx) - self.value.take(node_idx)
                gains += np.bincount(
                    self.input_no.take(node_idx), delta * delta, num_features
                )
                non_leaf = np.flatnonzero(~self.is_leaf.take(child_idx))
                offsets = offsets[non_leaf]
                node_idx = child_idx[non_leaf]
        return gains

    def _leaf_values(self, roots: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value for each root and row, with shape ``(len(roots), len(inputs))``."""
        num_rows, num_features = inputs.shape
        leaf_idx = np.repeat(roots, num_rows)
        active = np.arange(len(leaf_idx))
        node_idx = leaf_idx
        offsets = np.tile(np.arange(num_rows) * num_features, len(roots))
        while len(active):
            # A few no-op steps at a leaf are cheaper than checking for finished rows at every step.
            for _ in range(4):
                node_idx = self._step_down(inputs, offsets, node_idx)
            leaf_idx[active] = node_idx
            non_leaf = np.flatnonzero(~self.is_leaf.take(node_idx))
            active = active[non_leaf]
            node_idx = node_idx[non_leaf]
            offsets = offsets[non_leaf]
        return self.value.take(leaf_idx).reshape(-1, num_rows)

    def _step_down(
        self, inputs: np.ndarray, offsets: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        values = inputs.take(offsets + self.input_no.take(node_idx))
        return self.children.take(
            2 * node_idx + (values > self.threshold.take(node_idx))
        )
