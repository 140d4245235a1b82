"""Gradient-boosted tree hyperparameters and an array-backed tree ensemble."""

import io
from dataclasses import dataclass

import numpy as np

MAX_DEPTH = 12
# Rows and leaves per scoring batch, sized to keep the working arrays in the CPU cache.
SCORED_ROWS, SCORED_LEAVES = 2**14, 2**9


@dataclass(frozen=True)
class ForestSettings:
    """Boosting hyperparameters, including the per-tree row and column sampling fractions."""

    trees: int = 200
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    seed: int = 42

    def __post_init__(self) -> None:
        rates = (self.learning_rate, self.row_share, self.column_share)
        if (
            self.trees < 1
            or not 1 <= self.depth <= MAX_DEPTH
            or not all(0 < r <= 1 for r in rates)
        ):
            raise ValueError(
                f"Need a tree, a depth from 1 to {MAX_DEPTH}, and rate and shares in (0, 1]: {self}"
            )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags into 64-bit words along the last axis."""
    words = np.zeros((*flags.shape[:-1], (flags.shape[-1] + 63) // 64), np.uint64)
    packed = np.packbits(flags, axis=-1)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def unpack_bits(words: np.ndarray, n_flags: int) -> np.ndarray:
    """Unpack the output of ``pack_bits`` into boolean flags."""
    return np.unpackbits(words.view(np.uint8), axis=-1, count=n_flags).view(bool)


@dataclass(frozen=True, eq=False)
class Forest:
    """An ensemble of complete binary trees, one per array row, whose leaf values sum to the log odds.

    Node 1 is the root. From node i a sample goes to 2i + 1 if its value of ``feature`` exceeds
    ``threshold``, otherwise to 2i. A node that doesn't split has an infinite threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    leaf: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> "Forest":
        """Allocate a forest with no splits, to be populated during training."""
        shape = (n_trees, 2**depth)
        return cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            np.zeros(shape),
        )

    def __getitem__(self, index: slice) -> "Forest":
        """Return a slice of the trees. The first n form the model after n boosting rounds."""
        return Forest(
            self.feature[index],
            self.threshold[index],
            self.gain[index],
            self.leaf[index],
        )

    def log_odds(
        self, features: np.ndarray, base_margin: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Predict each row's log odds by adding its leaf values to ``base_margin`` in tree order."""
        # The trees share a small set of thresholds, so evaluate each distinct split only once per row.
        thresholds = {}
        split_ids = np.zeros(self.feature.shape, np.intp)
        for feature in np.flatnonzero(np.bincount(self.feature.ravel())):
            node_mask = self.feature == feature
            offset = sum(map(len, thresholds.values()))
            thresholds[feature], inverse = np.unique(
                self.threshold[node_mask], return_inverse=True
            )
            split_ids[node_mask] = offset + inverse
        margins = np.zeros(len(features)) + base_margin
        trees_per_batch = max(SCORED_LEAVES // self.leaf.shape[1], 1)
        for start in range(0, len(features) if thresholds else 0, SCORED_ROWS):
            batch, batch_margins = (
                features[start : start + SCORED_ROWS],
                margins[start : start + SCORED_ROWS],
            )
            split_masks = np.vstack(
                [
                    pack_bits(batch[:, n].copy() > values[:, None])
                    for n, values in thresholds.items()
                ]
            )
            for tree in range(0, len(self.leaf), trees_per_batch):
                for leaf_values, leaf_ids in zip(
                    self.leaf[tree:],
                    _traverse_trees(
                        split_ids[tree : tree + trees_per_batch],
                        split_masks,
                        len(batch),
                    ),
                ):
                    batch_margins += leaf_values.take(leaf_ids)
        return margins

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(features))

    def gain_shares(self, n_features: int) -> np.ndarray:
        """Return normalised gain importance per feature, or zeros if there are no splits."""
        gains = np.bincount(self.feature.ravel(), self.gain.ravel(), n_features)
        return gains / (gains.sum() or 1.0)

    def split_counts(self, n_features: int) -> np.ndarray:
        """Count the splits on each feature."""
        return np.bincount(
            self.feature[np.isfinite(self.threshold)], minlength=n_features
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Forest":
        return cls(**np.load(io.BytesIO(content)))


def _traverse_trees(
    split_ids: np.ndarray, split_masks: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each row's leaf index in each tree.

    ``split_ids`` maps each node to a bitmask in ``split_masks`` marking the rows that exceed its threshold.
    """
    n_trees, n_leaves = split_ids.shape
    path = np.zeros((n_trees, n_rows), np.min_scalar_type(n_leaves - 1))
    nodes = np.array([1])
    row_masks = ~np.zeros((1, n_trees, split_masks.shape[1]), np.uint64)
    while True:
        right_masks = split_masks.take(split_ids.T[nodes], axis=0)
        right_masks &= row_masks
        path += path + unpack_bits(np.bitwise_or.reduce(right_masks), n_rows).view(
            np.uint8
        )
        if 2 * len(nodes) == n_leaves:
            return path
        row_masks ^= right_masks
        nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
        row_masks = np.concatenate([row_masks, right_masks])
