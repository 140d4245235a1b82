"""Brute-force reference implementations for validating the library's fitted models."""

import numpy as np


def compute_pca_scores(rows, training_rows=None) -> tuple[np.ndarray, np.ndarray]:
    """Return scores on the leading components that explain over 90% of the variance, and all explained variance ratios."""
    rows = np.asarray(rows)
    training_data = rows if training_rows is None else np.asarray(training_rows)
    mean = training_data.mean(axis=0)
    std = np.where(np.ptp(training_data, axis=0) > 0, training_data.std(axis=0), np.inf)
    _, singular_values, axes = np.linalg.svd(
        (training_data - mean) / std, full_matrices=False
    )
    variance_ratios = singular_values**2 / np.sum(singular_values**2)
    components = [
        axis * np.sign(max(axis, key=abs))
        for axis in axes[: np.argmax(variance_ratios.cumsum() > 0.9) + 1]
    ]
    return (rows - mean) / std @ np.transpose(components), variance_ratios


def assign_nearest_centroid(points: np.ndarray, centroids) -> np.ndarray:
    return np.argmin(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=0
    )


def assert_valid_clustering(points: np.ndarray, cluster_labels: np.ndarray) -> None:
    """Assert three converged clusters, ordered by first coordinate, with inertia close to the best of ten k-means runs."""

    def compute_centroids(labels):
        return np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )

    def compute_inertia(labels):
        return sum(
            np.sum(labels == label) * points[labels == label].var(axis=0).sum()
            for label in np.unique(labels)
        )

    def run_kmeans(seed):
        labels = assign_nearest_centroid(
            points, np.random.default_rng(seed).permutation(points)[:3]
        )
        for _ in range(60):
            labels = assign_nearest_centroid(points, compute_centroids(labels))
        return labels

    centroids = compute_centroids(cluster_labels)
    assert set(cluster_labels) == {0, 1, 2} and np.all(np.diff(centroids[:, 0]) > 0)
    assert np.mean(assign_nearest_centroid(points, centroids) == cluster_labels) >= 0.99
    assert compute_inertia(cluster_labels) <= 1.05 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(10)
    )


def compute_boosted_log_odds(
    features,
    labels,
    n_trees: int,
    max_depth: int,
    learning_rate: float,
    positive_weight: float,
) -> np.ndarray:
    """Return the training rows' log odds from gradient boosting with exact greedy split finding."""
    weights = np.where(labels == 1, positive_weight, 1.0)
    log_odds = np.zeros(len(labels))

    def grow_tree(node_mask, gradients, hessians, remaining_depth):
        def score_node(mask):
            return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

        left_masks = (
            [
                node_mask & (values <= threshold)
                for values in features.T
                for threshold in np.unique(values)
            ]
            if remaining_depth
            else []
        )
        valid_splits = [
            left
            for left in left_masks
            if min(hessians[left].sum(), hessians[node_mask & ~left].sum()) >= 1
        ]
        gains = [
            score_node(left) + score_node(node_mask & ~left) - score_node(node_mask)
            for left in valid_splits
        ]
        if max(gains, default=0) <= 1e-6:
            return (
                node_mask
                * -gradients[node_mask].sum()
                / (hessians[node_mask].sum() + 1)
            )
        left = valid_splits[np.argmax(gains)]
        return sum(
            grow_tree(child_mask, gradients, hessians, remaining_depth - 1)
            for child_mask in (left, node_mask & ~left)
        )

    for _ in range(n_trees):
        probabilities = 1 / (1 + np.exp(-log_odds))
        root_mask = np.ones(len(labels), bool)
        log_odds += learning_rate * grow_tree(
            root_mask,
            weights * (probabilities - labels),
            weights * probabilities * (1 - probabilities),
            max_depth,
        )
    return log_odds
