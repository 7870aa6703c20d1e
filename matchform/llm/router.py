"""Learn a partitioning of a vector space from a sample (Dong, Indyk, Razenshteyn and Wagner 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax
classifier is then trained to predict the partition distribution of each vector's neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 15
_MAX_IMBALANCE = 1.05
_REFINEMENT_ROUNDS = 12
_EPOCHS, _LEARNING_RATE, _MOMENTUM = 120, 2.0, 0.9


@dataclass(frozen=True)
class Router:
    """A linear classifier that L2-normalises vectors and routes them to partitions."""

    centre: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.biases)

    @property
    def dimensions(self) -> int:
        return len(self.centre)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._logits(vectors).argmax(axis=1)

    def rank(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(-self._logits(vectors), axis=1, kind="stable")

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return (_normalise_vectors(vectors) - self.centre) @ self.weights + self.biases


def fit_router(sample: np.ndarray, n_partitions: int) -> Router:
    """Fit a router on a sample of at least ``n_partitions`` non-zero vectors."""
    if n_partitions == 1:
        return Router(
            np.zeros(sample.shape[1]), np.zeros((sample.shape[1], 1)), np.zeros(1)
        )
    points = _normalise_vectors(sample).astype(np.float32)
    graph = neighbour_graph(points)
    labels = assign_balanced_partitions(points, graph, n_partitions)
    targets = (
        _count_neighbour_votes(graph, labels, n_partitions) / graph.shape[1]
    ).astype(np.float32)

    centre = points.mean(axis=0)
    # Scale to a variance of at most 1 in every direction, so one learning rate suits any dataset.
    scale = max(np.linalg.norm(points - centre, 2) / math.sqrt(len(points)), 1e-6)
    inputs = np.column_stack(
        [(points - centre) / scale, np.ones(len(points), np.float32)]
    )
    weights = np.zeros((inputs.shape[1], n_partitions), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(_EPOCHS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        velocity = _MOMENTUM * velocity - _LEARNING_RATE * (inputs.T @ errors) / len(
            inputs
        )
        weights += velocity
    return Router(centre, weights[:-1] / scale, weights[-1])


def neighbour_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    degree = min(_GRAPH_DEGREE + 1, len(points))
    blocks = np.array_split(points, math.ceil(len(points) / 256))
    return np.vstack(
        [np.argpartition(b @ points.T, -degree)[:, -degree:].copy() for b in blocks]
    )


def assign_balanced_partitions(
    points: np.ndarray, graph: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Assign each point a partition by recursive bisection, then refine by neighbour voting."""
    labels = np.zeros(len(points), np.int64)
    _bisect(points, np.arange(len(points)), range(n_partitions), labels)
    capacity = math.ceil(_MAX_IMBALANCE * len(points) / n_partitions)
    for _ in range(_REFINEMENT_ROUNDS):
        votes = _count_neighbour_votes(graph, labels, n_partitions)
        np.add.at(votes, (graph, labels[:, None]), 1)
        labels = _assign_with_capacity(votes, capacity)
    return labels


def _bisect(
    points: np.ndarray, indices: np.ndarray, partition_ids: range, labels: np.ndarray
) -> None:
    if len(partition_ids) == 1:
        labels[indices] = partition_ids[0]
        return
    centred = points[indices] - points[indices].mean(axis=0)
    axis = centred[0]
    for _ in range(8):
        axis = centred.T @ (centred @ axis)
        axis /= np.linalg.norm(axis) or 1
    ordered = indices[np.argsort(centred @ axis, kind="stable")]
    mid = len(partition_ids) // 2
    split = len(indices) * mid // len(partition_ids)
    _bisect(points, ordered[:split], partition_ids[:mid], labels)
    _bisect(points, ordered[split:], partition_ids[mid:], labels)


def _count_neighbour_votes(
    graph: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Count each point's neighbours per partition."""
    votes = np.zeros((len(graph), n_partitions), np.float32)
    np.add.at(votes, (np.arange(len(graph))[:, None], labels[graph]), 1)
    return votes


def _assign_with_capacity(votes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign points to their top-voted partition with spare capacity, highest vote counts first."""
    labels = np.full(len(votes), -1)
    free_slots = np.full(votes.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        choices = np.where(free_slots > 0, votes[unassigned], -1).argmax(axis=1)
        order = np.lexsort([-votes[unassigned, choices], choices])
        unassigned = unassigned[order]
        choices = choices[order]
        accepted = (
            np.arange(len(choices)) - np.searchsorted(choices, choices)
            < free_slots[choices]
        )
        labels[unassigned[accepted]] = choices[accepted]
        free_slots -= np.bincount(choices[accepted], minlength=len(free_slots))
    return labels


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    # Divide by the largest absolute component first to avoid overflow or underflow when squaring.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
