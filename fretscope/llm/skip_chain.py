"""A skip-chain conditional random field (Sutton and McCallum, 2004), decoded by loopy belief propagation.

Score arrays have one row per label and one column per node or edge.
"""

from dataclasses import dataclass

import numpy as np

from fretscope.llm.arrays import search_sorted
from fretscope.llm.fitting import minimize_adagrad

# A fixed iteration count keeps a document's labels independent of the other documents in its batch.
_PROPAGATION_ITERATIONS = 6

# Minimum number of occurrences for a feature to get a weight, and the feature dropout rate during training.
_MIN_FEATURE_COUNT = 3
_DROPOUT = 0.3

NO_FEATURE = 0


@dataclass(frozen=True)
class ChainGraph:
    """Node evidence (one column of hashed features or scores per node) and the edge endpoints for each edge type.

    Each chain edge type has a potential for every label pair. Each skip edge type has a single potential for label
    agreement, so that frequent mentions do not bias a node towards any label.
    """

    evidence: np.ndarray
    chains: list[tuple[np.ndarray, np.ndarray]]
    skips: list[tuple[np.ndarray, np.ndarray]]

    @property
    def edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        return self.chains + self.skips


@dataclass(frozen=True)
class SkipChainCRF:
    """Sorted feature hashes, their weights (plus a final zero column for unknown features) and edge potentials."""

    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: ChainGraph,
        labels: np.ndarray,
        n_labels: int,
        steps: int = 60,
        penalty: float = 0.1,
    ):
        """Maximise the regularised likelihood, using beliefs to approximate the exact marginals.

        Each step applies feature dropout so that the model can rely on general features when specific ones are unknown.
        """
        features, counts = np.unique(graph.evidence, return_counts=True)
        features = features[(counts >= _MIN_FEATURE_COUNT) & (features != NO_FEATURE)]
        rng = np.random.default_rng(0)
        all_indices = _lookup_feature_indices(features, graph.evidence)
        one_hot = np.eye(n_labels)[:, labels]
        observed = np.array(
            [one_hot[:, first] @ one_hot[:, second].T for first, second in graph.edges]
        )

        def compute_gradients(
            weights: np.ndarray, potentials: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            indices = np.where(
                rng.random(all_indices.shape, np.float32) < _DROPOUT,
                len(features),
                all_indices,
            )
            beliefs, messages = propagate_beliefs(
                _node_scores(weights, indices), graph, potentials
            )
            errors = _softmax(beliefs) - one_hot
            weight_grads = [
                np.bincount(
                    indices.ravel(), np.tile(error, len(indices)), len(features) + 1
                )
                for error in errors
            ]
            is_known = np.arange(len(features) + 1) < len(features)
            potential_grads = (
                _expected_pair_counts(beliefs, messages, graph, potentials) - observed
            )
            for skip_grad in potential_grads[len(graph.chains) :]:
                skip_grad[:] = skip_grad.trace() * np.eye(n_labels)
            return np.array(weight_grads) * is_known, potential_grads

        return cls(
            features,
            *minimize_adagrad(
                compute_gradients,
                [(n_labels, len(features) + 1), observed.shape],
                steps,
                penalty,
            )
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the unary score of each label at each node."""
        return _node_scores(
            self.weights, _lookup_feature_indices(self.features, features)
        ).astype(np.float32)

    def marginals(self, graph: ChainGraph) -> np.ndarray:
        """Return the approximate label probabilities at each node. `graph.evidence` must be the output of `scores`."""
        return _softmax(propagate_beliefs(graph.evidence, graph, self.potentials)[0])


def propagate_beliefs(
    scores: np.ndarray, graph: ChainGraph, potentials: np.ndarray
) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """Run sum-product. Return the log beliefs and, per edge type, log messages to the first and second endpoints."""
    beliefs = scores.astype(np.float32)
    messages = [
        [np.zeros((len(scores), len(nodes)), np.float32) for nodes in endpoints]
        for endpoints in graph.edges
    ]
    factors = np.exp(potentials).astype(np.float32)
    for _ in range(_PROPAGATION_ITERATIONS):
        for endpoints, factor, incoming in zip(graph.edges, factors, messages):
            for source, target, transition in ((0, 1, factor.T), (1, 0, factor)):
                message = np.log(
                    transition
                    @ _softmax(
                        beliefs.take(endpoints[source], axis=1) - incoming[source]
                    )
                )
                for belief, delta in zip(beliefs, message - incoming[target]):
                    np.add.at(belief, endpoints[target], delta)
                incoming[target] = message
    return beliefs, messages


def _expected_pair_counts(
    beliefs: np.ndarray, messages: list, graph: ChainGraph, potentials: np.ndarray
) -> np.ndarray:
    """Return the expected count of each label pair for each edge type."""
    expected = np.exp(potentials)
    for endpoints, factor, incoming in zip(graph.edges, expected, messages):
        first, second = (
            _softmax(beliefs[:, nodes] - message)
            for nodes, message in zip(endpoints, incoming)
        )
        factor *= (first / (first * (factor @ second)).sum(axis=0)) @ second.T
    return expected


def _lookup_feature_indices(
    known_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    positions, is_known = search_sorted(known_features, features)
    return np.where(is_known, positions, len(known_features))


def _node_scores(weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    return np.array(
        [label_weights.take(feature_indices).sum(axis=0) for label_weights in weights]
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)
