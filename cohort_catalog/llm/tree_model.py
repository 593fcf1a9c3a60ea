"""A tree-structured conditional random field with exact sum-product inference and gradient-based training.

Each node has a state. All of its features contribute to its unary potential, and the first few also
contribute to the pairwise potential with its parent. Trees are processed in batches, one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class Forest:
    """A batch of trees sharing one node index. Roots have parent -1, a virtual node fixed in state 0."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self.parents = parents
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = np.append(values, 0).astype(np.int64)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums[:-1]

    def inherited(self, flags: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is flagged."""
        propagated = np.append(flags, False)
        for nodes in self.levels:
            propagated[nodes] |= propagated[self.parents[nodes]]
        return propagated[:-1]

    def edge_marginals(self, potentials: np.ndarray) -> np.ndarray:
        """Compute edge marginals from log-potentials. Both are indexed by (parent state, node state, node)."""
        n_states, _, n_nodes = potentials.shape
        child_messages = np.zeros((n_states, n_nodes + 1))
        conditionals = []
        for nodes in reversed(self.levels):
            logits = potentials.take(nodes, axis=2) + child_messages.take(nodes, axis=1)
            max_logit = logits.max(axis=1, keepdims=True)
            exp_logits = np.exp(logits - max_logit)
            normalizer = exp_logits.sum(axis=1, keepdims=True)
            conditionals.append(exp_logits / normalizer)
            for state, message in enumerate((max_logit + np.log(normalizer))[:, 0]):
                np.add.at(child_messages[state], self.parents[nodes], message)

        beliefs = np.zeros((n_states, n_nodes + 1))
        marginals = np.empty_like(potentials)
        beliefs[0, -1] = 1
        for nodes, conditional in zip(self.levels, reversed(conditionals)):
            marginals[:, :, nodes] = joint = (
                beliefs.take(self.parents[nodes], axis=1)[:, None] * conditional
            )
            beliefs[:, nodes] = joint.sum(axis=0)
        return marginals


@dataclass(frozen=True)
class TreeModel:
    """Node weights indexed by (state, feature) and edge weights indexed by (parent state, state, feature).

    `features` always has one row per feature type and one column per node.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray
    n_edge_features: int

    def potentials(self, features: np.ndarray) -> np.ndarray:
        edge_scores = sum(
            self.edge_weights.take(row, axis=2)
            for row in features[: self.n_edge_features]
        )
        return edge_scores + sum(
            self.node_weights.take(row, axis=1) for row in features
        )

    def marginals(self, forest: Forest, features: np.ndarray) -> np.ndarray:
        """Return the marginal probability of each state at each node."""
        return forest.edge_marginals(self.potentials(features)).sum(axis=0)


def fit_tree_model(
    forest: Forest,
    features: np.ndarray,
    states: np.ndarray,
    initial_model: TreeModel,
    steps: int = 40,
    learning_rate: float = 0.1,
    l2_penalty: float = 0.3,
) -> TreeModel:
    """Maximize the L2-regularized log-likelihood of `states` by AdaGrad with momentum. The objective is concave."""
    observed = np.zeros((*initial_model.edge_weights.shape[:2], len(states)))
    observed[np.append(states, 0)[forest.parents], states, np.arange(len(states))] = 1
    weights = [initial_model.node_weights.copy(), initial_model.edge_weights.copy()]
    model = TreeModel(*weights, initial_model.n_edge_features)
    grad_sq_sums = [np.ones_like(weight) for weight in weights]
    velocities = [np.zeros_like(weight) for weight in weights]
    for _ in range(steps):
        edge_residuals = observed - forest.edge_marginals(model.potentials(features))
        grad_inputs = (edge_residuals.sum(axis=0), features), (
            edge_residuals,
            features[: model.n_edge_features],
        )
        for weight, grad_sq_sum, velocity, (residuals, rows) in zip(
            weights, grad_sq_sums, velocities, grad_inputs
        ):
            gradient = -l2_penalty * weight
            for state in np.ndindex(weight.shape[:-1]):
                gradient[state] += sum(
                    np.bincount(row, residuals[state], weight.shape[-1]) for row in rows
                )
            grad_sq_sum += gradient**2
            velocity[:] = 0.8 * velocity + learning_rate * gradient / np.sqrt(
                grad_sq_sum
            )
            weight += velocity
    return model
