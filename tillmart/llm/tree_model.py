"""A tree-structured graphical model with sum-product inference.

Every node is in one of three states. Its features define a unary potential for each state, and a pairwise
potential links it to its parent's state. Trees are processed in batches, level by level.

The model is conditional on the page. When a node has many children, each edge has an extra factor that
depends on the parent's state and on the child's subtree: the child's upward message raised to its
weight minus one. This keeps forty comments from counting as forty independent observations. The graph is
still a tree, so its marginals are exact.
"""

from dataclasses import dataclass

import numpy as np

from tillmart.llm.arrays import find_run_starts
from tillmart.llm.fitting import run_adagrad

# A wrapper contains the article and more. Content is all or part of the article. Boilerplate contains none of it.
WRAPPER, CONTENT, BOILERPLATE = range(3)

# Log potential of forbidden transitions. The mask is indexed by parent state, then child state.
_FORBIDDEN_SCORE = -50.0
_TRANSITION_MASK = np.array(
    [[0, 0, 0], [_FORBIDDEN_SCORE, 0, 0], [_FORBIDDEN_SCORE, _FORBIDDEN_SCORE, 0]]
)

# Siblings are strongly correlated, so their total message weight is capped at this value.
_WITNESSES = 6


class Forest:
    """Trees stored as one array of ``parents``, with -1 for a root. Parents come before their children."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, find_run_starts(depths[by_depth])[1:]
        )
        self.message_weights = np.minimum(
            _WITNESSES / np.bincount(parents + 1)[parents + 1], 1
        )[:, None]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def at_or_below(self, mask: np.ndarray) -> np.ndarray:
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parents[level]]
        return mask


@dataclass(frozen=True, eq=False)
class NodeFeatures:
    """Each node's feature indices (``features``) and the type of the edge to its parent (``kinds``)."""

    forest: Forest
    features: np.ndarray
    kinds: np.ndarray


@dataclass(frozen=True, eq=False)
class TreeModel:
    """Log potentials: ``unary[feature, state]`` and ``pairwise[edge_type, parent_state, state]``."""

    unary: np.ndarray
    pairwise: np.ndarray

    def marginals(self, evidence: NodeFeatures) -> np.ndarray:
        """Return each node's marginal state probabilities, given its whole tree."""
        forest = evidence.forest
        conditionals = self._upward(evidence)
        marginals = conditionals[:, WRAPPER].copy()
        for level in forest.levels:
            marginals[level] = np.einsum(
                "np,nps->ns", marginals[forest.parents[level]], conditionals[level]
            )
        return marginals

    def gradient(self, evidence: NodeFeatures, states: np.ndarray) -> "TreeModel":
        """Return the gradient of the negative log likelihood of the true ``states``: expected minus observed counts."""
        forest = evidence.forest
        conditionals = self._upward(evidence)
        nodes = np.arange(len(states))
        parent_states = np.where(forest.parents < 0, WRAPPER, states[forest.parents])
        residuals = np.zeros_like(conditionals)
        residuals[nodes, parent_states] = (
            conditionals[nodes, parent_states] - np.eye(3)[states]
        )
        for level in forest.levels:
            parent_residuals = forest.message_weights[level] * residuals[
                forest.parents[level]
            ].sum(axis=1)
            residuals[level] += parent_residuals[:, :, None] * conditionals[level]
        features = evidence.features.ravel()
        features_per_node = evidence.features.shape[1]
        unary = [
            np.bincount(
                features, np.repeat(residual, features_per_node), len(self.unary)
            )
            for residual in residuals.sum(axis=1).T
        ]
        return TreeModel(
            np.stack(unary, axis=1),
            np.tensordot(np.eye(len(self.pairwise))[evidence.kinds].T, residuals, 1),
        )

    def _upward(self, evidence: NodeFeatures) -> np.ndarray:
        """Pass messages from leaves to roots, and return each node's state distribution given its parent's state."""
        forest = evidence.forest
        beliefs = sum(self.unary[column] for column in evidence.features.T)
        joint = (self.pairwise + _TRANSITION_MASK)[evidence.kinds]
        for level in (*reversed(forest.levels), forest.roots):
            scores = joint[level] + beliefs[level][:, None, :]
            messages = np.logaddexp.reduce(scores, axis=2)
            joint[level] = scores - messages[:, :, None]
            if level is not forest.roots:
                np.add.at(
                    beliefs,
                    forest.parents[level],
                    forest.message_weights[level] * messages,
                )
        return np.exp(joint)


def fit_tree_model(
    examples: list[tuple[NodeFeatures, np.ndarray]],
    num_features: int,
    num_edge_types: int,
    steps: int,
) -> TreeModel:
    """Fit a model by maximising the likelihood of the true states of several forests."""

    def unpack_weights(weights: np.ndarray) -> TreeModel:
        return TreeModel(
            weights[:num_features], weights[num_features:].reshape(num_edge_types, 3, 3)
        )

    def compute_gradient(
        weights: np.ndarray, example: tuple[NodeFeatures, np.ndarray]
    ) -> np.ndarray:
        grad = unpack_weights(weights).gradient(*example)
        return np.concatenate((grad.unary, grad.pairwise.reshape(-1, 3))) / len(
            example[0].forest.roots
        )

    return unpack_weights(
        run_adagrad(
            compute_gradient,
            np.zeros((num_features + 3 * num_edge_types, 3)),
            examples,
            steps,
            rate=0.3,
        )
    )
