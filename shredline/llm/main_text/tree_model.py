"""Tree-structured conditional random field with exact sum-product inference and maximum likelihood training."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shredline.llm.adam import Adam
from shredline.llm.main_text.blocks import Forest
from shredline.llm.main_text.features import node_features
from shredline.llm.main_text.markup import GROUP

BOILERPLATE, WRAPPER, CONTENT = STATES = range(3)


@dataclass(frozen=True)
class ContentModel:
    """Log-potentials of the tree model.

    Attributes:
        weights: Unary log-potentials, indexed by node feature and state.
        coupling: Pairwise log-potentials, indexed by child type (element or text), parent state and child state.
    """

    weights: np.ndarray
    coupling: np.ndarray

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        features, _ = node_features(forest)
        return sum_product(forest, _score_nodes(self.weights, features), self.coupling)[
            :, :, CONTENT
        ].sum(axis=1)


def sum_product(forest: Forest, scores: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Compute the joint marginals over (parent state, node state) for each node.

    Message passing is vectorized over all nodes at the same depth. The upward pass sends each
    subtree's likelihood per parent state to the parent. The downward pass distributes the parent's
    marginals over the child's states. Roots are treated as children of a ``WRAPPER`` node.
    """
    order = np.argsort(forest.depth, kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    parent = inverse_order[forest.parent[order]]
    levels = [
        slice(*bounds)
        for bounds in pairwise([0, *np.cumsum(np.bincount(forest.depth))])
    ]

    beliefs = scores.T.take(order, axis=1).astype(float)
    joint = np.exp(coupling).transpose(1, 2, 0).take(_edge_kinds(forest)[order], axis=2)
    for level in reversed(levels):
        joint[:, :, level] *= np.exp(beliefs[:, level] - beliefs[:, level].max(axis=0))
        messages = joint[:, :, level].sum(axis=1)
        joint[:, :, level] /= messages[:, None]
        for belief, message in zip(beliefs, np.log(messages)):
            np.add.at(belief, parent[level], message)

    marginals = np.zeros_like(beliefs)
    marginals[WRAPPER] = 1
    for level in levels:
        joint[:, :, level] *= marginals.take(parent[level], axis=1)[:, None]
        marginals[:, level] = joint[:, :, level].sum(axis=0)
    return joint.take(inverse_order, axis=2).transpose(2, 0, 1)


def train(
    forest: Forest, main_texts: Sequence[str], steps: int = 80, l2_penalty: float = 0.3
) -> ContentModel:
    """Fit the potentials to pages labelled with their main text, with L2 regularization on the weights."""
    features, num_features = node_features(forest)
    patterns, pattern_ids = np.unique(features, axis=0, return_inverse=True)
    states = _states(forest, main_texts)
    edge_one_hot = np.eye(2).take(_edge_kinds(forest), axis=1)
    parent_states = np.where(forest.depth == 0, WRAPPER, states[forest.parent])
    weights = Adam(np.zeros((num_features, len(STATES))))
    coupling = Adam(np.zeros((2, len(STATES), len(STATES))))
    for learning_rate in np.linspace(0.3, 0, steps, endpoint=False):
        residuals = sum_product(
            forest,
            _score_nodes(weights.value, patterns).take(pattern_ids, axis=0),
            coupling.value,
        )
        residuals[np.arange(len(states)), parent_states, states] -= 1
        pattern_residuals = (
            np.bincount(pattern_ids, column) for column in residuals.sum(axis=1).T
        )
        gradient = [
            np.bincount(
                patterns.ravel(), column.repeat(patterns.shape[1]), num_features
            )
            for column in pattern_residuals
        ]
        weights.descend(
            np.column_stack(gradient) + l2_penalty * weights.value, learning_rate
        )
        coupling.descend(
            np.einsum("kn,npc->kpc", edge_one_hot, residuals), 3 * learning_rate
        )
    return ContentModel(weights.value.astype(np.float32), coupling.value)


def _score_nodes(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return sum(weights.take(column, axis=0) for column in features.T)


def _edge_kinds(forest: Forest) -> np.ndarray:
    return (forest.group == GROUP["text"]).astype(int)


def _states(forest: Forest, main_texts: Sequence[str]) -> np.ndarray:
    """Return each node's ground-truth state. Ancestors of the deepest element with all the content are wrappers."""
    lines = [set(text.split("\n")) - {""} for text in main_texts]
    content_counts = forest.sum_below(
        np.array(
            [text in lines[page] for page, text in zip(forest.pages(), forest.text)]
        )
    )
    states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    has_all_content = (
        content_counts == content_counts[forest.depth == 0][forest.pages()]
    )
    states[
        forest.parent[
            has_all_content
            & (content_counts > 0)
            & (forest.depth > 0)
            & (forest.group != GROUP["text"])
        ]
    ] = WRAPPER
    return states
