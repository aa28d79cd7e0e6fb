"""A conditional random field on trees, with exact inference by sum-product message passing.

Node potentials depend on node features, and edge potentials on the parent and child states.
Inference is vectorised across trees, one level at a time, avoiding recursion and per-node loops.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Trees whose nodes are numbered in document order. A root's parent is -1."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        order = np.argsort(self.depths, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.depths))[:-1])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        totals = values.astype(float)
        for nodes in reversed(self.levels[1:]):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def within(self, flags: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that are flagged or have a flagged ancestor."""
        mask = flags.copy()
        for nodes in self.levels[1:]:
            mask[nodes] |= mask[self.parents[nodes]]
        return mask


@dataclass(frozen=True)
class FeaturizedForest:
    """A forest with a row of ``features`` per node and the type of each node's parent edge."""

    forest: Forest
    features: np.ndarray
    edge_kinds: np.ndarray


class Marginals(NamedTuple):
    """Each node's marginal state distribution and joint (parent, child) state distribution."""

    states: np.ndarray
    edges: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeCRF:
    """Log potentials: ``node_weights[feature, state]``, ``edge_weights[kind, parent, child]``."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def node_potentials(self, inputs: FeaturizedForest) -> np.ndarray:
        return (inputs.features @ self.node_weights.astype(np.float32)).astype(float)

    def marginals(self, inputs: FeaturizedForest) -> Marginals:
        parents, (roots, *levels) = inputs.forest.parents, inputs.forest.levels
        beliefs = self.node_potentials(inputs)
        edge_probs = np.zeros((len(parents), *self.edge_weights.shape[1:]))
        # Upward pass: each child sends its subtree's log score for every parent state.
        for nodes in reversed(levels):
            scores = (
                self.edge_weights[inputs.edge_kinds[nodes]] + beliefs[nodes, None, :]
            )
            message, edge_probs[nodes] = _logsumexp_and_softmax(scores)
            np.add.at(beliefs, parents[nodes], message)
        # Downward pass: the parent's marginal propagates evidence from the rest of the tree.
        node_probs = np.zeros_like(beliefs)
        log_partitions, node_probs[roots] = _logsumexp_and_softmax(beliefs[roots])
        for nodes in levels:
            edge_probs[nodes] *= node_probs[parents[nodes], :, None]
            node_probs[nodes] = edge_probs[nodes].sum(axis=1)
        return Marginals(node_probs, edge_probs, log_partitions.sum())


def fit_crf(
    inputs: FeaturizedForest,
    labels: np.ndarray,
    edge_shape: tuple[int, int, int],
    l2_penalty: float = 0.5,
    unary_loss_weight: float = 0.2,
    max_iter: int = 150,
) -> TreeCRF:
    """Fit a CRF by maximising the L2-penalised log-likelihood of the labels, which is concave.

    The log-likelihood gradient is the observed minus the expected feature counts. A node-only
    term, weighted by ``unary_loss_weight``, makes each node's features predictive on their own.
    Otherwise a small bias, summed over more siblings than seen in training, could flip them all.
    """
    num_edge_kinds, num_states, _ = edge_shape
    features = inputs.features
    parents = inputs.forest.parents
    edge_kind_mask = np.eye(num_edge_kinds)[inputs.edge_kinds].T * (parents >= 0)

    def count_features(node_probs: np.ndarray, edge_probs: np.ndarray) -> np.ndarray:
        node_counts = features.T @ node_probs.astype(features.dtype)
        return np.concatenate(
            [node_counts, np.tensordot(edge_kind_mask, edge_probs, axes=1)], axis=None
        )

    def build_crf(weights: np.ndarray) -> TreeCRF:
        node_weights, edge_weights = np.split(weights, [features.shape[1] * num_states])
        return TreeCRF(
            node_weights.reshape(-1, num_states), edge_weights.reshape(edge_shape)
        )

    one_hot = np.eye(num_states)[labels]
    observed_counts = count_features(
        one_hot, one_hot[parents, :, None] * one_hot[:, None, :]
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        node_probs, edge_probs, log_partition = build_crf(weights).marginals(inputs)
        potentials = build_crf(weights).node_potentials(inputs)
        unary_log_partitions, unary_probs = _logsumexp_and_softmax(potentials)
        loss = (
            log_partition
            - observed_counts @ weights
            + l2_penalty / 2 * weights @ weights
        )
        loss += unary_loss_weight * (
            unary_log_partitions.sum() - (potentials * one_hot).sum()
        )
        expected_counts = count_features(
            node_probs + unary_loss_weight * (unary_probs - one_hot), edge_probs
        )
        return loss, expected_counts - observed_counts + l2_penalty * weights

    return build_crf(
        _minimise_lbfgs(
            compute_loss_and_gradient, 1 / np.sqrt(observed_counts + 10), max_iter
        )
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    scales: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS from zero with a backtracking line search.

    ``scales`` is a preconditioner that approximates the diagonal of the inverse Hessian.
    """
    weights = np.zeros(len(scales))
    history = deque(maxlen=50)
    loss, grad = loss_fn(weights)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (grad / np.abs(grad).sum(), grad)
        direction = (
            direction * scales * (step @ grad_diff) / (grad_diff @ (scales * grad_diff))
        )
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        for step in (direction / 2**halvings for halvings in range(10)):
            next_loss, next_grad = loss_fn(weights + step)
            if next_loss < loss and step @ (next_grad - grad) > 0:
                break
        else:
            return weights
        history.append((step, next_grad - grad))
        weights = weights + step
        loss = next_loss
        grad = next_grad
    return weights


def _logsumexp_and_softmax(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-sum-exp and softmax of ``scores`` along the last axis."""
    max_score = reduce(np.maximum, np.moveaxis(scores, -1, 0))
    exp_scores = np.exp(scores - max_score[..., None])
    total = reduce(np.add, np.moveaxis(exp_scores, -1, 0))
    return np.log(total) + max_score, exp_scores / total[..., None]
