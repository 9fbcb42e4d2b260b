"""A binary conditional random field (CRF) over a forest, with exact inference.

A node in state 1 adds ``features @ unary`` to a labelling's log-potential. Each parent-child edge
adds ``pairwise[edge_kind, parent_state, child_state]``.
"""

from typing import NamedTuple

import numpy as np

from onsetflow.llm import arrays


class Trees(NamedTuple):
    """Per-node arrays for a forest. Roots have depth 0, and their parent index is ignored."""

    features: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray

    @classmethod
    def concatenate(cls, parts: list["Trees"]) -> "Trees":
        offsets = arrays.lengths_to_offsets([len(part.parents) for part in parts])
        features, parents, depths, edge_kinds = map(np.concatenate, zip(*parts))
        return cls(
            features,
            parents + np.repeat(offsets[:-1], np.diff(offsets)),
            depths,
            edge_kinds,
        )


class Potentials(NamedTuple):
    unary: np.ndarray
    pairwise: np.ndarray


def marginals(trees: Trees, potentials: Potentials) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's marginal probability of state 1 and its joint marginal with its parent.

    Runs upward and downward sum-product passes, processing one level of all trees at a time.
    """
    by_depth = np.argsort(trees.depths, kind="stable")
    levels = np.split(by_depth, arrays.runs(trees.depths[by_depth])[1:-1])[1:]
    edge_potentials = potentials.pairwise[trees.edge_kinds]
    inside, upward, outside = np.zeros((3, len(trees.parents), 2))
    inside[:, 1] = trees.features @ potentials.unary

    for nodes in reversed(levels):
        upward[nodes] = np.logaddexp.reduce(
            edge_potentials[nodes] + inside[nodes, None, :], axis=2
        )
        np.add.at(inside, trees.parents[nodes], upward[nodes])

    joint = np.zeros_like(edge_potentials)
    for nodes in levels:
        parents = trees.parents[nodes]
        cavity_beliefs = inside[parents] + outside[parents] - upward[nodes]
        joint[nodes] = cavity_beliefs[:, :, None] + edge_potentials[nodes]
        outside[nodes] = np.logaddexp.reduce(joint[nodes], axis=1)

    beliefs = inside + outside
    log_partition = np.logaddexp(*beliefs.T)
    joint[trees.depths == 0] = -np.inf
    joint = np.exp(joint + inside[:, None, :] - log_partition[:, None, None])
    return np.exp(beliefs[:, 1] - log_partition), joint


def fit_potentials(
    trees: Trees,
    states: np.ndarray,
    prior: Potentials,
    precision: float,
    steps: int = 100,
) -> Potentials:
    """Maximise the likelihood of ``states`` under a Gaussian prior, using Rprop."""
    has_parent = trees.depths > 0
    observed_counts = np.zeros_like(prior.pairwise)
    pairwise_idx = (
        trees.edge_kinds[has_parent],
        states[trees.parents[has_parent]],
        states[has_parent],
    )
    np.add.at(observed_counts, pairwise_idx, 1)
    kind_one_hot = np.eye(len(prior.pairwise))[trees.edge_kinds]

    def unflatten(values: np.ndarray) -> Potentials:
        unary, pairwise = np.split(values, [len(prior.unary)])
        return Potentials(unary, pairwise.reshape(prior.pairwise.shape))

    prior_mean = np.append(prior.unary, prior.pairwise)
    weights = prior_mean.copy()
    step_sizes = np.full(len(prior_mean), 0.1)
    prev_sign = np.zeros(len(prior_mean))
    for _ in range(steps):
        node_probs, joint = marginals(trees, unflatten(weights))
        gradient = np.append(
            (states - node_probs) @ trees.features,
            observed_counts - np.tensordot(kind_one_hot.T, joint, 1),
        )
        sign = np.sign(gradient - precision * (weights - prior_mean))
        sign_changed = sign * prev_sign < 0
        step_sizes *= np.where(
            sign_changed, 0.5, np.where(sign * prev_sign > 0, 1.2, 1.0)
        )
        prev_sign = np.where(sign_changed, 0.0, sign)
        weights += prev_sign * np.minimum(step_sizes, 1.0)
    return unflatten(weights)
