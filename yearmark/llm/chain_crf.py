"""A linear-chain conditional random field with two labels.

Based on Lafferty, McCallum and Pereira (2001). An item's feature weights sum to its emission score
for label 1. Each pair of adjacent labels also has a transition weight, which depends on the step
type between the items.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np

from yearmark.llm.arrays import lengths_to_bounds, bounds_to_parent_indices

ITERATIONS = 120
LEARNING_RATE = 0.25
# Adam's decay rates for the first and second moments of the gradient (beta1 and beta2).
MOMENTUM, MEMORY = 0.8, 0.9


class Chain(NamedTuple):
    """A labelled sequence with each item's feature names, incoming step type and label."""

    features: Sequence[Sequence[str]]
    steps: Sequence[int]
    labels: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    """A fitted CRF with feature ``weights`` and ``transitions[step][previous label][label]``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], steps: Sequence[int]
    ) -> list[bool]:
        """Return the most likely labels using Viterbi. Label 0 is the start state and wins ties."""
        score0, score1, backpointers = 0.0, -np.inf, []
        for names, step in zip(features, steps):
            (t00, t01), (t10, t11) = self.transitions[step]
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            emission = sum(self.weights.get(name, 0.0) for name in names)
            score0, score1 = (
                max(score0 + t00, score1 + t10),
                max(score0 + t01, score1 + t11) + emission,
            )
        labels = [score1 > score0]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[-2::-1]


def fit_chains(chains: Sequence[Chain], n_steps: int, l2: float = 0.1) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with Adam."""
    items = [names for sequence in chains for names in sequence.features]
    names, columns = np.unique([*chain.from_iterable(items)], return_inverse=True)
    rows = bounds_to_parent_indices(lengths_to_bounds([len(item) for item in items]))
    bounds = lengths_to_bounds(
        [len(sequence.labels) for sequence in chains if sequence.labels]
    )
    steps = np.array([step for sequence in chains for step in sequence.steps])
    labels = np.array(
        [label for sequence in chains for label in sequence.labels], dtype=int
    )
    prev_labels = np.roll(labels, 1)
    prev_labels[bounds[:-1]] = 0
    observed = np.eye(4)[2 * prev_labels + labels].reshape(-1, 2, 2)

    params = np.zeros(len(names) + 4 * n_steps)
    weights = params[: len(names)]
    transitions = params[len(names) :].reshape(n_steps, 2, 2)
    moment1 = np.zeros_like(params)
    moment2 = np.zeros_like(params)
    for iteration in range(ITERATIONS):
        potentials = transitions[steps]
        potentials[:, :, 1] += np.bincount(rows, weights[columns], len(items))[:, None]
        residuals = observed - pairwise_marginals(potentials, bounds)
        feature_grads = np.bincount(columns, residuals[:, :, 1].sum(axis=1)[rows])
        transition_grads = [
            residuals[steps == step].sum(axis=0).ravel() for step in range(n_steps)
        ]
        gradient = np.concatenate([feature_grads, *transition_grads]) - l2 * params
        moment1 += (1 - MOMENTUM) * (gradient - moment1)
        moment2 += (1 - MEMORY) * (gradient**2 - moment2)
        params += (
            LEARNING_RATE
            * (1 - iteration / ITERATIONS)
            * moment1
            / (np.sqrt(moment2) + 1e-9)
        )
    return ChainModel(dict(zip(names.tolist(), weights.tolist())), transitions.tolist())


def pairwise_marginals(potentials: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the marginal probability of each (previous label, label) pair for every item.

    Runs the forward-backward algorithm on log ``potentials``, vectorised across all chains.
    """
    lengths = np.diff(bounds)
    forward = np.tile([0.0, -np.inf], (len(potentials), 1))
    backward = np.zeros_like(forward)
    for offset in range(1, lengths.max()):
        idx = bounds[:-1][lengths > offset] + offset
        forward[idx] = np.logaddexp.reduce(
            forward[idx - 1, :, None] + potentials[idx - 1], axis=1
        )
        idx = bounds[1:][lengths > offset] - offset
        backward[idx - 1] = np.logaddexp.reduce(
            potentials[idx] + backward[idx, None, :], axis=2
        )
    scores = forward[:, :, None] + potentials + backward[:, None, :]
    exp_scores = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    return exp_scores / exp_scores.sum(axis=(1, 2), keepdims=True)
