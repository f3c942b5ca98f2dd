"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira 2001)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np

from tablegate.llm.fitting import minimize

_SWITCH_MATRIX = 1 - np.eye(2)


@dataclass(frozen=True)
class ChainModel:
    """A binary CRF that sums the weighted features at each 1 label, minus a cost per switch."""

    weights: tuple[float, ...]
    switch_cost: float

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence delimited by ``offsets``."""
        scores = (features @ np.array(self.weights)).tolist()
        paths = (
            viterbi(scores[start:end], self.switch_cost)
            for start, end in pairwise(offsets)
        )
        return np.fromiter(chain.from_iterable(paths), bool, len(scores))

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, prior_strength: float
    ) -> ChainModel:
        """Fit a new model to equal-length sequences, using this model as the prior."""
        prior = np.array([*self.weights, self.switch_cost])
        params = minimize(
            lambda params: chain_loss(params, features, labels), prior, prior_strength
        )
        return ChainModel(tuple(params[:-1].tolist()), float(params[-1]))


def viterbi(scores: Sequence[float], switch_cost: float) -> list[bool]:
    """Return the highest-scoring label sequence. Ties favour label 1 and not switching."""
    best_zero = best_one = 0.0
    backpointers = []
    for score in scores:
        cost = switch_cost if backpointers else 0.0
        to_zero = best_one - cost
        to_one = best_zero - cost
        backpointers.append((to_zero > best_zero, best_one >= to_one))
        best_zero = max(best_zero, to_zero)
        best_one = max(best_one, to_one) + score
    label, path = best_one >= best_zero, []
    for prev_labels in reversed(backpointers):
        path.append(label)
        label = prev_labels[label]
    return path[::-1]


def chain_loss(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the negative log-likelihood and its gradient with the forward-backward algorithm.

    ``params`` contains the weights followed by the switch cost. ``labels`` has shape
    (steps, sequences), and ``features`` has shape (steps, sequences, features).
    """
    scores = features @ params[:-1]
    emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
    transitions = -params[-1] * _SWITCH_MATRIX
    forward = emissions.copy()
    backward = emissions.copy()
    for step in range(1, len(emissions)):
        forward[step] += _propagate_messages(forward[step - 1], transitions)
        backward[-1 - step] += _propagate_messages(backward[-step], transitions)
    log_z = np.logaddexp(*forward[-1].T)
    marginals = np.exp((forward + backward - emissions)[..., 1] - log_z)
    expected_switches = np.exp(
        forward[:-1] + backward[1:, :, ::-1] - params[-1] - log_z[:, None]
    ).sum()
    observed_switches = np.count_nonzero(labels[1:] != labels[:-1])
    loss = log_z.sum() - np.sum(scores * labels) + params[-1] * observed_switches
    return loss, np.append(
        np.tensordot(marginals - labels, features, 2),
        observed_switches - expected_switches,
    )


def _propagate_messages(messages: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    return np.logaddexp(
        messages[:, :1] + transitions[0], messages[:, 1:] + transitions[1]
    )
