"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from earlytally.llm.arrays import sizes_to_offsets, sizes_to_row_indices

_REMEMBERED_STEPS = 30
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-6
_HARDLY_EVER = 0.05


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF. An item's emission score for label 1 is the sum of its feature `weights`.

    `transitions[link][a][b]` is the transition score from label `a` to `b`; `link` (0 or 1) is the edge type.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], links: Sequence[bool]
    ) -> list[bool]:
        """Return the highest-scoring label sequence using the Viterbi algorithm. Ties go to label 0."""
        score0, score1, backpointers = 0.0, -np.inf, []
        for names, link in zip(features, links):
            (trans00, trans01), (trans10, trans11) = self.transitions[link]
            backpointers.append(
                (
                    score1 + trans10 > score0 + trans00,
                    score1 + trans11 > score0 + trans01,
                )
            )
            emission = sum([self.weights.get(name, 0.0) for name in names])
            score0, score1 = (
                max(score0 + trans00, score1 + trans10),
                max(score0 + trans01, score1 + trans11) + emission,
            )
        label, labels = score1 > score0, []
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Sequence[tuple[Sequence[str], bool, bool]]],
        penalty: float = 0.03,
        max_iter: int = 150,
    ) -> ChainCrf:
        """Maximize the likelihood of chains of `(features, link, label)` under an L2 `penalty`, using L-BFGS.

        Every chain has an implicit start state with label 0. Features that rarely occur with label 1 share a weight
        component, so that infrequent features in that group contribute nearly as much as frequent ones.
        """
        items = [item for chain in chains for item in chain]
        vocab = {
            name: i
            for i, name in enumerate(
                sorted({name for names, _, _ in items for name in names})
            )
        }
        feature_ids = np.array(
            [vocab[name] for names, _, _ in items for name in names], np.int64
        )
        item_ids = sizes_to_row_indices([len(names) for names, _, _ in items])
        links, labels = (
            np.array([item[field] for item in items], np.int64) for field in (1, 2)
        )
        sizes = np.array([len(chain) for chain in chains], np.int64)
        step_indices = [
            sizes_to_offsets(sizes)[:-1][sizes > step] + step
            for step in range(sizes.max(initial=1))
        ]

        prev_labels = np.roll(labels, 1)
        prev_labels[step_indices[0]] = 0
        observed = np.bincount(4 * links + 2 * prev_labels + labels, minlength=8)
        rarely_positive = np.bincount(
            feature_ids, labels[item_ids]
        ) < _HARDLY_EVER * np.bincount(feature_ids)

        def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            feature_weights = params[:-9]
            shared_weight = params[-9]
            transitions = params[-8:]
            return (
                feature_weights + shared_weight * rarely_positive,
                transitions.reshape(2, 2, 2),
            )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack(params)
            scores = transitions[links]
            scores[:, :, 1] += np.bincount(item_ids, weights[feature_ids], len(items))[
                :, None
            ]
            scores -= scores.max(axis=(1, 2), keepdims=True)
            marginals, log_partition = _pairwise_marginals(np.exp(scores), step_indices)
            residuals = marginals[:, :, 1].sum(axis=1) - labels
            expected = np.concatenate(
                [marginals[links == link].sum(axis=0).ravel() for link in (0, 1)]
            )
            feature_gradient = np.bincount(feature_ids, residuals[item_ids], len(vocab))
            gradient = np.concatenate(
                (
                    feature_gradient,
                    [feature_gradient @ rarely_positive],
                    expected - observed,
                )
            )
            neg_log_likelihood = (
                log_partition - scores[np.arange(len(items)), prev_labels, labels].sum()
            )
            return (
                neg_log_likelihood + penalty * params @ params / 2,
                gradient + penalty * params,
            )

        weights, transitions = unpack(
            _minimize(loss, np.zeros(len(vocab) + 9), max_iter)
        )
        return cls(dict(zip(vocab, weights.tolist())), transitions.tolist())


def _minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a strictly convex `loss`, which returns its value and gradient, using L-BFGS (Nocedal, 1980)."""
    (value, gradient), history = loss(params), deque(maxlen=_REMEMBERED_STEPS)
    for _ in range(max_iter):
        step = _quasi_newton_step(gradient, history)
        while -gradient @ step > _TOLERANCE * value:
            next_value, next_gradient = loss(params + step)
            if next_value <= value + _SUFFICIENT_DECREASE * gradient @ step:
                break
            step /= 2
        else:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        value = next_value
        gradient = next_gradient
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction from past parameter and gradient deltas, using the two-loop recursion."""
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for param_delta, grad_delta in history:
        step += param_delta * (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        )
    return step


def _pairwise_marginals(
    potentials: np.ndarray, step_indices: list[np.ndarray]
) -> tuple[np.ndarray, float]:
    """Return each item's marginals over (previous, current) label pairs, and the log partition function.

    The forward-backward algorithm is vectorized across all chains.
    """

    def normalize(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)

    forward = np.tile([1.0, 0.0], (len(potentials), 1))
    backward = np.ones((len(potentials), 2))
    for indices in step_indices[1:]:
        forward[indices] = normalize(
            np.einsum("na,nab->nb", forward[indices - 1], potentials[indices - 1])
        )
    for indices in step_indices[:0:-1]:
        backward[indices - 1] = normalize(
            np.einsum("nab,nb->na", potentials[indices], backward[indices])
        )
    forward_pairs = forward[:, :, None] * potentials
    return (
        normalize(forward_pairs * backward[:, None, :]),
        np.log(forward_pairs.sum(axis=(1, 2))).sum(),
    )
