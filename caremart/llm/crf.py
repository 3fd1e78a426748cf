"""A linear-chain conditional random field with two labels and named binary features.

A state feature scores the label at the current position. An edge (transition) feature, such as
"same parent as the previous block", has a weight for each (previous label, label) pair.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# The feature names at each position of a sequence.
Chain = Sequence[Sequence[str]]

# Name prefix for edge features, which score label pairs. All others are state features.
EDGE = "edge:"


@dataclass(frozen=True)
class ChainModel:
    """CRF feature weights: `states` for label 1, and `edges` for label pairs 00, 01, 10 and 11."""

    states: dict[str, float]
    edges: dict[str, tuple[float, float, float, float]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[Chain],
        labels: Sequence[Sequence[int]],
        n_steps: int = 60,
        l2_penalty: float = 1.0,
    ) -> "ChainModel":
        """Maximise the L2-regularised conditional likelihood using full-batch Adam."""
        feature_names = sorted(
            {name for chain in chains for features in chain for name in features}
        )
        lattice = _Lattice(
            chains, {name: index for index, name in enumerate(feature_names)}
        )
        is_edge = np.array([name.startswith(EDGE) for name in feature_names], bool)[
            :, None
        ]
        label_pairs = [
            2 * prev + curr
            for chain in labels
            for prev, curr in zip([0, *chain], chain)
        ]
        observed = lattice.feature_totals(np.eye(4)[label_pairs])

        weights, moment1, moment2 = np.zeros((3, len(feature_names), 4))
        for step in range(1, n_steps + 1):
            grad = observed - lattice.feature_totals(lattice.pair_marginals(weights))
            # A state feature has one weight, shared by the pairs that end in label 1.
            tied_grad = (grad[:, 1:2] + grad[:, 3:4]) * (0, 1, 0, 1)
            grad = np.where(is_edge, grad, tied_grad) - l2_penalty * weights
            moment1 = 0.8 * moment1 + 0.2 * grad
            moment2 = 0.9 * moment2 + 0.1 * grad**2
            direction = (
                moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 1e-8)
            )
            weights += 0.4 * (1 - step / (n_steps + 1)) * direction

        weights_by_name = dict(zip(feature_names, weights.tolist()))
        return cls(
            {
                name: row[1]
                for name, row in weights_by_name.items()
                if not name.startswith(EDGE)
            },
            {
                name: tuple(row)
                for name, row in weights_by_name.items()
                if name.startswith(EDGE)
            },
        )

    def scores(self, features: Sequence[str]) -> tuple[float, float, float, float]:
        """Return the scores of label pairs 00, 01, 10 and 11 for one position's features."""
        state_score = s00 = s01 = s10 = s11 = 0.0
        for name in features:
            if name in self.states:
                state_score += self.states[name]
            elif name in self.edges:
                w00, w01, w10, w11 = self.edges[name]
                s00 = s00 + w00
                s01 = s01 + w01
                s10 = s10 + w10
                s11 = s11 + w11
        return s00, s01 + state_score, s10, s11 + state_score

    def viterbi(self, chain: Chain) -> list[int]:
        """Return the most likely label sequence. The start state is 0, and ties resolve to 0."""
        best_0 = 0.0
        best_1 = float("-inf")
        backpointers = []
        for s00, s01, s10, s11 in map(self.scores, chain):
            backpointers.append(
                (best_1 + s10 > best_0 + s00, best_1 + s11 > best_0 + s01)
            )
            best_0, best_1 = max(best_0 + s00, best_1 + s10), max(
                best_0 + s01, best_1 + s11
            )
        label, labels = best_1 > best_0, []
        for backpointer in reversed(backpointers):
            labels.append(int(label))
            label = backpointer[label]
        return labels[::-1]


class _Lattice:
    """Flattened training positions, so each time step is vectorized across all chains."""

    def __init__(self, chains: Sequence[Chain], feature_ids: dict[str, int]):
        # Many positions have the same features, so each distinct feature pattern is scored once.
        patterns: dict[tuple, int] = {}
        position_features = (tuple(features) for chain in chains for features in chain)
        self._kinds = np.array(
            [
                patterns.setdefault(pattern, len(patterns))
                for pattern in position_features
            ],
            np.intp,
        )
        self._holders = np.repeat(
            np.arange(len(patterns)), [len(pattern) for pattern in patterns]
        )
        self._features = np.array(
            [feature_ids[name] for pattern in patterns for name in pattern], np.intp
        )
        self._sizes = len(patterns), len(feature_ids)
        lengths = np.array([len(chain) for chain in chains], np.intp)
        starts = np.cumsum(lengths) - lengths
        self._steps = [
            starts[lengths > step] + step for step in range(lengths.max(initial=0))
        ]

    def pair_marginals(self, weights: np.ndarray) -> np.ndarray:
        """Compute the label-pair marginals at each position using scaled forward-backward."""
        scores = _sums(self._holders, weights[self._features], self._sizes[0])
        factors = np.exp(scores - scores.max(axis=1, keepdims=True))[
            self._kinds
        ].reshape(-1, 2, 2)
        alpha = np.tile((1.0, 0.0), (len(factors), 1))
        beta = np.ones((len(factors), 2))
        for idx in self._steps[1:]:
            alpha[idx] = _normalize_rows(
                np.einsum("ni,nij->nj", alpha[idx - 1], factors[idx - 1])
            )
        for idx in self._steps[:0:-1]:
            beta[idx - 1] = _normalize_rows(
                np.einsum("nij,nj->ni", factors[idx], beta[idx])
            )
        return _normalize_rows(
            (alpha[:, :, None] * factors * beta[:, None, :]).reshape(-1, 4)
        )

    def feature_totals(self, per_position: np.ndarray) -> np.ndarray:
        per_pattern = _sums(self._kinds, per_position, self._sizes[0])
        return _sums(self._features, per_pattern[self._holders], self._sizes[1])


def _sums(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
