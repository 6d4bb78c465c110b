"""A linear-chain conditional random field that labels page blocks as main text or boilerplate.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from plumbline.llm.html_blocks import Block

# For training, longer pages are split into chains of at most this many blocks.
CHAIN_BLOCKS = 64
STEPS, STEP_SIZE, RIDGE = 120, 0.2, 0.3

Example = tuple[Sequence[Block], Sequence[bool]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF that scores label sequences.

    Attributes:
        weights: Emission weight of each feature, added when its block is labelled main text.
        transitions: Transition scores for adjacent blocks, indexed by whether they are siblings,
            the previous label and the current label.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def viterbi(self, blocks: Sequence[Block]) -> list[bool]:
        """Return the highest-scoring label sequence. Ties resolve to boilerplate."""
        other_score = 0.0
        main_score = 0.0
        backpointers = []
        for block in blocks:
            if backpointers:
                (stay_other, to_main), (to_other, stay_main) = self.transitions[
                    block.follows_sibling
                ]
            else:
                stay_other = to_main = to_other = stay_main = 0.0
            backpointers.append(
                (
                    main_score + to_other > other_score + stay_other,
                    main_score + stay_main > other_score + to_main,
                )
            )
            other_score, main_score = max(
                other_score + stay_other, main_score + to_other
            ), max(other_score + to_main, main_score + stay_main)
            main_score += sum(
                self.weights.get(feature, 0.0) for feature in block.features
            )
        labels, label = [], main_score > other_score
        for prev_labels in reversed(backpointers):
            labels.append(label)
            label = prev_labels[label]
        return labels[::-1]


def fit_crf(examples: Sequence[Example]) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood with Adam."""
    chains = [
        list(
            zip(blocks[i : i + CHAIN_BLOCKS], labels[i : i + CHAIN_BLOCKS], strict=True)
        )
        for blocks, labels in examples
        for i in range(0, len(blocks), CHAIN_BLOCKS)
    ]
    feature_names = sorted(
        {name for chain in chains for block, _ in chain for name in block.features}
    )
    feature_to_id = {name: feature_id for feature_id, name in enumerate(feature_names)}

    # Arrays are indexed by [position, chain]. The edge at position i connects i - 1 to i.
    mask, targets, edge_types = np.zeros(
        (3, max(map(len, chains)), len(chains)), np.int64
    )
    flat_idx, feature_ids = [], []
    for chain_idx, chain in enumerate(chains):
        for pos, (block, label) in enumerate(chain):
            mask[pos, chain_idx], targets[pos, chain_idx] = 1, label
            edge_types[pos, chain_idx] = block.follows_sibling
            flat_idx += [pos * len(chains) + chain_idx] * len(block.features)
            feature_ids += [feature_to_id[name] for name in block.features]
    flat_idx, feature_ids = np.array(flat_idx), np.array(feature_ids)
    target_pairs = np.eye(4)[2 * targets[:-1] + targets[1:]].reshape(-1, 4)
    edge_masks = np.stack(
        [(edge_types[1:] == edge_type) * mask[1:] for edge_type in (0, 1)]
    ).reshape(2, -1)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        emissions = np.bincount(
            flat_idx, params[8:][feature_ids], targets.size
        ).reshape(targets.shape)
        transitions = params[:8].reshape(2, 2, 2)[edge_types] * mask[..., None, None]
        main_probs, pair_probs = compute_marginals(emissions, transitions)
        transition_grad = edge_masks @ (target_pairs - pair_probs.reshape(-1, 4))
        feature_grad = np.bincount(
            feature_ids, (targets - main_probs).ravel()[flat_idx], len(feature_names)
        )
        return np.append(transition_grad, feature_grad) - RIDGE * params

    params, moment1, moment2 = np.zeros((3, 8 + len(feature_names)))
    for step in range(1, STEPS + 1):
        grad = compute_gradient(params)
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        params += STEP_SIZE * (1 - step / STEPS) * moment1 / (np.sqrt(moment2) + 1e-8)
    weights = dict(zip(feature_names, params[8:].tolist(), strict=True))
    return LinearChainCRF(weights, params[:8].reshape(2, 2, 2).tolist())


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-block main-text marginals and pairwise marginals with batched forward-backward.

    `emissions` is indexed by [position, chain], and `transitions` by [position, chain, previous
    label, current label].
    """
    factors = np.exp(transitions)
    factors[..., 1] *= np.exp(emissions)[..., None]
    forward, backward = np.ones((2, *emissions.shape, 2))
    forward[0, :, 1] = np.exp(emissions[0])
    for pos in range(1, len(emissions)):
        forward[pos] = _normalize_probabilities(
            np.einsum("ca,cab->cb", forward[pos - 1], factors[pos])
        )
    for pos in range(len(emissions) - 1, 0, -1):
        backward[pos - 1] = _normalize_probabilities(
            np.einsum("cab,cb->ca", factors[pos], backward[pos])
        )
    pair_probs = forward[:-1, :, :, None] * factors[1:] * backward[1:, :, None, :]
    pair_probs = _normalize_probabilities(pair_probs.reshape(-1, 4)).reshape(
        pair_probs.shape
    )
    return _normalize_probabilities(forward * backward)[..., 1], pair_probs


def _normalize_probabilities(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones(values.shape[-1]))[..., None]
