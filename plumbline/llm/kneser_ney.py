"""Per-class interpolated Kneser-Ney bigram models that back off to shared counts.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1998).
"""

from dataclasses import dataclass

import numpy as np

from plumbline.llm.arrays import HashIndex

DISCOUNT = 0.75


@dataclass(frozen=True)
class ClassModels:
    """Sparse per-class bigram models, storing values only for words and observed bigrams.

    Attributes:
        seen: Index of observed bigrams, each encoded as `vocab_size * previous_id + word_id`.
        kept: Discounted probability by class and observed bigram, with a final 0 for unseen ones.
        freed: Backoff weight by class and previous word.
        continuations: Continuation probability (the backoff distribution) by class and word.
    """

    seen: HashIndex
    kept: np.ndarray
    freed: np.ndarray
    continuations: np.ndarray

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(word | previous word) by class and bigram, including unseen bigrams."""
        prev_ids, word_ids = np.divmod(bigrams, self.freed.shape[1])
        backoff = self.freed.take(prev_ids, axis=1) * self.continuations.take(
            word_ids, axis=1
        )
        return self.kept.take(self.seen.find(bigrams), axis=1) + backoff


def fit_class_models(
    bigrams: np.ndarray,
    counts: np.ndarray,
    vocab_size: int,
    unknown: int | None = None,
    discount: float = DISCOUNT,
) -> ClassModels:
    """Fit one model per class from distinct `bigrams` and their `counts` by class and bigram.

    Each class's bigrams back off to its continuation counts, the number of distinct words that
    precede a word. These back off to continuation counts pooled over all classes, so that words
    unseen in one class are estimated from the others, and finally to the uniform distribution.

    `unknown` represents many out-of-vocabulary words, so each occurrence of a bigram containing it
    counts as distinct.
    """
    prev_ids, word_ids = np.divmod(bigrams, vocab_size)
    has_unknown = (prev_ids == unknown) | (word_ids == unknown)

    def sum_by_id(ids: np.ndarray, by_class: np.ndarray) -> np.ndarray:
        return np.array([np.bincount(ids, values, vocab_size) for values in by_class])

    def count_continuations(counts: np.ndarray) -> np.ndarray:
        return sum_by_id(word_ids, np.where(has_unknown, counts, counts > 0))

    pooled_counts = counts.sum(axis=0, keepdims=True)
    pooled_probs = _interpolate(
        count_continuations(pooled_counts), 1 / vocab_size, discount
    )
    continuations = _interpolate(count_continuations(counts), pooled_probs, discount)
    discounted = (
        np.maximum(counts - discount, 0)
        / np.maximum(sum_by_id(prev_ids, counts), 1)[:, prev_ids]
    )
    backoff_weights = 1 - sum_by_id(prev_ids, discounted)
    with_unseen = np.ascontiguousarray(np.pad(discounted, [(0, 0), (0, 1)]))
    return ClassModels(HashIndex(bigrams), with_unseen, backoff_weights, continuations)


def _interpolate(
    counts: np.ndarray, lower_order: np.ndarray | float, discount: float
) -> np.ndarray:
    """Apply absolute discounting and interpolate with the `lower_order` distribution."""
    discounted = np.maximum(counts - discount, 0) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return discounted + (1 - discounted.sum(axis=-1, keepdims=True)) * lower_order
