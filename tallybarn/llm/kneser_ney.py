"""Two interpolated Kneser-Ney bigram models, one per class, that back off to shared counts.

    P_c(w | v) = max(n_c(v, w) - D, 0) / n_c(v)  +  left_c(v) * P_c(w)
    P_c(w)     = max(k_c(w) - D, 0) / K_c        +  left_c * P_shared(w)

``left`` is the backoff weight: the probability mass not assigned by the first term. Each class stores counts only
for the words and bigrams that discriminate between the classes. Each of those contributes a count of one to the
lower-order model, which makes ``k_c`` the Kneser-Ney continuation count; all others contribute their full count, as
in Kneser pruning. Rare n-grams are therefore scored from the same shared counts in both classes, so appearing in
only one class by chance does not affect a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallybarn.llm.batches import lookup_indices


@dataclass(frozen=True)
class ClassModels:
    """Probability tables with one column per class and a final row for unknown words or bigrams."""

    words: np.ndarray
    unigram: np.ndarray
    left_after: np.ndarray
    pairs: np.ndarray
    bigram: np.ndarray

    @classmethod
    def from_counts(
        cls,
        words: np.ndarray,
        word_counts: np.ndarray,
        distinctive: np.ndarray,
        pairs: np.ndarray,
        pair_counts: np.ndarray,
        totals: np.ndarray,
        discount: float,
    ) -> ClassModels:
        """Build smoothed models from the counts of a vocabulary and its distinctive ``pairs`` (previous, word).

        ``totals`` holds each class's total word count. Out-of-vocabulary words are pooled into one unknown word.
        """
        counts = np.vstack([word_counts, totals - word_counts.sum(axis=0)]).astype(
            float
        )
        is_distinctive = np.append(distinctive, False)[:, None]
        previous_idx, next_idx = (
            lookup_indices(column, words) for column in np.ascontiguousarray(pairs.T)
        )

        bigram = np.maximum(pair_counts - discount, 0) / np.maximum(
            counts[previous_idx], 1
        )
        backoff_weights = np.ones_like(counts)
        continuation_counts = counts.copy()
        np.subtract.at(backoff_weights, previous_idx, bigram)
        np.subtract.at(continuation_counts, next_idx, np.maximum(pair_counts - 1, 0))

        discounted_probs = (
            is_distinctive
            * np.maximum(continuation_counts - discount, 0)
            / np.maximum(continuation_counts.sum(axis=0), 1)
        )
        shared_counts = (
            np.where(is_distinctive, continuation_counts > 0, continuation_counts).sum(
                axis=1
            )
            + 1
        )
        unigram = discounted_probs + np.outer(
            shared_counts / shared_counts.sum(), 1 - discounted_probs.sum(axis=0)
        )
        pair_keys = previous_idx.astype(np.int64) * len(counts) + next_idx
        return cls(
            words,
            unigram,
            backoff_weights,
            pair_keys,
            np.vstack([bigram, np.zeros_like(totals)]),
        )

    @property
    def neutral_log_ratio(self) -> float:
        """Log-probability ratio of the second class to the first, for a word with no class-specific counts."""
        return float(np.log(self.unigram[-1, 1] / self.unigram[-1, 0]))

    def entries(self, words: np.ndarray) -> np.ndarray:
        """Return each word's row index in the probability tables."""
        return lookup_indices(words, self.words)

    def log_probabilities(
        self, previous: np.ndarray, current: np.ndarray
    ) -> np.ndarray:
        """Return log P(current | previous) in each class, for each pair of row indices."""
        pair_idx = lookup_indices(
            previous.astype(np.int64) * len(self.unigram) + current, self.pairs
        )
        backoff_probs = self.left_after.take(previous, axis=0) * self.unigram.take(
            current, axis=0
        )
        return np.log(self.bigram.take(pair_idx, axis=0) + backoff_probs)
