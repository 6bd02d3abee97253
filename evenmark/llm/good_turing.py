"""Good-Turing discounts as in Katz, "Estimation of Probabilities from Sparse Data" (1987)."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

# Larger counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


def discount_factors(frequencies: Mapping[int, int]) -> np.ndarray:
    """Compute the discount factor for each count, given the number of distinct n-grams with each count.

    The last factor applies to all larger counts. If the frequencies are too irregular to give a factor between 0
    and 1, as in small or highly repetitive corpora, the count is not discounted.
    """
    factors = np.ones(MAX_DISCOUNTED_COUNT + 2)
    mass = [
        count * frequencies.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    if mass[-1] < mass[1]:
        cutoff_ratio = mass[-1] / mass[1]
        for count in range(1, MAX_DISCOUNTED_COUNT + 1):
            if mass[count] and cutoff_ratio < mass[count + 1] / mass[count] < 1:
                factors[count] = (mass[count + 1] / mass[count] - cutoff_ratio) / (
                    1 - cutoff_ratio
                )
    return factors


def apply_discounts(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each count by its discount factor."""
    return counts * factors.take(counts, mode="clip")


@dataclass(frozen=True)
class Unigrams:
    """The unigram distribution, which is the final backoff level.

    The mass freed by discounting is spread uniformly over unseen words, whose number is assumed to be the vocabulary
    size plus one. If no mass is freed, a pseudocount of one is reserved for them.
    """

    tokens: int
    words: int
    factors: np.ndarray
    freed: float

    @classmethod
    def estimate(
        cls, tokens: int, words: int, frequencies: Mapping[int, int]
    ) -> "Unigrams":
        factors = discount_factors(frequencies)
        freed_mass = sum(
            count * frequencies.get(count, 0) * (1 - factor)
            for count, factor in enumerate(factors)
        )
        return cls(tokens, words, factors, float(freed_mass))

    @property
    def denominator(self) -> int:
        return self.tokens + (not self.freed)

    def log_probability(self, counts: np.ndarray) -> np.ndarray:
        """Return the log10 probabilities of words with the given training counts."""
        unseen_count = (self.freed or 1) / (self.words + 1)
        return np.log10(
            np.where(counts > 0, apply_discounts(counts, self.factors), unseen_count)
            / self.denominator
        )

    def log_baseline(self, counts: np.ndarray) -> np.ndarray:
        """Return baseline log10 probabilities using additive smoothing, with 0.5 added to every count."""
        return np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
