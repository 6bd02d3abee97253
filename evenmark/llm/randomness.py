"""Statistical tests of whether a token could have been drawn uniformly at random from an encoding's alphabet."""

import math
import string
from collections import Counter
from itertools import pairwise
from typing import NamedTuple

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# Character classes of each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "decimal": (_DIGITS[:5], _DIGITS[5:]),
    "hex": (_DIGITS, _LOWER[:6]),
    "upper_hex": (_DIGITS, _UPPER[:6]),
    "base32": (_DIGITS[2:8], _UPPER),
    "base36": (_DIGITS, _LOWER),
    "upper_base36": (_DIGITS, _UPPER),
    "base62": (_DIGITS, _UPPER, _LOWER),
    "base64": (_DIGITS + "+/", _UPPER, _LOWER),
    "base64url": (_DIGITS + "-_", _UPPER, _LOWER),
    "mixed": (_DIGITS + "+/-_", _UPPER, _LOWER),
}

# Any all-uppercase or all-lowercase word fits one of these alphabets, so a token must contain a digit to match them.
_ENCODINGS_REQUIRING_DIGIT = ("base32", "base36", "upper_base36")

_SYMBOL_VALUES = {
    name: {char: value for value, char in enumerate("".join(char_classes))}
    for name, char_classes in ENCODINGS.items()
}


class RandomnessPValues(NamedTuple):
    """Per-test p-values: the probability that a random token of the same encoding and length is at least as extreme."""

    symbols: float
    classes: float
    runs: float
    serial: float

    @property
    def combined(self) -> float:
        """The combined p-value by Simes' method, which allows for dependence between the tests."""
        return min(
            1.0, *(len(self) * p / rank for rank, p in enumerate(sorted(self), start=1))
        )


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that matches the token."""
    token_chars = set(token)
    has_no_digits = token_chars.isdisjoint(_DIGITS)
    candidates = (
        name
        for name, symbol_values in _SYMBOL_VALUES.items()
        if token_chars <= symbol_values.keys()
    )
    return next(
        name
        for name in candidates
        if not (has_no_digits and name in _ENCODINGS_REQUIRING_DIGIT)
    )


def run_randomness_tests(token: str, encoding: str) -> RandomnessPValues:
    """Run all randomness tests on a token, which must have at least three characters."""
    alphabet = _SYMBOL_VALUES[encoding]
    values = [alphabet[char] for char in token]
    counts = Counter(token)
    return RandomnessPValues(
        _symbol_frequency_test(list(counts.values()), len(alphabet)),
        _class_frequency_test(counts, ENCODINGS[encoding]),
        _runs_test(values, len(alphabet)),
        _serial_correlation_test(values, len(alphabet)),
    )


def _normal_sf(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _symbol_frequency_test(counts: list[int], alphabet_size: int) -> float:
    """Run Pearson's chi-squared test for uniform symbol frequencies.

    Tokens are often shorter than their alphabet, in which case the chi-squared approximation does not hold. Instead,
    use a gamma distribution matched to the statistic's exact first three moments, evaluated by Wilson-Hilferty.
    """
    n = sum(counts)
    statistic = sum(count * count for count in counts) * alphabet_size / n - n
    variance = 2 * (alphabet_size - 1) * (n - 1) / n
    third_moment = (
        4 * (alphabet_size - 1) * (n - 1) * (alphabet_size + 2 * n - 6) / n**2
    )
    shape = 4 * variance**3 / third_moment**2
    scaled_statistic = 1 + (statistic - (alphabet_size - 1)) / math.sqrt(
        variance * shape
    )
    return _normal_sf(
        (math.cbrt(scaled_statistic) - 1 + 1 / (9 * shape)) * math.sqrt(9 * shape)
    )


def _class_frequency_test(counts: Counter, char_classes: tuple[str, ...]) -> float:
    """Run Pearson's chi-squared test on the frequencies of an alphabet's two or three character classes."""
    expected_per_symbol = counts.total() / sum(map(len, char_classes))
    statistic = sum(
        (sum(counts[char] for char in chars) - expected_per_symbol * len(chars)) ** 2
        / (expected_per_symbol * len(chars))
        for chars in char_classes
    )
    return (
        2 * _normal_sf(math.sqrt(statistic))
        if len(char_classes) == 2
        else math.exp(-statistic / 2)
    )


def _runs_test(values: list[int], alphabet_size: int) -> float:
    """Test runs in the alphabet's lower and upper halves. A random token switches halves with probability 1/2."""
    num_pairs = len(values) - 1
    num_switches = sum(
        (2 * a < alphabet_size) != (2 * b < alphabet_size) for a, b in pairwise(values)
    )
    return min(
        1.0,
        2 * _normal_sf((abs(2 * num_switches - num_pairs) - 1) / math.sqrt(num_pairs)),
    )


def _serial_correlation_test(values: list[int], alphabet_size: int) -> float:
    """Test the lag-1 autocorrelation of the symbol values, centered on the alphabet mean."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_of_products = sum((a - mean) * (b - mean) for a, b in pairwise(values))
    return 2 * _normal_sf(abs(sum_of_products) / variance / math.sqrt(len(values) - 1))
