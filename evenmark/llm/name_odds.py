"""Likelihood ratio for distinguishing randomly generated keys from human-chosen names.

Words, identifiers and paths tend to use common letters and long runs of one character class. A Markov chain over these
classes gives a token's likelihood as a name. Its likelihood as a key divided by that is an e-value: its expectation
over names is at most 1, so at most one name in ``2 ** bits`` has a log2 likelihood ratio of ``bits`` or more.
"""

import math
import string

from evenmark.llm.randomness import ENCODINGS

# The character classes, and the probability of each class given the current state of the name model.
CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "_-/+")
CLASS_TRANSITIONS = {
    "separator": (0.62, 0.24, 0.08, 0.06),
    "small": (0.85, 0.06, 0.015, 0.075),
    "capital": (0.70, 0.24, 0.03, 0.03),
    "capitals": (0.06, 0.81, 0.02, 0.11),
    "digit": (0.08, 0.09, 0.60, 0.23),
}

# Frequencies of a to z in English text, in percent. They are smoothed with a uniform distribution of UNIFORM_WEIGHT.
LETTER_FREQUENCY_PERCENT = (
    8.2,
    1.5,
    2.8,
    4.3,
    12.7,
    2.2,
    2.0,
    6.1,
    7.0,
    0.2,
    0.8,
    4.0,
    2.4,
    6.7,
    7.5,
    1.9,
    0.1,
    6.0,
    6.3,
    9.1,
    2.8,
    1.0,
    2.4,
    0.2,
    2.0,
    0.1,
)
UNIFORM_WEIGHT = 0.15


def _probability_in_class(char_class: str, index: int) -> float:
    if not char_class.isalpha():
        return 1 / len(char_class)
    return (1 - UNIFORM_WEIGHT) * LETTER_FREQUENCY_PERCENT[index] / sum(
        LETTER_FREQUENCY_PERCENT
    ) + UNIFORM_WEIGHT / len(char_class)


def _steps(state: str) -> dict[str, tuple[float, str]]:
    """Map each character to its surprisal in bits and the next state, given the current ``state``."""
    next_states = (
        "small",
        "capitals" if state.startswith("capital") else "capital",
        "digit",
        "separator",
    )
    return {
        char: (
            -math.log2(class_probability * _probability_in_class(char_class, index)),
            next_state,
        )
        for char_class, class_probability, next_state in zip(
            CHAR_CLASSES, CLASS_TRANSITIONS[state], next_states
        )
        for index, char in enumerate(char_class)
    }


_TRANSITIONS_BY_STATE = {state: _steps(state) for state in CLASS_TRANSITIONS}


def log_likelihood_ratio(token: str, encoding: str) -> float:
    """Return ``log2(P(token | key) / P(token | name))``, assuming a uniform prior over key encodings."""
    surprisal, state = 0.0, "separator"
    for char in token:
        bits, state = _TRANSITIONS_BY_STATE[state][char]
        surprisal += bits
    return (
        surprisal
        - len(token) * math.log2(sum(map(len, ENCODINGS[encoding])))
        - math.log2(len(ENCODINGS))
    )
